"""Ready-made jobs over the project's tables.

* :mod:`graphweave.plans.follow`: the follow graph (``accounts``, ``follows``,
  ``separation_requests``),
* :mod:`graphweave.plans.routes`: the weighted route graph (``sites``, ``routes``),
* :mod:`graphweave.plans.social`: the social graph's raw text export
  (``name_lines``, ``adjacency_lines``).

Every job takes the session and the folder holding the tables.
"""
