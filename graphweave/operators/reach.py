"""Choose accounts that together reach many different followers.

Accounts are chosen one by one, each time the one with the most followers not reached yet.  Instead of
counting these anew for each choice, the followers just reached are taken off the counts of all that they follow.
A follower is reached once, so over all choices no link is read for this more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.operators.graph import Graph
from graphweave.operators.links import spread_links
from graphweave.runtime import row_count, stored


def widest_reach(g: Graph, candidates: DataFrame, k: int) -> DataFrame:
    """``place, id, followers, added, reached`` of up to ``k`` chosen vertices, in order of choice.

    Only ids in ``candidates`` (column ``id``) are chosen, the lower id among equals, and only while one would add a
    follower.  ``added`` counts followers that follow none chosen before, ``reached`` all followers so far.
    """
    follows = g.edges.select("src", "dst").where("src != dst").distinct()
    links = spread_links(follows.join(candidates.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst"))
    chosen: list[tuple[int, int, int, int, int]] = []
    try:
        count = F.count(F.lit(1))
        open_, _ = stored(links.links.groupBy(F.col("dst").alias("id")).agg(count.alias("followers"), count.alias("added")))
        reached, total = None, 0
        while len(chosen) < k:
            best = open_.where("added > 0").orderBy(F.desc("added"), "id").first()
            if best is None:
                break
            total += best["added"]
            chosen.append((len(chosen) + 1, best["id"], best["followers"], best["added"], total))
            new = links.links.where(F.col("dst") == best["id"]).select("src")
            new = new if reached is None else new.join(reached, "src", "left_anti")
            new, m = stored(new, n=row_count())
            reached = new if reached is None else reached.unionByName(new)
            taken = links.join(new, m["n"]).groupBy(F.col("dst").alias("id")).agg(count.alias("taken"))
            rest = F.col("added") - F.coalesce("taken", F.lit(0))
            open_, _ = stored(open_.join(taken, "id", "left").select("id", "followers", rest.alias("added")))
    finally:
        links.unpersist()
    schema = "place bigint, id bigint, followers bigint, added bigint, reached bigint"
    return g.edges.sparkSession.createDataFrame(chosen, schema)
