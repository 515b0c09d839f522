"""Reference SQL for the jobs in this package, for checking results with DuckDB.

Each ``sql/<job>.sql`` file states in plain SQL what the job of the same name
returns, over the input tables registered as views under their table names.
The iterative jobs are written as recursive queries (keyed recursion for the
searches and label propagation), so they are independent of the DataFrame
algorithms they check.  Approximate and write-only jobs have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job that has a reference query."""
    folder = resources.files("graphweave.plans") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
