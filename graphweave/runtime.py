"""Session-level helpers: the shared work folder, checkpoints and size checks.

Iterative graph algorithms run one short Spark plan per round.  Each round's
state is checkpointed to reliable storage so that the logical plan does not
grow with the number of rounds and so that a lost executor only costs a
recomputation of the current round.  The folder comes from the session's
``spark.checkpoint.dir``; it must be visible to every executor (HDFS, S3,
a shared mount).  Only a local-mode session without that setting gets a fresh
private folder, which is what tests and notebooks need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: A side of a join is broadcast only when its row count, known from the job
#: that materialised it, is at most this many rows.  With the narrow rows used
#: here (two or three 8-byte columns) that is well under 100 MB.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which all executors can reach."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphweave-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (HDFS, S3, a shared mount) before running iterative jobs"
        )
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for a job's tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialise ``df`` to reliable storage and return it with observed metrics.

    The metrics are aggregate expressions evaluated by the same job that
    writes the checkpoint, so a loop learns, for example, how many rows
    changed without running a second job.
    """
    shared_dir(df.sparkSession)
    if not metrics:
        return df.checkpoint(eager=True), {}
    obs = Observation(f"round-{uuid.uuid4().hex[:12]}")
    out = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
    out = out.checkpoint(eager=True)
    return out, dict(obs.get)


def stored(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint`, but as a table in the shared folder, whose real size Spark knows.

    A checkpoint keeps the size that Spark estimated for its plan.  In loops that join a state with what was made
    from it, that estimate is squared in every round, until working it out takes longer than the round.
    """
    path = new_output_dir(df.sparkSession, "round")
    schema = df.schema
    if not metrics:
        df.write.parquet(path)
        return df.sparkSession.read.schema(schema).parquet(path), {}
    obs = Observation(f"round-{uuid.uuid4().hex[:12]}")
    df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()]).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path), dict(obs.get)


def row_count() -> Column:
    """An observation metric counting the rows a job wrote."""
    return F.count(F.lit(1))


def broadcast_if_small(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when its measured row count is small.

    Larger sides are left to a shuffle join, which adaptive execution may
    still turn into a broadcast once it has seen the real sizes.
    """
    return F.broadcast(df) if n_rows <= limit else df


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to pre-partition loop inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
