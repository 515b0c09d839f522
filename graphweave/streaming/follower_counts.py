"""Live follower counts: each account's incoming follow count, kept up to date
while follow events arrive as a stream.

A streaming aggregation keeps the running count per followed id in Spark's
state store (checkpointed with the source offsets).  In update mode each
micro-batch emits only the ids whose count changed; they are written to
``updates/batch_id=N``.  A replayed batch after a restart has the same id and
the same rows, and overwrites its own folder, so nothing is counted twice.
The current table is the latest update per id, read with one partial
aggregate (``max_by`` over the batch id).  Rows are never dropped for their
time: there is no watermark, and late or undated follows count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphweave.runtime import new_output_dir

FOLLOWS_SCHEMA = "src_id bigint, dst_id bigint, followed_at timestamp"


def follow_stream(
    spark: SparkSession, source_dir: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of follow rows from Parquet files appended to ``source_dir``."""
    reader = spark.readStream.schema(FOLLOWS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def update_writer(out_dir: str):
    """The per-batch sink: write a batch's changed counts to its own folder.

    A batch replayed after a restart carries the same id and the same rows,
    so rewriting its own folder keeps the table exactly-once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return write_batch


def start_follower_counts(
    follows: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start maintaining incoming follow counts under ``out_dir``; returns the running query."""
    counts = follows.groupBy(F.col("dst_id").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(update_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_follower_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count per followed id: ``id, in_degree`` from the latest update of each id."""
    updates = spark.read.schema("id bigint, in_degree bigint, batch_id bigint").parquet(f"{out_dir}/updates")
    return updates.groupBy("id").agg(F.max_by("in_degree", "batch_id").alias("in_degree"))


def streaming_follower_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``follows`` table of ``data_dir`` through the live counts; return the current table."""
    out = out_dir or new_output_dir(spark, "follower_counts")
    follows = follow_stream(spark, f"{data_dir}/follows.parque[t]")
    start_follower_counts(follows, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return current_follower_counts(spark, f"{out}/table")
