"""Weekly trending accounts: who gained the most followers in each week, kept up to date from a stream.

The stream drops follows already seen in their week (in Spark's state store, so late and repeated rows are safe).
Each batch writes how many followers every account gained in it, and then new places for the weeks that it touched.
A batch repeated after a stop writes the same rows once more beside the first ones; readers drop such
repeats, so no folder is ever emptied or replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphweave.functions.dates import utc_week
from graphweave.runtime import new_output_dir
from graphweave.streaming.follower_counts import follow_stream

GAINS = "week_start date, id bigint, gained bigint, batch_id bigint, attempt string"
PLACES = "week_start date, place bigint, id bigint, followers bigint, batch_id bigint, attempt string"


def places_writer(out_dir: str, k: int):
    """The per-batch sink: the batch's gains, then the best ``k`` accounts of the weeks in it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        gains = batch.groupBy("week_start", "id").agg(F.count(F.lit(1)).alias("gained"))
        gains.sortWithinPartitions("week_start").write.parquet(f"{out_dir}/gains/{folder}")
        every = spark.read.schema(GAINS).parquet(f"{out_dir}/gains").where(F.col("batch_id") <= batch_id)
        # One row for each week of the calendar at most, so the list is short and reaches the scan as a filter.
        weeks = [r[0] for r in every.where(F.col("batch_id") == batch_id).select("week_start").distinct().collect()]
        totals = every.where(F.col("week_start").isin(weeks)).drop("attempt").distinct()
        totals = totals.groupBy("week_start", "id").agg(F.sum("gained").alias("followers"))
        place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("followers"), "id")).cast("bigint")
        best = totals.withColumn("place", place).where(F.col("place") <= k)
        best.select("week_start", "place", "id", "followers").write.parquet(f"{out_dir}/places/{folder}")

    return write_batch


def start_trending(follows: DataFrame, out_dir: str, checkpoint_dir: str, k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the best ``k`` accounts of every week under ``out_dir``; returns the running query.

    Undated follows and self-follows do not count; each follower counts once for an account and week.
    """
    counted = follows.where("followed_at is not null and src_id != dst_id")
    counted = counted.select(utc_week(F.col("followed_at")).alias("week_start"), F.col("dst_id").alias("id"), "src_id")
    return (
        counted.dropDuplicates()
        .writeStream.foreachBatch(places_writer(out_dir, k))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    """The places of every week as its latest batch left them: ``week_start, place, id, followers``."""
    places = spark.read.schema(PLACES).parquet(f"{out_dir}/places").drop("attempt").distinct()
    latest = places.groupBy("week_start").agg(F.max("batch_id").alias("batch_id"))
    return places.join(latest, ["week_start", "batch_id"]).select("week_start", "place", "id", "followers")


def trending_accounts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``follows`` table of ``data_dir`` through the weekly places; return the current ones."""
    out = out_dir or new_output_dir(spark, "trending_accounts")
    start_trending(follow_stream(spark, f"{data_dir}/follows.parque[t]"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return current_trending(spark, f"{out}/table")
