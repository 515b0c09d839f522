"""Sharding by extendible hashing: shards split bit by bit until each fits a byte limit.

Documents hash on their id.  The directory maps hash prefixes to shards.  A shard that is over
the limit splits on one more bit of the hash; the others stay as they are, so a few
heavy ids cause a few deep shards and no re-hashing of the rest.  Several bits are
tried in one pass over the sizes, and only what is still too large is looked at again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphweave.runtime import checkpoint
from graphweave.sources.tables import read_table

SHARD_BYTES = 64 * 2**20
HASH_BITS = 64
#: Bits by which one pass looks beyond the depth that evenly spread documents need.
SPARE_BITS = 6


def _prefix(column: str, drop: int | Column) -> Column:
    """The value without its last ``drop`` (0 to 63) bits, as if unsigned."""
    return F.call_function("shiftrightunsigned", F.col(column), F.lit(drop) if isinstance(drop, int) else drop)


def _directory(sizes: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """For each ``depth``-bit prefix the shallowest prefix over ``above`` bits that fits, if any does."""
    cells = sizes.groupBy(_prefix("hash", HASH_BITS - depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    levels = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth"))
    prefix = F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(_prefix("cell", F.lit(depth) - F.col("depth")))
    levels = levels.withColumn("prefix", prefix)
    fitting = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    fits = F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "prefix", "shard_bytes"))
    found = levels.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"], "left")
    return found.groupBy("cell").agg(F.min(fits).alias("shard"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, shard, depth, shard_bytes``: the shard of each document.

    ``shard`` is the prefix of the hash in binary digits (empty for the only shard), and
    ``shard_bytes`` the UTF-8 size of all its texts, at most ``limit``.  A null text has no bytes.  A
    document larger than the limit has a shard of its own.  Rows with one and the same id cannot be
    told apart by its hash: when they exceed the limit together, they fill numbered
    overflow pages (``prefix+task.page``), each within the limit.
    """
    sizes = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("doc_id").alias("hash")
    )
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    above, depth = 0, min(HASH_BITS - 1, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    pending, placed = sizes, []
    while True:
        shards, seen = checkpoint(
            _directory(pending, above, depth, limit), large=F.count(F.when(F.col("shard").isNull(), 1))
        )
        found = pending.withColumn("cell", _prefix("hash", HASH_BITS - depth)).join(shards, "cell")
        placed.append(
            found.where("shard is not null").select(
                "doc_id",
                "n_bytes",
                F.expr(f"right(lpad(bin(shard.prefix), {HASH_BITS}, '0'), shard.depth)").alias("shard"),
                F.col("shard.depth").alias("depth"),
                F.col("shard.shard_bytes").alias("shard_bytes"),
            )
        )
        if not seen["large"]:
            break
        pending = found.where("shard is null").select("doc_id", "n_bytes", "hash")
        if depth == HASH_BITS:
            placed.append(_overflow_pages(pending, limit))
            break
        above, depth = depth + 1, min(HASH_BITS, depth + 16)
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out


def _overflow_pages(rows: DataFrame, limit: int) -> DataFrame:
    """Pages for rows whose whole hash is equal, filled in each task by itself."""
    rows = rows.withColumn("task", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    before = F.sum("n_bytes").over(Window.partitionBy("hash", "task").orderBy("at"))
    rows = rows.withColumn("page", F.floor(before / F.greatest(F.lit(limit // 2), F.col("n_bytes"))))
    rows = rows.withColumn("shard", F.concat(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.format_string("+%d.%d", "task", "page")))
    size = F.sum("n_bytes").over(Window.partitionBy("shard"))
    return rows.select("doc_id", "n_bytes", "shard", F.lit(HASH_BITS).alias("depth"), size.alias("shard_bytes"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, at 64 MiB of text a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"))
