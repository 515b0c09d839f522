"""Out-links laid out for loops that join a changing set of senders to them every round.

The links are hash-partitioned on their source and kept in memory (spilling to
disk) for the whole loop, so each round shuffles only the senders, or
broadcasts them when they are few.  Partitioning by source alone would put
every out-link of a hub into one partition and make one task do a hub's work
every round, so a source with more out-links than a partition should hold is
split into several *parts* by a hash of the target (salting), and its sender
row is repeated once per part.  Parts land in partitions by hash, so a heavy
source gets four times as many parts as it needs partitions, which keeps any
one partition from collecting many of them.  Only heavy sources are listed;
since each holds more than ``1 / partitions`` of all links there are fewer of
them than partitions, so that list is always small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.runtime import BROADCAST_ROW_LIMIT, partitions

#: Parts per partition's worth of out-links of a heavy source.
OVERSPLIT = 4


@dataclass(frozen=True)
class SpreadLinks:
    """Persisted links partitioned on ``(src, part)`` and the part count of heavy sources."""

    links: DataFrame
    heavy: DataFrame
    heavy_count: int
    count: int
    partitions: int

    def unpersist(self) -> None:
        self.links.unpersist()
        self.heavy.unpersist()

    def join(self, senders: DataFrame, sender_rows: int) -> DataFrame:
        """Join ``senders`` (keyed by ``src``) to their out-links.

        The senders are broadcast when ``sender_rows`` is small; otherwise they
        are shuffled onto the links' partitioning (the links stay put) and
        hashed per partition, each heavy source repeated once per part so its
        links are read by several tasks.
        """
        if self.heavy_count == 0:
            parts = senders.withColumn("part", F.lit(0))
        else:
            parts = (
                senders.join(F.broadcast(self.heavy), "src", "left")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
                .drop("parts")
            )
        # Repeating heavy senders adds at most (OVERSPLIT + 1) * partitions rows.
        rows = sender_rows + (OVERSPLIT + 1) * self.partitions
        if rows <= BROADCAST_ROW_LIMIT:
            parts = F.broadcast(parts)
        else:
            # Hash the senders of each partition and stream the cached links
            # through it, so the links are never sorted again round after round.
            parts = parts.hint("shuffle_hash")
        return parts.join(self.links, ["src", "part"]).drop("part")


def links_as_they_are(links: DataFrame) -> SpreadLinks:
    """Stored ``links`` for only a join or two, for which laying them out anew would not pay."""
    return SpreadLinks(links.withColumn("part", F.lit(0)), links.select("src").limit(0), 0, 0, partitions(links.sparkSession))


def spread_links(links: DataFrame) -> SpreadLinks:
    """Lay out ``links`` (``src``, ``dst`` and any other columns) for repeated joins from senders.

    ``links`` is computed once: it is cached while the out-link counts and the
    partitioned copy are built from it, and released once the copy is in place.
    """
    n = partitions(links.sparkSession)
    base = links.persist()
    try:
        out = base.groupBy("src").agg(F.count(F.lit(1)).alias("out")).persist()
        total = out.agg(F.sum("out")).first()[0] or 0
        per_part = max(1, -(-total // n))
        heavy = out.where(F.col("out") > per_part).select(
            "src", F.ceil(F.col("out") * F.lit(OVERSPLIT) / F.lit(per_part)).cast("int").alias("parts")
        )
        heavy = heavy.persist()
        heavy_count = heavy.count()
        out.unpersist()
        part = F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("parts")))
        spread = (
            base.join(F.broadcast(heavy), "src", "left")
            .withColumn("part", part.cast("int"))
            .drop("parts")
            .repartition(n, "src", "part")
            .persist()
        )
        spread.count()
    finally:
        base.unpersist()
    return SpreadLinks(spread, heavy, heavy_count, total, n)
