"""Groups of documents with similar shingle sets, found by an exact join of parity sketches.

A document's shingles are hashed to the bits of a wide sketch, and each flips its bit.  A shingle that
only one of two documents has can change one bit at most, so two sketches differ in no more
bits than the sets have shingles apart.

The sketch is cut into segments.  Similar sets of nearly equal size are apart in a known number of
shingles, which can spoil only as many segments, so all other segments are equal.  Documents are therefore
joined on single segments, within bands of set size that share one segment count.  Since several segments
must agree, each document may leave out the emptiest ones, in an order that is the same for all documents,
and still share a segment with every similar document.  These emptiest segments are those that unrelated
documents have in common.  No link is lost by any of this; what the join finds is then verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphweave.llm.near_duplicates import components_of_links, shingle_set
from graphweave.llm.words import mix
from graphweave.runtime import broadcast_if_small, checkpoint, row_count, stored
from graphweave.sources.tables import read_table

PERCENT = 80
#: Bits in a segment of the sketch, as a power of two.
SEGMENT_BITS = 16


def most_apart(size: int, other: int, percent: int = PERCENT) -> int:
    """The most shingles that linked sets of these sizes have apart."""
    return (100 - percent) * (size + other) // (100 + percent)


def segment_keys(shingles: np.ndarray, band: int, percent: int = PERCENT) -> np.ndarray:
    """Keys of the segments that a document enters in a size band (sizes from ``2^band`` to below ``2^(band + 1)``).

    ``shingles`` are distinct hashes in order of value.
    """
    top = 2 ** (band + 1) - 1
    largest = min(top, 100 * len(shingles) // percent)
    # A tenth more segments than the largest sets need, so that these can leave out some as well.
    segments = most_apart(top, top, percent) * 11 // 10 + 2
    needed = most_apart(len(shingles), largest, percent) + 1
    high, low = shingles >> np.uint64(32), shingles & np.uint64(2**SEGMENT_BITS - 1)
    bits, flips = np.unique(((high * np.uint64(segments)) >> np.uint64(32) << np.uint64(SEGMENT_BITS)) | low, return_counts=True)
    bits = bits[flips % 2 == 1]
    segment = (bits >> np.uint64(SEGMENT_BITS)).astype(np.int64)
    filled = np.bincount(segment, minlength=segments)
    key = np.arange(segments, dtype=np.uint64)
    np.bitwise_xor.at(key, segment, mix(bits, 3))
    key = mix(key, band)
    return key[np.lexsort((key, -filled))[:needed]].astype(np.int64)


def bands_of(size: int, percent: int = PERCENT) -> list[int]:
    """The band of a set's own size, and the next one if a larger similar set may lie there."""
    own = size.bit_length() - 1
    return [own, own + 1] if 100 * size >= percent * 2 ** (own + 1) else [own]


def sketched(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, segments``: a null ``set_key`` marks a document without words."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(text)
                if len(own):
                    with np.errstate(over="ignore"):
                        key = f"{int(mix(own, 1).sum()):016x}{int(mix(own, 2).sum()):016x}"
                    rows.append((len(own), key, np.concatenate([segment_keys(own, b, percent) for b in bands_of(len(own), percent)])))
                else:
                    rows.append((0, None, []))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "segments"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.mapInPandas(build, "doc_id long, n_shingles long, set_key string, segments array<long>")


def shared_segments(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """``key, doc, size, shared``: groups of ``representatives`` (``doc``) that have the same segment.

    Segments that the same documents have are one group, named by a hash of its members.  ``size`` counts the
    segments that a document entered and ``shared`` those that others entered too.
    """
    entered = sets.select(F.col("doc_id").alias("doc"), F.size("segments").alias("size"), F.explode("segments").alias("segment"))
    others = Window.partitionBy("segment")
    several = (
        entered.withColumn("least", F.min("doc").over(others))
        .withColumn("most", F.max("doc").over(others))
        .withColumn("key", F.bit_xor(F.xxhash64("doc")).over(others))
        .where("least < most")
        .groupBy("key", "doc")
        .agg(F.max("size").alias("size"), F.count("*").alias("segments"))
    )
    several, _ = checkpoint(several.join(representatives, "doc", "left_semi"))
    groups = several.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = several.groupBy("doc").agg(F.sum("segments").alias("shared"))
    return several.drop("segments").join(groups, "key").join(shared, "doc")


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by the similarity of their shingle sets.

    Two documents are linked when the intersection of their sets of five-word shingles is at least ``percent``
    hundredths of the union.  A component is named by its smallest ``doc_id``.  A document
    without words or text has an empty set and is linked with nothing; one with fewer than five words has
    a single shingle.  Rows that repeat a ``doc_id`` are each returned, with the component of that id.  A
    null ``doc_id`` has a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every, _ = checkpoint(sketched(docs, percent))
    sets = every.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    copies, _ = checkpoint(sets.groupBy("set_key").agg(F.min("doc_id").alias("first")))
    buckets, found = checkpoint(shared_segments(sets, copies.select(F.col("first").alias("doc"))), rows=row_count())
    out = every.drop("segments").join(copies, "set_key", "left")
    component = F.coalesce("first", "doc_id")
    if found["rows"]:
        candidates, ids = stored(buckets.select(F.col("doc").alias("doc_id")).distinct(), n=row_count())
        texts, _ = stored(docs.join(broadcast_if_small(candidates, ids["n"]), "doc_id").dropDuplicates(["doc_id"]))
        pointers = components_of_links(texts, buckets, percent)
        out = out.join(pointers.withColumnRenamed("id", "first"), "first", "left")
        component = F.coalesce("component", "first", "doc_id")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def similar_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents, linked at a similarity of 0.8."""
    return similar_groups(read_table(spark, data_dir, "documents"))
