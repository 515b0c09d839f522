"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

Each document is the set of its distinct five-word shingles.  A sketch of
``BANDS * ROWS`` coordinates is filled in rounds (fast similarity sketching, Dahlgaard,
Knudsen and Thorup, 2017): a round hashes every shingle into one coordinate, and the first
rounds to reach a coordinate decide it.  Large sets are done after a round or two; should
``t`` rounds leave a coordinate empty, one more round aimed at it fills it, so every
coordinate is filled for every set, and two sketches agree in a share of coordinates that
concentrates around the similarity of the sets.

Documents that agree in a whole band are candidates.  Exact copies are set aside first and
follow their representative.  Shingles that only one candidate has bound its similarity to all
others, which rules out most copies with many edits at once.  In each band bucket, all members are
compared with one pivot on the full sets.  Two members that are similar to each other, but not both to
the pivot, must differ from the pivot in part by the same shingles.  So only members that share
one of their rarest differences, and are not in one component yet, are compared further.  No link between different components is lost,
and a large group of copies costs about one comparison a copy, not one a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.words import SHINGLE_WORDS, hashed, mix, windows, words
from graphweave.operators.components import component_pointers
from graphweave.runtime import checkpoint, row_count
from graphweave.sources.tables import read_table

#: Documents at the least similarity asked for share a band with probability above 0.99999.
BANDS, ROWS = 20, 5
#: Members of a bucket compared in one task with one copy of a pivot's text.
MEMBERS_PER_COPY = 500


def shingle_set(text: str | None) -> np.ndarray:
    """Hashes of the distinct shingles of a text, in order of value."""
    return np.unique(windows(hashed(words(text)), SHINGLE_WORDS))


def sketch(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """A fast similarity sketch of a non-empty set: ``size`` coordinates, all filled."""
    empty = np.uint64(2**64 - 1)
    filled = np.full(size, empty)
    done = 0
    while done < size and (filled == empty).any():
        rounds = min(size - done, max(1, math.ceil(size * math.log(size) / len(shingles))))
        for k in range(done, done + rounds) if len(shingles) > 64 else [range(done, done + rounds)]:
            each = np.atleast_1d(np.array(k, np.uint64))
            with np.errstate(over="ignore"):
                values = mix(shingles[None, :] ^ mix(each + np.uint64(1))[:, None])
            place = ((values >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
            ranked = (each[:, None] << np.uint64(48)) | (values & np.uint64(2**48 - 1))
            np.minimum.at(filled, place.ravel(), ranked.ravel())
        done += rounds
    for place in np.flatnonzero(filled == empty):
        values = mix(shingles ^ mix(np.array([size + place + 1], np.uint64)))
        filled[place] = (np.uint64(size + place) << np.uint64(48)) | (values & np.uint64(2**48 - 1)).min()
    return filled


def band_keys(filled: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key for each band of ``rows`` coordinates."""
    return windows_of_bands(filled.reshape(-1, rows)).astype(np.int64)


def windows_of_bands(bands: np.ndarray) -> np.ndarray:
    key = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        key = mix(key ^ column)
    return key


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands``: a null ``set_key`` marks a document without words."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(text)
                if len(own):
                    with np.errstate(over="ignore"):
                        key = f"{int(mix(own, 1).sum()):016x}{int(mix(own, 2).sum()):016x}"
                    rows.append((len(own), key, band_keys(sketch(own))))
                else:
                    rows.append((0, None, []))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.mapInPandas(build, "doc_id long, n_shingles long, set_key string, bands array<long>")


def lone_shingles(texts: DataFrame) -> DataFrame:
    """``doc, alone``: how many of a document's shingles no other document of ``texts`` has, if any.

    These count against its similarity to every other document.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                sets = [shingle_set(text) for text in part["text"]]
                sizes = [len(own) for own in sets]
                owners = np.repeat(part["doc_id"].to_numpy(), sizes)
                yield pd.DataFrame({"shingle": np.concatenate(sets).astype(np.int64), "doc": owners})

    owners = texts.mapInPandas(listed, "shingle long, doc long").groupBy("shingle")
    owners = owners.agg(F.min("doc").alias("doc"), F.count("*").alias("n"))
    return owners.where("n = 1").groupBy("doc").agg(F.count("*").alias("alone"))


def compared(texts: DataFrame, pairs: DataFrame, percent: int, differences: bool = False) -> DataFrame:
    """The ``pairs`` (``src, dst``) compared on their full shingle sets.

    Adds ``linked`` (similar enough), the sizes ``n_src`` and ``n_dst`` of both sets, and
    ``apart``: if asked for, the shingles that only one of the two has, unless ``dst`` has no other partner.
    A ``dst`` with many partners is copied once for every few hundred of them.
    """
    partners = pairs.groupBy("dst").agg(F.count("*").alias("partners"))
    partners, _ = checkpoint(partners.withColumn("copies", F.ceil(F.col("partners") / MEMBERS_PER_COPY).cast("int")))
    members = (
        pairs.join(partners, "dst")
        .withColumn("copy", F.pmod(F.xxhash64("src"), "copies").cast("int"))
        .join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("member")), "src")
        .drop("copies")
    )
    pivots = partners.join(texts.withColumnRenamed("doc_id", "dst"), "dst").select(
        "dst", F.col("text").alias("pivot"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, own = None, np.empty(0, np.uint64)
        for batch in batches:
            rows = []
            for dst, pivot, member, n in zip(batch["dst"], batch["pivot"], batch["member"], batch["partners"], strict=True):
                if dst != last:
                    last, own = dst, shingle_set(pivot)
                other = shingle_set(member)
                apart = np.setxor1d(own, other, assume_unique=True)
                both = (len(own) + len(other) - len(apart)) // 2
                linked = 100 * both >= percent * (both + len(apart))
                rows.append((linked, len(other), len(own), apart.astype(np.int64) if differences and n > 1 else []))
            out = pd.DataFrame(rows, columns=["linked", "n_src", "n_dst", "apart"])
            out.insert(0, "dst", batch["dst"].to_numpy())
            out.insert(0, "src", batch["src"].to_numpy())
            yield out

    return members.join(pivots, ["dst", "copy"]).select("src", "dst", "pivot", "member", "partners").mapInPandas(
        compare, "src long, dst long, linked boolean, n_src long, n_dst long, apart array<long>"
    )


def pairs_by_differences(seen: DataFrame, percent: int) -> DataFrame:
    """Pairs (``src, dst``) of members of one pivot that may be linked, though not both are linked to it.

    For sets A and B and a pivot P, the shingles in which A and B differ are those in which
    just one of them differs from P.  If B is not linked to P but to A, then A and B share
    at least ``common`` differences from P, a number that follows from A and P.  Leaving out any ``common - 1``
    of A's differences therefore still leaves a shared one, so the rarest of them suffice to find B.
    B itself must have ``common`` shared differences of its own only if A is not linked to P either.

    ``component`` names what each member is already linked to; members of one component are not paired again.
    """
    less, more = 100 - percent, 100 + percent
    each = seen.select("dst", "src", "component", F.explode("apart").alias("shingle"))
    found = each.groupBy("dst", "shingle").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b"))
    found, _ = checkpoint(found.where("a < b").drop("a", "b"))
    shared = each.join(found, ["dst", "shingle"]).groupBy("dst", "src")
    shared = shared.agg(F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("shared"))
    apart = F.size("apart")
    members, _ = checkpoint(
        seen.withColumn("apart", apart)
        .join(shared, ["dst", "src"])
        .withColumn("common", F.floor((more * F.col("apart") + less * (F.col("n_dst") - F.col("n_src"))) / (2 * more)) + 1)
        .select("dst", "src", "component", "linked", "apart", "common", "shared", F.col("n_src").alias("size"), F.size("shared").alias("most"))
        .withColumn("enough", F.col("most") >= F.col("common"))
    )
    rarest = F.slice("shared", F.lit(1), (F.col("most") - F.col("common") + 1).cast("int"))
    one = members.where("enough").withColumn("shingle", F.explode(rarest)).drop("shared", "common", "enough")
    other = members.where("not linked").withColumn("shingle", F.explode("shared")).drop("shared", "common", "linked")
    other = other.select("dst", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("src", "component", "apart", "size", "most", "enough")])
    needed = more * (F.col("apart") + F.col("other_apart")) - less * (F.col("size") + F.col("other_size"))
    return (
        one.join(other, ["dst", "shingle"])
        .where("component != other_component")
        .where(F.col("linked") | (F.col("other_enough") & (F.col("src") < F.col("other_src"))))
        .where(2 * more * F.least("most", "other_most") >= needed)
        .select("src", F.col("other_src").alias("dst"))
        .distinct()
    )


def components_of_links(texts: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """``id, component`` of every document linked to one with a smaller id.

    ``buckets`` has a row (``key, doc, size, shared``) for each member of each band bucket.
    The member with the fewest shingles of its own is the pivot: it is the likeliest centre of a
    group of copies.
    """
    pivots = buckets.groupBy("key").agg(F.min(F.struct(F.col("size") - F.col("shared"), "doc"))["doc"].alias("dst"))
    pivots, _ = checkpoint(pivots)
    pairs = buckets.join(pivots, "key").where("doc != dst").select(F.col("doc").alias("src"), "dst").distinct()
    pairs, _ = checkpoint(pairs)
    seen, _ = checkpoint(compared(texts, pairs, percent, differences=True))
    links = seen.where("linked").select("src", "dst")
    pointers = component_pointers(links).toDF("id", "component")
    seen = seen.join(pointers.withColumnRenamed("id", "src"), "src", "left").withColumn("component", F.coalesce("component", "src"))
    # Most pivots have members of one component only, which need no further look.
    several = seen.groupBy("dst").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("dst")
    seen, left = checkpoint(seen.join(several, "dst"), n=row_count())
    if not left["n"]:
        return pointers
    further, n = checkpoint(pairs_by_differences(seen, percent), n=row_count())
    if not n["n"]:
        return pointers
    links = links.unionByName(compared(texts, further, percent).where("linked").select("src", "dst"))
    return component_pointers(links).toDF("id", "component")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of documents linked by similarity.

    Two documents are linked when their sets' intersection is at least ``percent``
    hundredths of their union.  A component is named by its smallest ``doc_id``, and that
    document is the one kept.  A document without words or text has an empty set and is linked with
    nothing.  One with fewer than five words has a single shingle.  Rows that repeat
    a ``doc_id`` are each returned, with the component of that id.  A null ``doc_id`` has
    a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every, _ = checkpoint(sketches(docs))
    sets = every.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    copies, _ = checkpoint(sets.groupBy("set_key").agg(F.min("doc_id").alias("first")))
    members = sets.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = members.select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"))
    several = members.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("key")
    buckets, found = checkpoint(members.join(several, "key").distinct(), n=row_count())
    pointers = None
    if found["n"]:
        candidates = buckets.select(F.col("doc").alias("doc_id")).distinct()
        texts, _ = checkpoint(docs.join(candidates, "doc_id").dropDuplicates(["doc_id"]))
        shared = F.col("size") - F.coalesce("alone", F.lit(0))
        buckets = buckets.join(lone_shingles(texts), "doc", "left").withColumn("shared", shared).drop("alone")
        buckets, _ = checkpoint(buckets.where(100 * F.col("shared") >= percent * F.col("size")))
        pointers = components_of_links(texts, buckets, percent)
    out = every.join(copies, "set_key", "left")
    if pointers is None:
        component = F.coalesce("first", "doc_id")
    else:
        out = out.join(pointers.withColumnRenamed("id", "first"), "first", "left")
        component = F.coalesce("component", "first", "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, linked at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
