"""How far the word use of each source departs from the other sources of its language.

A source's share of a word is its count, raised by a small prior, over all its counts.  Shares are
whole billionths found by integer division, so results do not depend on the order of additions or on
how the work is divided.

Comparing sources word by word would read most of the vocabulary again and again only to find
that both sources hardly use it.  So the shares are kept as run-length columns: the vocabulary is
reordered until equal shares of a source lie together, each source becomes a short list of runs,
and two sources are compared once for each stretch in which neither changes, times its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphweave.runtime import checkpoint
from graphweave.sources.tables import read_table

#: A word belongs to a language's vocabulary if at least this many of its documents hold it.
MIN_DOCS = 30
#: Words reported for each source.
TOP_WORDS = 50
#: Added to each count, so that no share is zero.
PRIOR = 5
#: Shares (words times sources) compared in one task; larger vocabularies are divided.
BLOCK_SHARES = 1 << 16
#: Sources that one task compares with all others.
TILE_SOURCES = 256
#: Different words counted in a task before they are handed to Spark.
HELD_WORDS = 300_000

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and of any characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each word and the documents that hold it.

    Each group also has a row with an empty term, so groups without any word are listed too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def release() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, in_docs) in held.items():
                names = [b"", *n]
                yield pd.DataFrame(
                    {
                        "lang": lang,
                        "source": source,
                        "term": [w.decode("utf-8", "replace") for w in names],
                        "n": [n.get(w, 0) for w in names],
                        "docs": [in_docs.get(w, 0) for w in names],
                    }
                )
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                found = terms(text)
                n, in_docs = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(n)
                n.update(found)
                in_docs.update(set(found))
                size += len(n)
                if size > HELD_WORDS:
                    yield from release()
                    size = 0
        yield from release()

    parts = docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column) -> Column:
    """``1 + floor(10^9 * (count + PRIOR) / total)``, exact also where the product needs over 64 bits."""
    raised = (count + PRIOR).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", raised, total.cast("decimal(19,0)")) + 1


def gaps_between(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of share between the sources of one tile and all later sources of a block.

    ``rows`` holds a row without a term for each source, with the share of words that it never
    uses, and a row for each word that it does use.
    """
    used = rows["term"].notna()
    every = rows[~used].sort_values("source", ignore_index=True)
    place, words = pd.factorize(rows.loc[used, "term"])
    shares = np.repeat(every["share"].to_numpy()[:, None], len(words), axis=1)
    shares[every["source"].searchsorted(rows.loc[used, "source"]), place] = rows.loc[used, "share"]
    if len(words):
        different = np.array([len(np.unique(column)) for column in shares])
        shares = shares[:, np.lexsort(shares[np.argsort(-different, kind="stable")])]
    last = [np.append(np.flatnonzero(np.diff(column)), len(words) - 1) if len(words) else [] for column in shares]
    found = []
    for one in np.flatnonzero(every["tile"] == rows["part"].iloc[0]):
        for other in range(one + 1, len(every)):
            ends = np.union1d(last[one], last[other]).astype(np.int64)
            gap = np.abs(shares[one, ends] - shares[other, ends])
            found.append((one, other, int(gap @ np.diff(ends, prepend=-1))))
    one, other, value = np.array(found, np.int64).reshape(-1, 3).T
    names = every["source"].to_numpy()
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[one], "item": names[other], "value": value})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_words: int = TOP_WORDS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` lists every other source of the language with the sum of the differences between the two
    sources' shares over the language's vocabulary (0 if that is empty).  Part ``term`` lists
    up to ``top_words`` words that the source uses more than its language does, with that difference.
    Ranks begin at 1, largest value first, equal values by item.

    A null text, language or source counts as an empty string.  Each row is a document, repeated rows
    included.  A source without any word still has its pairs; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, _ = checkpoint(term_counts(texts))
    vocabulary = counts.where("term != ''").groupBy("lang", "term")
    vocabulary = vocabulary.agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    vocabulary, _ = checkpoint(vocabulary.drop("docs"))
    kept = counts.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "n", "in_lang")
    kept, _ = checkpoint(kept)

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("words"), F.sum("in_lang").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    tile = F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / TILE_SOURCES)
    words = F.coalesce("words", F.lit(0))
    groups = (
        counts.where("term = ''").select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .withColumn("tile", tile)
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
        .withColumn("total", F.coalesce("total", F.lit(0)) + PRIOR * words)
        .withColumn("lang_total", F.coalesce("lang_total", F.lit(0)) + PRIOR * words)
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(words * F.col("sources") / BLOCK_SHARES)))
        .withColumn("tiles", F.ceil(F.col("sources") / TILE_SOURCES))
    )
    groups, _ = checkpoint(groups)

    used = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total")))
    used, _ = checkpoint(used.withColumn("more", F.col("share") - share(F.col("in_lang"), F.col("lang_total"))))

    unused = F.when(F.col("total") > 0, share(F.lit(0), F.greatest("total", F.lit(1)))).otherwise(F.lit(0))
    columns = ["lang", "source", "term", "share", "tile", "block", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("part")]
    listed = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    listed = listed.withColumn("share", unused).withColumn("term", F.lit(None).cast("string")).select(columns)
    blocks = used.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).select(columns).unionByName(listed)
    gaps = blocks.groupBy("lang", "block", "part").applyInPandas(gaps_between, "lang string, source string, item string, value long")
    gaps = gaps.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = gaps.select("lang", "value", both.alias("pair"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    words = used.where("more > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.col("more").alias("value"))
    words = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_words)
    return pairs.unionByName(words)


def source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of every language differ, over all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
