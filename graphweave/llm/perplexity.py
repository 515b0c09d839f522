"""Quality classification by perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each character from the two before it.  It is trained, a language at a time, on
all documents labelled good and not toxic.  Documents are dealt into blocks of bounded size; each block
lists its distinct trigrams, the lists are joined with the trigram counts of the
trusted text, and the probabilities go back to the blocks that asked for them.  So neither the model
nor the corpus is ever held in one place.

A tenth of the trusted documents is kept from training.  A language's threshold is a high quantile
of their perplexity, and documents above it are rejected.  The quantile is the one that best separates them from
the documents labelled toxic or poor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.runtime import checkpoint
from graphweave.sources.tables import read_table

#: Shares of trusted documents that a threshold may keep.
QUANTILES = [k / 200 for k in range(180, 200)]
BLOCK_BYTES = 16 * 2**20
#: Probability mass that the lowest order spreads over characters never seen.
CHARACTERS = 1_114_112
_LOW = 2**21 - 1


def trigrams(text: str) -> np.ndarray:
    """The character trigrams of a text, 21 bits a character, two blanks before the first."""
    codes = np.frombuffer(("\0\0" + text).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")


def _blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """``block, doc_id, lang, body``: documents with compressed texts, dealt by id."""

    def squeeze(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["body"] = [zlib.compress((t or "").encode("utf-8", "surrogatepass"), 1) for t in batch.pop("text")]
            yield batch

    narrow = docs.select(_block(n_blocks), "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return narrow.mapInPandas(squeeze, "block long, doc_id long, lang string, body binary")


def _text(body: bytes) -> str:
    return zlib.decompress(body).decode("utf-8", "surrogatepass")


def _count_block(docs: pd.DataFrame, trusted: pd.DataFrame) -> pd.DataFrame:
    """Every distinct trigram of a block by language, and its count in trusted documents."""
    ids, found = set(trusted["doc_id"]), []
    for lang, rows in docs.groupby("lang"):
        parts = [[], []]
        for number, body in zip(rows["doc_id"], rows["body"], strict=True):
            keys, n = np.unique(trigrams(_text(body)), return_counts=True)
            parts[0].append(keys)
            parts[1].append(n if number in ids else np.zeros_like(n))
        keys, where = np.unique(np.concatenate(parts[0]), return_inverse=True)
        n = np.bincount(where, np.concatenate(parts[1]), len(keys)).astype(np.int64)
        found.append(pd.DataFrame({"block": docs["block"].iloc[0], "lang": lang, "gram": keys, "n": n}))
    return pd.concat(found) if found else pd.DataFrame(columns=["block", "lang", "gram", "n"])


def _score_block(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The perplexity of each document of a block from the probabilities of its trigrams."""
    tables = {lang: rows.sort_values("gram") for lang, rows in known.groupby("lang")}
    scores = []
    for lang, body in zip(docs["lang"], docs["body"], strict=True):
        keys = trigrams(_text(body))
        if len(keys):
            own = tables[lang]
            logs = own["log_p"].to_numpy()[np.searchsorted(own["gram"].to_numpy(), keys)]
            scores.append(float(np.exp(min(700.0, -logs.mean()))))
        else:
            scores.append(None)
    return pd.DataFrame({"doc_id": docs["doc_id"], "lang": docs["lang"], "perplexity": scores})


def _order(counts: DataFrame, context: Column) -> tuple[DataFrame, DataFrame]:
    """Discounted counts of one order, and each context's total and back-off weight.

    ``counts`` has ``lang, gram, n``.  The three discounts follow from how many n-grams occur once to four times.
    """
    times = [F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)]
    spread = counts.groupBy("lang").agg(*times)
    y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1))
    ratio = lambda k: F.greatest(
        F.lit(0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.greatest(F.col(f"n{k}"), F.lit(1))
    )
    spread = spread.select("lang", *[F.least(ratio(k), F.lit(k - 0.1)).alias(f"d{k}") for k in (1, 2, 3)])
    off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    cut = counts.join(F.broadcast(spread), "lang").select("lang", "gram", "n", off.alias("off"), context.alias("context"))
    totals = cut.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("freed"))
    return cut.select("lang", "gram", (F.col("n") - F.col("off")).alias("rest")), totals


def log_probabilities(counts: DataFrame) -> DataFrame:
    """``lang, gram, log_p`` of every trigram listed in ``counts`` (``lang, gram, n``), unseen ones (n = 0) too."""
    gram = F.col("gram")
    pair, last, middle = gram.bitwiseAND(2**42 - 1), gram.bitwiseAND(_LOW), F.shiftright(gram, 21)
    three = counts.where("n > 0")
    two = three.groupBy("lang", pair.alias("gram")).agg(F.count("*").alias("n"))
    one = two.groupBy("lang", last.alias("gram")).agg(F.count("*").alias("n"))
    out = counts.select("lang", "gram", pair.alias("pair"), last.alias("last"), F.lit(1.0 / CHARACTERS).alias("p"))
    for level, key, context in ((one, "last", F.lit(0)), (two, "pair", middle), (three, "gram", middle)):
        rest, totals = _order(level, context)
        before = F.lit(0) if key == "last" else F.shiftright(F.col(key), 21)
        out = out.join(rest.withColumnRenamed("gram", key), ["lang", key], "left").withColumn("context", before)
        out = out.join(totals, ["lang", "context"], "left")
        share = (F.coalesce("rest", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total")
        out = out.select("lang", "gram", "pair", "last", F.coalesce(share, "p").alias("p"))
    return out.select("lang", "gram", F.log("p").alias("log_p"))


def thresholds(judged: DataFrame) -> DataFrame:
    """``lang, threshold, toxic_caught, clean_lost`` from documents not trained on (``lang, perplexity, kind``).

    ``kind`` is clean, toxic or poor.  Of the clean documents' quantiles, the one is taken at which the mean of the shares
    of toxic and of poor documents above it exceeds the share of clean ones by most; without either, the highest.
    """
    clean = F.when(F.col("kind") == "clean", F.col("perplexity"))
    at = judged.groupBy("lang").agg(F.percentile_approx(clean, QUANTILES, 10000).alias("at"))

    def choice(k: int) -> Column:
        limit = F.get("at", F.lit(k))
        above = lambda kind: F.avg(F.when(F.col("kind") == kind, (F.col("perplexity") > limit).cast("double")))
        toxic, poor = above("toxic"), above("poor")
        gain = (F.coalesce(toxic, poor, F.lit(0.0)) + F.coalesce(poor, toxic, F.lit(0.0))) / 2 - above("clean")
        return F.struct(
            gain.alias("gain"),
            F.max(limit).alias("threshold"),
            toxic.alias("toxic_caught"),
            above("clean").alias("clean_lost"),
        )

    best = F.array_max(F.array(*[choice(k) for k in range(len(QUANTILES))])).alias("best")
    best = judged.join(F.broadcast(at), "lang").groupBy("lang").agg(best)
    return best.select("lang", "best.threshold", "best.toxic_caught", "best.clean_lost")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, perplexity, threshold, kept, toxic_caught, clean_lost`` of each document (``doc_id, text, lang``).

    The last two are shares in the document's language: of the toxic documents that the threshold
    rejects, and of the clean ones, both among the labelled documents that it was chosen on.

    ``labels`` has ``doc_id, quality, toxic``.  A null or empty text has no perplexity and is rejected.  A
    language without held-out trusted documents has no threshold, and its documents are kept; a null language counts
    as one language.  Repeated rows are each returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    n_blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = _blocks(docs, n_blocks)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(10)) == 0
    good = labels.where("quality = 1 and toxic = 0").select("doc_id", held_out.alias("held_out")).distinct()
    taught = good.where("not held_out").select(_block(n_blocks), "doc_id")
    listed = blocks.groupBy("block").cogroup(taught.groupBy("block"))
    listed, _ = checkpoint(listed.applyInPandas(_count_block, "block long, lang string, gram long, n long"))
    counts, _ = checkpoint(listed.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    known = listed.select("block", "lang", "gram").join(log_probabilities(counts), ["lang", "gram"])
    scored = blocks.groupBy("block").cogroup(known.groupBy("block"))
    scored, _ = checkpoint(scored.applyInPandas(_score_block, "doc_id long, lang string, perplexity double"))
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").alias("kind")
    judged = labels.select("doc_id", kind).where("kind is not null").distinct()
    judged = judged.unionByName(good.where("held_out").select("doc_id", F.lit("clean").alias("kind")))
    limits = thresholds(scored.join(judged, "doc_id"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "perplexity", "threshold", kept.alias("kept"), "toxic_caught", "clean_lost"
    )


def perplexity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
