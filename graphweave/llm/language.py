"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A language's profile is the list of its most frequent letter n-grams, of one to
three letters with word ends marked.  A document is given the language whose profile
ranks the document's own most frequent n-grams most alike: the distance is the sum of
how far out of place each n-gram is, and an n-gram missing from the profile counts
as a full profile length.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphweave.sources.tables import read_table

PROFILE_SIZE = 300
UNKNOWN = "und"
#: n-gram counts are handed to Spark whenever a task has gathered so many.
_FLUSH = 2_000_000


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint64)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed 21 bits a letter, and how often each occurs."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]  # one mark between words
    if len(codes) < 3:
        return codes[:0], np.empty(0, np.int64)
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = (pairs[:-1] << np.uint64(21)) | codes[2:]
    return np.unique(np.concatenate((codes[codes != 0], pairs, triples)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equal counts in n-gram order."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of each language in ``docs`` (``text, lang``), from every whole text.

    Rows with a null language or text teach nothing.  What comes to the driver
    is ``size`` n-grams a language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                held: list = []
                n = 0
                for k, text in enumerate(texts):
                    held.append(ngrams(text))
                    n += len(held[-1][0])
                    if n > _FLUSH or k == len(texts) - 1:
                        grams, where = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
                        total = np.bincount(where, np.concatenate([c for _, c in held]), len(grams))
                        yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": total.astype(np.int64)})
                        held, n = [], 0

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        docs.select("lang", "text")
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= size)
    )
    profiles = top.toPandas().sort_values(["lang", "place"])
    return {lang: rows["gram"].to_numpy(np.uint64) for lang, rows in profiles.groupby("lang")}


def closest(text: str | None, profiles: dict[str, tuple[np.ndarray, np.ndarray]], size: int) -> tuple[str, float]:
    """The language at the least out-of-place distance, and its likeness from 0 to 1.

    ``profiles`` holds each language's n-grams in n-gram order, and their places.
    Of equally close languages the first by name wins.
    """
    grams = ranked(*ngrams(text), size)
    if not len(grams) or not profiles:
        return UNKNOWN, 0.0
    best, least = UNKNOWN, np.inf
    for lang, (known, places) in sorted(profiles.items()):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        off = np.where(known[at] == grams, np.minimum(np.abs(places[at] - np.arange(len(grams))), size), size)
        if off.sum() < least:
            best, least = lang, off.sum()
    return best, float(1 - least / (size * len(grams)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id, lang_pred, score`` of each document, judged by its whole text alone.

    ``score`` is 1 for identical rankings and 0 where nothing agrees.  A
    text that is null or has no letter gets ``und`` and 0, as does every text when there are no profiles.
    """
    known = {lang: (np.sort(p), np.argsort(p)) for lang, p in profiles.items() if len(p)}

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [closest(text, known, size) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]}
            )

    narrow = docs.select("doc_id", "text")
    return narrow.mapInPandas(predict, f"doc_id {dict(narrow.dtypes)['doc_id']}, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    found = identify(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
