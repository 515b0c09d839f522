"""Benchmark decontamination: find test questions in documents, also with other numbers or names.

Texts become templates: numbers, units after numbers, and capitalised words turn into typed
slots.  Five-word windows of document templates are hash-joined with those of the benchmark.
Matches of one question at one offset must also fill its slots consistently: equal values stay
equal and different ones different.  A document holds a question when such matches cover at least
``MIN_COVER`` of the question's windows.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.words import SHINGLE_WORDS, mix, windows
from graphweave.sources.tables import read_table

MIN_COVER = 0.8
#: Words of a window that must be literal, unless the text has too few.
MIN_LITERALS = 2
#: Bits of the filter that spares most document windows the shuffle; its size does not depend on the data.
FILTER_BITS = 2**22
#: Codes of the slot types; literal words have greater ones.
NUMBER, UNIT, NAME = 1, 2, 3
UNITS = "mm cm m km g kg mg l ml s min h km/h mph % $ € £ ft in lb oz °c °f".split()
_PUNCTUATION = ".,;:!?()\"'"
_SPACE, _EDGE, _DIGIT, _UPPER = 1, 2, 4, 8


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its class, and a random value that upper and lower case share."""
    kinds, lower = np.zeros(sys.maxunicode + 1, np.uint8), np.arange(sys.maxunicode + 1, dtype=np.uint64)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isspace():
            kinds[code] = _SPACE
        elif char in _PUNCTUATION:
            kinds[code] = _EDGE
        elif char.isdecimal():
            kinds[code] = _DIGIT
        elif char.isupper():
            kinds[code], lower[code] = _UPPER, ord(char.lower()[0])
    return kinds, mix(lower)


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    steps = np.full((2, size), [[base], [pow(base, -1, 2**64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def words_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of each word without the punctuation around it.

    The code is a slot type, or the hash of a literal word.  A unit is one only after a number.
    """
    letters = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, values = _characters()
    kind = kinds[letters]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], kind == _SPACE, [True]))))
    starts, ends = edges[::2], edges[1::2]
    solid = np.flatnonzero(kind & (_SPACE | _EDGE) == 0)
    first = np.minimum(np.append(solid, len(letters))[np.searchsorted(solid, starts)], ends)
    last = np.maximum(np.append(solid, -1)[np.searchsorted(solid, ends) - 1] + 1, first)
    # Differences of running sums hash all words at once.
    power, inverse = _powers(1 << len(letters).bit_length())
    total = np.append(np.uint64(0), np.cumsum(values[letters] * power[: len(letters)]))
    codes = mix((total[last] - total[first]) * inverse[first]) | np.uint64(4)
    digits = np.append(0, np.cumsum(kind == _DIGIT))
    number = digits[last] > digits[first]
    unit = np.append(False, number[:-1]) & np.isin(codes, _unit_codes()) if number.any() else number
    name = np.append(kind, 0)[first] == _UPPER
    return first, last, np.select([number, unit, name], [np.uint64(k) for k in (NUMBER, UNIT, NAME)], codes)


@functools.cache
def _unit_codes() -> np.ndarray:
    return words_of(" ".join(UNITS))[2]


def template_windows(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key, window, at, n, slots``: windows of each template, ``n`` in all, with the words in their slots.

    With ``wanted``, a packed bit array, only windows whose bit is set are listed.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number, text in zip(batch["key"], batch["text"], strict=True):
                first, last, codes = words_of(text)
                width = min(SHINGLE_WORDS, len(codes))
                if not width:
                    continue
                literals = np.append(0, np.cumsum(codes > NAME))
                at = np.flatnonzero(literals[width:] - literals[:-width] >= min(MIN_LITERALS, width))
                keys = windows(codes)[at]
                n = len(keys)
                if wanted is not None:
                    bit = keys % np.uint64(FILTER_BITS)
                    hit = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    keys, at = keys[hit], at[hit]
                for window, start in zip(keys.astype(np.int64).tolist(), at.tolist(), strict=True):
                    slots = [text[first[i] : last[i]] for i in range(start, start + width) if codes[i] <= NAME]
                    rows.append((number, window, start, n, slots))
            yield pd.DataFrame(rows, columns=["key", "window", "at", "n", "slots"])

    narrow = texts.select(F.col(key).cast("long").alias("key"), "text")
    return narrow.mapInPandas(listed, "key long, window long, at long, n long, slots array<string>").withColumnRenamed("key", key)


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cover``: the benchmark items each document holds.

    Null texts hold nothing; rows with a null id are left out; repeated rows count once.
    """
    items = template_windows(benchmark.where("item_id is not null"), "item_id")
    items = items.toDF("item_id", "window", "item_at", "n", "item_slots")
    bits = items.select(F.col("window").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit"))
    flags = np.zeros(FILTER_BITS, np.uint8)
    flags[bits.distinct().toPandas()["bit"].to_numpy(np.int64)] = 1
    wanted = np.packbits(flags, bitorder="little")
    hits = template_windows(docs.where("doc_id is not null"), "doc_id", wanted).drop("n").join(items, "window")
    pair = F.explode_outer(F.arrays_zip("item_slots", "slots")).alias("pair")
    hits = hits.select("doc_id", "item_id", "item_at", "n", (F.col("at") - F.col("item_at")).alias("offset"), pair)
    runs = hits.groupBy("doc_id", "item_id", "n", "offset").agg(
        F.collect_set("item_at").alias("covered"), F.collect_set("pair").alias("pairs")
    )
    values = lambda side: F.size(F.array_distinct(F.col(f"pairs.{side}")))
    runs = runs.where((values("slots") == F.size("pairs")) & (values("item_slots") == F.size("pairs")))
    covered = F.size(F.array_distinct(F.flatten(F.collect_set("covered")))) / F.col("n")
    return runs.groupBy("doc_id", "item_id", "n").agg(covered.alias("cover")).where(F.col("cover") >= MIN_COVER).drop("n")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds and whether it holds any."""
    docs = read_table(spark, data_dir, "documents")
    found = find_questions(docs, read_table(spark, data_dir, "benchmark"))
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    items = F.coalesce("items", F.array().cast("array<long>"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", items.alias("items"), (F.size(items) > 0).alias("contaminated")
    )
