"""Quality rules: counts over each text, and what is left of it without its host's stock lines.

Normalised lines that more than ``MAX_DOCS`` distinct documents of a host contain are stock lines.
A document is rejected when the rest of it is too short or less than half of what it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.lines import WORD_GAP, line_rows, shared_lines
from graphweave.sources.tables import read_table

MIN_WORDS = 50
MAX_DOCS = 50
MIN_SHARE_LEFT = 0.5


def _count(array: Column | str) -> Column:
    return F.coalesce(F.size(array), F.lit(0)).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """``row, doc_id`` and the counts of each text; ``row`` identifies its content.

    A word of a three-word window that occurs twice or more counts as repeated, the first time included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\x0B\f\r]"))
    out = docs.select(
        F.xxhash64("doc_id", "text", "source").alias("row"),
        "doc_id",
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (_count(lines) - _count(F.array_distinct(lines))).alias("n_dup_lines"),
        F.transform(F.filter(F.split(text, WORD_GAP), lambda x: x != ""), lambda x: F.xxhash64(x)).alias("words"),
    )
    counts = [c for c in out.columns if c != "words"]
    # Windows in order of their hash: equal ones are neighbours.
    window = lambda x, i: F.struct(F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at"))
    out = out.select(
        *counts,
        _count("words").alias("n_words"),
        F.sort_array(F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
    )
    same = lambda a, b: F.coalesce(a["key"] == b["key"], F.lit(False))
    again = F.filter(
        "windows", lambda w, i: same(w, F.get("windows", i - 1)) | same(w, F.get("windows", i + 1))
    )
    out = out.select(*counts, "n_words", F.sort_array(F.transform(again, lambda w: w["at"])).alias("starts"))
    covered = F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3))))
    n_repeat = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return out.select(*counts, "n_words", n_repeat.alias("n_repeat_words"))


def quality_rules(docs: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """The counts of each document, ``base_failed``, ``n_words_left`` and the verdict ``kept``.

    Uses ``doc_id, text, source``; documents without a source form one host.  A null text has no
    words and fails.  Repeated rows each get the same result.
    """
    row = F.xxhash64("doc_id", "text", "source").alias("row")
    rows = line_rows(docs.select(row, "text", F.coalesce("source", F.lit("")).alias("source")), "row", count_words=True)
    stock = shared_lines(rows).where(F.col("n_docs") > max_docs).select("source", "line")
    removed = rows.join(stock, ["source", "line"]).select("row", "at", "n_words").distinct()
    removed = removed.groupBy("row").agg(F.sum("n_words").alias("n_removed"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    enough = (left >= MIN_WORDS) & (left >= MIN_SHARE_LEFT * F.col("n_words"))
    return text_counts(docs).join(removed, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
        left.alias("n_words_left"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))
