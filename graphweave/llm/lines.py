"""Lines of texts, normalised and hashed, and how many documents of a host share them.

Lines end at line feeds.  Two lines are the same when they agree after trimming, lower-casing
and replacing digits.  Copies of a document say nothing about
how common its lines are, so documents with the same lines in the same order count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[ \t\n\x0B\f\r]+"
_BLANKS = " \t\x0b\f\r"


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANKS))


def line_key(line: Column) -> Column:
    """The hash of a normalised line."""
    return F.xxhash64(F.translate(F.lower(_trimmed(line)), "123456789", "000000000"))


def line_keys(text: str) -> Column:
    """The keys of all lines of a text column in order, null for lines without a word."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(_trimmed(x) != "", line_key(x)))


def line_rows(docs: DataFrame, key: str, count_words: bool = False) -> DataFrame:
    """A row for each line with a word: ``key``, ``source``, ``at``, ``line`` and the document's ``origin``.

    ``n_words`` is each line's number of words, or null unless asked for.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: _trimmed(x) != "")
    words = lambda x: F.size(F.split(_trimmed(x), WORD_GAP)) if count_words else F.lit(None).cast("int")
    each = F.transform(lines, lambda x: F.struct(line_key(x).alias("line"), words(x).alias("n_words")))
    rows = docs.select(key, "source", each.alias("lines"))
    rows = rows.select(key, "source", "lines", F.xxhash64("lines.line").alias("origin"))
    return rows.select(key, "source", "origin", F.posexplode("lines").alias("at", "each")).select(
        key, "source", "origin", "at", "each.line", "each.n_words"
    )


def shared_lines(rows: DataFrame) -> DataFrame:
    """``source, line, n_docs``: in how many distinct documents of the host each line occurs."""
    return rows.groupBy("source", "line").agg(F.count_distinct("origin").alias("n_docs"))
