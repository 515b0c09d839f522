"""Ingest of the two raw text files of a social graph export.

* The **user-names file** has one user per line: an id, a tab, the name, and
  possibly more tab-separated fields.  Trailing tabs are dropped before the
  split; a line with fewer than two fields is skipped unchecked; the id is the
  first field without surrounding spaces and control characters; the name is
  the second field exactly as written.
* The **adjacency file** has an origin id followed by the ids it points to,
  separated by single spaces.  Trailing spaces are dropped before the split;
  a line with fewer than two tokens is skipped unchecked; every token must be
  a signed 64-bit whole number, and one bad token quarantines the whole line.

By default bad lines do not fail a job: each parse labels every line ``ok``,
``skipped`` or ``rejected``, and the ingest jobs write good rows and rejected
lines into one Parquet table partitioned by that label, in a single pass over
the input.  ``strict=True`` fails instead, as a plain reader of these files
would.
The parse itself is a projection of built-in string and array functions, so
it runs inside whole-stage code on any number of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphweave.functions.parsing import as_long, strip_trailing, trim_control

OK, SKIPPED, REJECTED = "ok", "skipped", "rejected"

NAME_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("bad_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

ADJACENCY_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("bad_token", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


# -- user-names file ---------------------------------------------------------


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Label each names line: ``line, status, id, name, bad_id``."""
    fields = F.split(strip_trailing(F.col("line"), "\t"), "\t")
    id_text = trim_control(fields.getItem(0))
    parsed = lines.select(
        F.col("line"), F.size(fields).alias("_n"), id_text.alias("_id_text"), F.get(fields, 1).alias("name")
    ).withColumn("id", as_long(F.col("_id_text")))
    status = (
        F.when(F.col("_n") < 2, F.lit(SKIPPED)).when(F.col("id").isNull(), F.lit(REJECTED)).otherwise(F.lit(OK))
    )
    return parsed.select(
        "line",
        status.alias("status"),
        "id",
        "name",
        F.when(status == REJECTED, F.col("_id_text")).alias("bad_id"),
    )


def read_user_names(lines: DataFrame) -> DataFrame:
    """Parsed names rows ``id, name``: one per good line, repeats kept."""
    return parse_name_lines(lines).where(F.col("status") == OK).select("id", "name")


def name_line_rejects(lines: DataFrame) -> DataFrame:
    """The quarantined names lines: ``line`` as stored and the ``bad_id`` text."""
    return parse_name_lines(lines).where(F.col("status") == REJECTED).select("line", "bad_id")


# -- adjacency file ----------------------------------------------------------


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Label each adjacency line: ``line, status, ids, bad_token``.

    ``ids`` holds every token read as a long (null where a token is bad);
    ``bad_token`` is the first bad token from the left, or the empty string
    for a leading or doubled space.
    """
    tokens = F.split(strip_trailing(F.col("line"), " "), " ")
    parsed = lines.select(F.col("line"), tokens.alias("_tokens")).select(
        "line",
        "_tokens",
        F.transform("_tokens", as_long).alias("ids"),
    )
    bad = F.get(F.filter("_tokens", lambda t: as_long(t).isNull()), 0)
    status = (
        F.when(F.size("_tokens") < 2, F.lit(SKIPPED))
        .when(F.exists("ids", lambda i: i.isNull()), F.lit(REJECTED))
        .otherwise(F.lit(OK))
    )
    return parsed.select(
        "line",
        status.alias("status"),
        "ids",
        F.when(status == REJECTED, bad).alias("bad_token"),
    )


def _edges_of(parsed: DataFrame) -> DataFrame:
    """One ``src, dst`` row per neighbour token of each good line."""
    good = parsed.where(F.col("status") == OK)
    return good.select(
        F.col("ids").getItem(0).alias("src"),
        F.explode(F.slice("ids", 2, F.size("ids") - 1)).alias("dst"),
    )


def read_adjacency(lines: DataFrame) -> DataFrame:
    """Directed edges ``src, dst``: one per neighbour token of every good line."""
    return _edges_of(parse_adjacency_lines(lines))


def adjacency_line_rejects(lines: DataFrame) -> DataFrame:
    """The quarantined adjacency lines: ``line`` as stored and the first ``bad_token``."""
    return parse_adjacency_lines(lines).where(F.col("status") == REJECTED).select("line", "bad_token")


# -- validation summary ------------------------------------------------------


def _summary(parsed: DataFrame, source: str, yielded) -> DataFrame:
    def lines_with(status: str):
        return F.count(F.when(F.col("status") == status, 1))

    return parsed.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("line_count"),
        lines_with(OK).alias("used"),
        lines_with(SKIPPED).alias("skipped"),
        lines_with(REJECTED).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("status") == OK, yielded)), F.lit(0)).cast("bigint").alias("output_rows"),
    )


def ingest_summary(name_lines: DataFrame, adjacency_lines: DataFrame) -> DataFrame:
    """Per input file: lines read, used, skipped and rejected, and rows produced.

    One global aggregate per file; the counts satisfy
    ``line_count = used + skipped + rejected``.
    """
    names = _summary(parse_name_lines(name_lines), "name_lines", F.lit(1))
    adjacency = _summary(parse_adjacency_lines(adjacency_lines), "adjacency_lines", F.size("ids") - 1)
    return names.unionByName(adjacency)


# -- ingest jobs that write tables ------------------------------------------


@dataclass(frozen=True)
class Ingested:
    """The written result of an ingest: good rows and the quarantine, read back."""

    rows: DataFrame
    rejects: DataFrame
    path: str


def name_rows_for_storage(lines: DataFrame) -> DataFrame:
    """Names lines in the stored layout: good rows keep ``id, name``, rejects ``line, bad_id``."""
    parsed = parse_name_lines(lines).where(F.col("status") != SKIPPED)
    ok = F.col("status") == OK
    return parsed.select(
        "id", "name", F.when(~ok, F.col("line")).alias("line"), "bad_id", "status"
    )


def adjacency_rows_for_storage(lines: DataFrame) -> DataFrame:
    """Adjacency lines in the stored layout: one edge row per neighbour, one row per reject."""
    parsed = parse_adjacency_lines(lines).where(F.col("status") != SKIPPED)
    none_long = F.lit(None).cast("bigint")
    none_text = F.lit(None).cast("string")

    def edge(dst):
        return F.struct(
            F.col("ids").getItem(0).alias("src"),
            dst.alias("dst"),
            none_text.alias("line"),
            none_text.alias("bad_token"),
        )

    reject = F.struct(
        none_long.alias("src"), none_long.alias("dst"), F.col("line").alias("line"), F.col("bad_token").alias("bad_token")
    )
    # One generator over a single scan: a good line expands into its edges,
    # a rejected line into one quarantine row.
    out = F.when(F.col("status") == OK, F.transform(F.slice("ids", 2, F.size("ids") - 1), edge)).otherwise(
        F.array(reject)
    )
    return parsed.select(F.inline(out), "status")


def stored_name_rows(spark: SparkSession, path: str) -> Ingested:
    """Read back a names table written by :func:`ingest_user_names`."""
    table = spark.read.schema(NAME_ROWS_SCHEMA).parquet(path)
    return Ingested(
        rows=table.where(F.col("status") == OK).select("id", "name"),
        rejects=table.where(F.col("status") == REJECTED).select("line", "bad_id"),
        path=path,
    )


def stored_adjacency_rows(spark: SparkSession, path: str) -> Ingested:
    """Read back an edge table written by :func:`ingest_adjacency`."""
    table = spark.read.schema(ADJACENCY_ROWS_SCHEMA).parquet(path)
    return Ingested(
        rows=table.where(F.col("status") == OK).select("src", "dst"),
        rejects=table.where(F.col("status") == REJECTED).select("line", "bad_token"),
        path=path,
    )


class MalformedLineError(ValueError):
    """A strict ingest met a line it would otherwise quarantine."""


def _refuse_rejects(parsed: DataFrame, what: str) -> None:
    bad = parsed.where(F.col("status") == REJECTED).select("line").first()
    if bad is not None:
        raise MalformedLineError(f"malformed {what} line: {bad.line!r}")


def ingest_user_names(lines: DataFrame, out_path: str, strict: bool = False) -> Ingested:
    """Parse names lines once and write good rows and the quarantine to ``out_path``.

    The table is partitioned by ``status`` (``ok`` / ``rejected``), so the
    parsed rows and the quarantine are two folders written by one job.  With
    ``strict`` a malformed line fails the job before anything is written.
    """
    if strict:
        _refuse_rejects(parse_name_lines(lines), "names")
    name_rows_for_storage(lines).write.partitionBy("status").parquet(out_path)
    return stored_name_rows(lines.sparkSession, out_path)


def ingest_adjacency(lines: DataFrame, out_path: str, strict: bool = False) -> Ingested:
    """Parse adjacency lines once and write the edges and the quarantine to ``out_path``.

    With ``strict`` a malformed line fails the job before anything is written.
    """
    if strict:
        _refuse_rejects(parse_adjacency_lines(lines), "adjacency")
    adjacency_rows_for_storage(lines).write.partitionBy("status").parquet(out_path)
    return stored_adjacency_rows(lines.sparkSession, out_path)
