"""Continuous ingest of the user-names and adjacency files as append-only streams.

New files of lines appearing in the source folder are parsed with exactly the
rules of the batch ingest (:mod:`graphweave.sources.text`) and appended to one
Parquet table partitioned by ``status``: good rows under ``status=ok`` and the
quarantine under ``status=rejected``.  The file sink commits each micro-batch
in its own log, and the source offsets live in the checkpoint folder, so a
stop at any point followed by a restart neither loses nor repeats a row;
readers of the table see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphweave.runtime import new_output_dir
from graphweave.sources.text import (
    Ingested,
    adjacency_rows_for_storage,
    name_rows_for_storage,
    stored_adjacency_rows,
    stored_name_rows,
)


def line_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``line`` rows from files appended to ``source_dir``.

    ``fmt`` is ``parquet`` (files with a ``line`` column) or ``text`` (one
    line per text line); ``file_pattern`` keeps only matching file names.
    """
    reader = spark.readStream
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(source_dir).withColumnRenamed("value", "line")
    return reader.schema("line string").parquet(source_dir)


def _start(rows: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(out_dir)


def start_user_names_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start parsing a stream of names lines into ``out_dir``; returns the running query.

    The default trigger processes everything available and stops; pass for
    example ``{"processingTime": "1 minute"}`` to keep running.
    """
    return _start(name_rows_for_storage(lines), out_dir, checkpoint_dir, trigger)


def start_adjacency_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start parsing a stream of adjacency lines into ``out_dir``; returns the running query."""
    return _start(adjacency_rows_for_storage(lines), out_dir, checkpoint_dir, trigger)


def user_names_table(spark: SparkSession, out_dir: str) -> Ingested:
    """The rows and quarantine written so far by :func:`start_user_names_ingest`."""
    return stored_name_rows(spark, out_dir)


def adjacency_table(spark: SparkSession, out_dir: str) -> Ingested:
    """The edges and quarantine written so far by :func:`start_adjacency_ingest`."""
    return stored_adjacency_rows(spark, out_dir)


def streaming_user_names_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``name_lines`` table of ``data_dir`` through the ingest; return the parsed rows."""
    out = out_dir or new_output_dir(spark, "names_stream")
    # As a pattern the path may be one file or a folder of them.
    lines = line_stream(spark, f"{data_dir}/name_lines.parque[t]")
    start_user_names_ingest(lines, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return user_names_table(spark, f"{out}/table").rows


def streaming_adjacency_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``adjacency_lines`` table of ``data_dir`` through the ingest; return the edges."""
    out = out_dir or new_output_dir(spark, "adjacency_stream")
    lines = line_stream(spark, f"{data_dir}/adjacency_lines.parque[t]")
    start_adjacency_ingest(lines, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return adjacency_table(spark, f"{out}/table").rows
