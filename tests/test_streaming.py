"""Streaming jobs: files arrive in pieces, the job stops and restarts, nothing is lost or repeated."""

import os
from collections import Counter

from pyspark.sql import functions as F

from graphweave.sources.text import adjacency_line_rejects, name_line_rejects, read_adjacency, read_user_names
from graphweave.streaming.follower_counts import (
    current_follower_counts,
    follow_stream,
    start_follower_counts,
    update_writer,
)
from graphweave.streaming.ingest import (
    adjacency_table,
    line_stream,
    start_adjacency_ingest,
    start_user_names_ingest,
    user_names_table,
)


def split_into_files(df, folder, pieces):
    """Write ``df`` as ``pieces`` separate Parquet files, one folder per piece."""
    parts = df.withColumn("_piece", F.abs(F.xxhash64(*df.columns)) % pieces)
    paths = []
    for i in range(pieces):
        path = f"{folder}/piece-{i}"
        parts.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def counts(rows):
    return Counter(tuple(r) for r in rows)


def run_in_pieces(spark, table, tmp_path, start, pieces=3):
    """Feed ``table`` to a stream one piece at a time, restarting the query each time."""
    staged = split_into_files(table, str(tmp_path / "staged"), pieces)
    source = tmp_path / "source"
    source.mkdir()
    for i, piece in enumerate(staged):
        # Publish the piece into the watched folder, then run until caught up and stop.
        for f in (p for p in os.listdir(piece) if p.endswith(".parquet")):
            os.link(f"{piece}/{f}", source / f"piece-{i}-{f}")
        start(str(source)).awaitTermination()
        # A second start with nothing new must change nothing.
        start(str(source)).awaitTermination()
    return str(source)


def test_names_stream_restarts_without_loss_or_repeats(spark, odd_tables, tmp_path):
    lines = spark.read.parquet(f"{odd_tables}/name_lines.parquet")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def start(source):
        return start_user_names_ingest(line_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    run_in_pieces(spark, lines, tmp_path, start)
    written = user_names_table(spark, out)
    assert counts(written.rows.collect()) == counts(read_user_names(lines).collect())
    assert counts(written.rejects.collect()) == counts(name_line_rejects(lines).collect())


def test_adjacency_stream_restarts_without_loss_or_repeats(spark, odd_tables, tmp_path):
    lines = spark.read.parquet(f"{odd_tables}/adjacency_lines.parquet")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def start(source):
        return start_adjacency_ingest(line_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    run_in_pieces(spark, lines, tmp_path, start)
    written = adjacency_table(spark, out)
    assert counts(written.rows.collect()) == counts(read_adjacency(lines).collect())
    assert counts(written.rejects.collect()) == counts(adjacency_line_rejects(lines).collect())


def test_follower_counts_restart_without_double_counting(spark, odd_tables, tmp_path):
    follows = spark.read.parquet(f"{odd_tables}/follows.parquet")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def start(source):
        return start_follower_counts(follow_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    run_in_pieces(spark, follows, tmp_path, start)
    got = {r.id: r.in_degree for r in current_follower_counts(spark, out).collect()}
    want = {r.dst_id: r["count"] for r in follows.groupBy("dst_id").count().collect()}
    assert got == want


def test_replayed_batch_is_counted_once(spark, tmp_path):
    """Running the sink twice for one batch id, as after a crash before the commit, counts it once."""
    out = str(tmp_path / "table")
    write = update_writer(out)
    write(spark.createDataFrame([(2, 2), (5, 1)], "id bigint, in_degree bigint"), 0)
    later = spark.createDataFrame([(2, 3)], "id bigint, in_degree bigint")
    write(later, 1)
    write(later, 1)
    got = {r.id: r.in_degree for r in current_follower_counts(spark, out).collect()}
    assert got == {2: 3, 5: 1}


def test_names_stream_from_raw_text_files(spark, tmp_path):
    # Made-up names lines, including a malformed one, written as a plain text file.
    source = tmp_path / "text"
    source.mkdir()
    (source / "part-0.txt").write_text("1\tAda\n x \tBo\n2\tCy\textra\n\n", encoding="utf-8")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    start_user_names_ingest(line_stream(spark, str(source), fmt="text"), out, ckpt).awaitTermination()
    written = user_names_table(spark, out)
    assert sorted(tuple(r) for r in written.rows.collect()) == [(1, "Ada"), (2, "Cy")]
    assert [tuple(r) for r in written.rejects.collect()] == [(" x \tBo", "x")]
