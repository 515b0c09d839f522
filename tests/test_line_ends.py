"""Lines from files with carriage returns, and tables stored as folders."""

from graphweave.sources.text import read_adjacency
from graphweave.streaming.follower_counts import streaming_follower_counts
from graphweave.streaming.ingest import streaming_user_names_ingest


def test_carriage_returns_are_not_part_of_a_number(spark):
    lines = spark.createDataFrame([("1 2\r",), ("1 3",)], "line string")
    assert [tuple(r) for r in read_adjacency(lines).select("src", "dst").collect()] == [(1, 3)]


def test_streams_read_tables_of_several_files(spark, small_tables, tmp_path):
    for name in ("name_lines", "follows"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streaming_user_names_ingest, streaming_follower_counts):
        one, many = job(spark, small_tables), job(spark, str(tmp_path))
        assert one.count() > 0
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
