"""Out-links of a hub are spread over several partitions and still joined exactly once."""

from collections import Counter

from pyspark.sql import functions as F

from graphweave.operators.links import spread_links


def test_hub_is_split_and_joined_once(spark):
    # Vertex 1 holds about 90% of the links; the rest are spread thinly.
    rows = [(1, d) for d in range(2, 902)] + [(s, s + 1) for s in range(1000, 1100)]
    links = spark.createDataFrame(rows, "src bigint, dst bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        spread = spread_links(links)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    try:
        heavy = {r.src: r.parts for r in spread.heavy.collect()}
        assert list(heavy) == [1] and heavy[1] > 1
        sizes = Counter(r.p for r in spread.links.select(F.spark_partition_id().alias("p")).collect())
        # Without the split one partition would hold 900 of the 1000 links.
        assert max(sizes.values()) < 0.2 * len(rows)

        senders = spark.createDataFrame([(1, "hub"), (1000, "small"), (5, "none")], "src bigint, tag string")
        for rows_hint in (3, 10**9):  # broadcast senders, then shuffle them
            got = Counter((r.src, r.dst, r.tag) for r in spread.join(senders, rows_hint).collect())
            want = Counter([(1, d, "hub") for d in range(2, 902)] + [(1000, 1001, "small")])
            assert got == want
    finally:
        spread.unpersist()


def test_no_heavy_sources_in_an_even_graph(spark):
    links = spark.createDataFrame([(s, (s * 7) % 50) for s in range(50)], "src bigint, dst bigint")
    spread = spread_links(links)
    try:
        assert spread.heavy.count() == 0
        assert spread.links.count() == 50
    finally:
        spread.unpersist()
