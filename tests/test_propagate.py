"""Vertex programs read their edges once, however many rounds they run."""

from pyspark.sql import functions as F

from graphweave import operators as ops
from graphweave.operators.graph import Graph
from helpers import collect_map, graph_of


def test_edges_are_read_once_for_all_rounds(spark):
    read = spark.sparkContext.accumulator(0)

    def count(frames):
        for f in frames:
            read.add(len(f))
            yield f

    g = graph_of(spark, [(i, i + 1) for i in range(1, 7)])
    edges = g.edges.select("src", "dst", F.lit(2.0).alias("cost")).mapInPandas(count, "src bigint, dst bigint, cost double")
    start = F.when(F.col("id") == 1, F.lit(0.0)).otherwise(F.lit(float("inf")))
    step = F.col("src.far") + F.col("edge.cost")
    out = ops.propagate(
        Graph(g.vertices.select("id", start.alias("far")), edges),
        state="far",
        initial_msg=F.lit(float("inf")),
        update=F.least,
        merge=F.min,
        send_to_dst=F.when(step < F.col("dst.far"), step),
    )
    assert collect_map(out.vertices, value="far") == {i: 2.0 * (i - 1) for i in range(1, 8)}
    assert read.value == 6
