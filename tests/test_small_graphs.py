"""Hand-worked small graphs: every operator against values computed by hand."""

import math

import pytest
from pyspark.sql import functions as F

from graphweave import operators as ops
from graphweave.operators import components
from graphweave.plans.social import (
    ingest_social,
    most_connected_report,
)
from helpers import collect_map, graph_of, model_components, vertices_of

INF = float("inf")

# A small weighted graph where the best path to 4 is found only after a worse one.
SMALL_EDGES = [(1, 2, 1.0), (1, 4, 2.0), (2, 4, 3.0), (3, 1, 1.0), (3, 4, 5.0)]
SMALL_NAMES = [(1, "one"), (2, "two"), (3, "three"), (4, "four")]

# An untidy export: duplicate edge, mutual pair, self-loop, an unnamed endpoint
# (9), an isolated user (7) and a one-token line (8) that makes no vertex.
UNTIDY_ADJACENCY = ["1 2 2 3", "2 1 3", "3 3 4", "4 9", "6 5", "8"]
UNTIDY_NAMES = ["1\tAda", "2\tBo", "3\tCy", "4\tDi", "5\tEli", "6\tFen", "7\tGus"]


@pytest.fixture(scope="module")
def small(spark):
    return graph_of(spark, SMALL_EDGES, SMALL_NAMES, weighted=True)


@pytest.fixture(scope="module")
def untidy(spark, tmp_path_factory):
    names = spark.createDataFrame([(x,) for x in UNTIDY_NAMES], "line string")
    adjacency = spark.createDataFrame([(x,) for x in UNTIDY_ADJACENCY], "line string")
    return ingest_social(names, adjacency, str(tmp_path_factory.mktemp("untidy"))).graph


def approx_map(df, value, places=6):
    return {k: round(v, places) for k, v in collect_map(df, value=value).items()}


def test_untidy_vertices_and_degrees(untidy):
    assert sorted(r.id for r in untidy.vertices.collect()) == [1, 2, 3, 4, 5, 6, 7, 9]
    assert collect_map(ops.degrees(untidy)) == {1: 4, 2: 4, 3: 5, 4: 2, 5: 1, 6: 1, 9: 1}


def test_name_repeated_reports_twice(spark, tmp_path):
    names = spark.createDataFrame([(x,) for x in UNTIDY_NAMES + ["3\tCyrus"]], "line string")
    adjacency = spark.createDataFrame([(x,) for x in UNTIDY_ADJACENCY], "line string")
    g = ingest_social(names, adjacency, str(tmp_path / "twice")).graph
    rows = [tuple(r) for r in most_connected_report(g, 3).collect()]
    assert rows == [(3, "Cy", 5), (3, "Cyrus", 5), (1, "Ada", 4)]
    assert collect_map(ops.degrees(g))[3] == 5


def test_components_keep_most_edges_out_of_the_loop(spark, monkeypatch):
    sizes = []
    real = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: (sizes.append(e.count()), real(e))[1])
    crowd = [(a, b) for a in range(10, 40) for b in range(10, 40)]
    # The edges from 55 to 15 and from 72 to 62 are neither end's smallest or largest neighbour.
    others = [(55, v) for v in (2, 15, 90)] + [(62, v) for v in (61, 72, 95)] + [(72, v) for v in (60, 96)] + [(15, 99)]
    edges = crowd + others + [(500, 501), (7, 7)]
    assert collect_map(ops.connected_components(graph_of(spark, edges))) == model_components(edges, [])
    assert max(sizes) <= 2 * len(vertices_of(edges))


def test_first_message_by_minimum(spark):
    g = graph_of(spark, [(1, 2, 5.0), (3, 2, 4.0), (2, 2, 1.0), (2, 1, 7.0)], weighted=True)
    msgs = ops.aggregate_messages(
        g, F.min, to_dst=F.when(F.col("edge.src") != F.col("edge.dst"), F.col("edge.weight")),
        with_vertex_attributes=False,
    )
    assert collect_map(msgs, value="msg") == {1: 7.0, 2: 4.0}


def test_triplets_carry_endpoint_names(small):
    rows = {(r.src.id, r.dst.id): (r.src.name, r.edge.weight, r.dst.name) for r in ops.triplets(small).collect()}
    assert rows[(3, 4)] == ("three", 5.0, "four")
    assert len(rows) == 5
