"""Random small graphs: every algorithm against a plain-Python model of it."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphweave import operators as ops
from helpers import (
    collect_map,
    graph_of,
    model_components,
    model_triangles,
)

ids = st.integers(min_value=0, max_value=11)
edge_lists = st.lists(st.tuples(ids, ids), min_size=0, max_size=30)
weighted = st.lists(
    st.tuples(ids, ids, st.integers(min_value=0, max_value=9).map(float)), min_size=1, max_size=25
)
named = st.lists(ids, max_size=4).map(lambda xs: [(x, f"n{x}") for x in xs])

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def close_maps(a, b, rel=1e-9):
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(a[k], b[k], rel_tol=rel, abs_tol=1e-12), (k, a[k], b[k])


@SETTINGS
@given(edges=edge_lists, names=named)
def test_components_ignore_direction(spark, edges, names):
    g = graph_of(spark, edges, names)
    want = model_components(edges, names)
    assert collect_map(ops.connected_components(g)) == want
    flipped = graph_of(spark, [(b, a) for a, b in edges], names)
    assert collect_map(ops.connected_components(flipped)) == want


@SETTINGS
@given(edges=edge_lists, names=named)
def test_triangles(spark, edges, names):
    g = graph_of(spark, edges, names)
    got = collect_map(ops.triangle_count(g))
    assert got == model_triangles(edges, names)
    assert sum(got.values()) == 3 * ops.triangles_total(g).first()[0]


@SETTINGS
@given(edges=edge_lists, names=named)
def test_degrees_sum_to_twice_the_edges(spark, edges, names):
    g = graph_of(spark, edges, names)
    assert sum(collect_map(ops.degrees(g)).values()) == 2 * len(edges)
