"""Properties of the physical plans that matter at scale."""

import contextlib
import io

import pytest
from graphweave.plans import follow, social
from graphweave.sources.tables import follow_graph


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        follow.degrees,
        follow.most_connected,
        follow.triplets,
        follow.first_follow_time,
        follow.hop_distances,
        follow.connected_components,
        follow.triangle_count,
        follow.static_pagerank,
        follow.pagerank,
        social.ingest_summary,
    ],
)
def test_no_python_in_plans(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = plan_of(follow.degrees(spark, small_tables))
    assert "ReadSchema: struct<src_id:bigint,dst_id:bigint>" in plan
    assert "followed_at" not in plan


def test_partial_aggregation_before_shuffle(spark, small_tables):
    plan = plan_of(follow.degrees(spark, small_tables))
    assert "partial_count" in plan


def test_top_k_is_not_a_global_sort(spark, small_tables):
    plan = plan_of(follow.most_connected(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_root_filter_reaches_the_accounts_scan(spark, small_tables):
    g = follow_graph(spark, small_tables)
    plan = plan_of(g.vertices.where("id = 5306"))
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,5306)]" in plan
