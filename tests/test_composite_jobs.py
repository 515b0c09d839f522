"""Jobs without reference SQL: approximate percentiles and the two multi-report jobs."""

import math

import pytest
from pyspark.sql import functions as F

from graphweave.plans import follow, social


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_approx_percentiles_within_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    degrees = sorted(r.degree for r in follow.degrees(spark, data_dir).collect())
    n = len(degrees)
    rows = follow.approx_degree_percentiles(spark, data_dir).orderBy("percentile").collect()
    assert [r.percentile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    previous = -1
    for r in rows:
        # Some position j with |j - p*N| <= 0.01*N + 1 must hold this degree.
        lo = max(1, math.ceil(r.percentile * n - 0.01 * n - 1))
        hi = min(n, math.floor(r.percentile * n + 0.01 * n + 1))
        assert r.degree in degrees[lo - 1 : hi]
        assert r.degree >= previous
        previous = r.degree


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_social_graph_job_equals_its_reports(spark, odd_tables, tmp_path):
    out = str(tmp_path / "job")
    job = social.social_graph_job(spark, odd_tables, out)
    by_report = {}
    for r in job.collect():
        by_report.setdefault(r.report, []).append((r.row_no, r.id, r.name, r.metric))
    assert list(by_report) == ["most_connected", "separation_from", "separation_between", "components"]
    for rows in by_report.values():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))

    def strip(rows):
        return [(i, n, float(m)) for _, i, n, m in rows]

    mc = _rows(social.social_most_connected_job(spark, odd_tables), "id", "name", "degree")
    assert strip(by_report["most_connected"]) == [(i, n, float(d)) for i, n, d in mc]
    sf = _rows(social.social_separation_from_job(spark, odd_tables), "id", "name", "hops")
    assert strip(by_report["separation_from"]) == sf
    sb = _rows(social.social_separation_between_job(spark, odd_tables), "dst", "hops")
    assert [(i, m) for _, i, n, m in by_report.get("separation_between", [])] == sb
    cc = _rows(social.social_component_report_job(spark, odd_tables), "id", "name", "component")
    assert strip(by_report["components"]) == [(i, n, float(c)) for i, n, c in cc]
    for report in ("most_connected", "separation_from", "separation_between", "components"):
        assert spark.read.parquet(f"{out}/reports/{report}").count() == len(by_report.get(report, []))


def test_social_ranking_job_equals_its_reports(spark, small_tables, tmp_path):
    job = social.social_ranking_job(spark, small_tables, str(tmp_path / "job"))
    got = {}
    for r in job.collect():
        got.setdefault(r.report, []).append((r.row_no, r.id, r.name, r.rank))
    conv = _rows(social.social_pagerank_converged_job(spark, small_tables), "id", "name", "rank")
    fixed = _rows(social.social_pagerank_static_job(spark, small_tables), "id", "name", "rank")
    for name, want in (("converged", conv), ("fixed_rounds", fixed)):
        rows = got[name]
        assert [r[0] for r in rows] == list(range(1, len(want) + 1))
        assert [(i, n) for _, i, n, _ in rows] == [(i, n) for i, n, _ in want]
        for (_, _, _, a), (_, _, b) in zip(rows, want):
            assert math.isclose(a, b, rel_tol=1e-6)


def test_job_arguments_change_the_reports(spark, small_tables, tmp_path):
    job = social.social_graph_job(spark, small_tables, str(tmp_path / "job"), root=14, target=5306, k=3, limit=5)
    counts = {r.report: r["count"] for r in job.groupBy("report").count().collect()}
    assert counts["most_connected"] == 3 and counts["separation_from"] == 5 and counts["components"] == 3
    row = job.where(F.col("report") == "separation_between").collect()
    assert all(r.id == 5306 for r in row)


def test_profiles_from_text_files_with_any_line_end(spark, small_tables, tmp_path):
    lines = {n: [r.line for r in spark.read.parquet(f"{small_tables}/{n}.parquet").collect()] for n in ("name_lines", "adjacency_lines")}
    found = []
    for number, end in enumerate(("\n", "\r", "\r\n")):
        for name, rows in lines.items():
            (tmp_path / f"{name}{number}").write_bytes(end.join(rows).encode())
        profiles = social.user_profiles_job(spark, str(tmp_path / f"name_lines{number}"), str(tmp_path / f"adjacency_lines{number}"))
        found.append({tuple(r)[:5] for r in profiles.collect()})
        assert profiles.count() == len(found[-1])
        total, rank = profiles.agg({"degree": "sum", "rank": "sum"}).select("sum(degree)", "sum(rank)").first()
        assert total == 2 * social.read_adjacency(spark, small_tables).count()
        assert abs(rank - len(found[-1])) < 1e-6
    assert found[0] == found[1] == found[2]
