"""Jobs over the text export of a social graph (a user-names file and an adjacency file).

Every job first ingests both raw files once (see :mod:`graphweave.sources.text`):
good rows and quarantined lines are written as tables under the job's output
folder, and everything after that reads those tables, never the raw text
again.  The graph's vertices are every named id and every edge endpoint;
edges keep repeats and self-loops.  Reports join to every parsed names row,
so an id named on two lines is reported twice and unnamed ids drop out.

The report jobs write their result as a table and return it read back, in
report order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphweave import operators as ops
from graphweave.operators.graph import Graph, build_graph
from graphweave.runtime import new_output_dir
from graphweave.sources.tables import read_table
from graphweave.sources.text import (
    Ingested,
    ingest_adjacency,
    ingest_user_names,
    read_lines,
)
from graphweave.sources.text import (
    ingest_summary as _ingest_summary,
)

ROOT = 5306
TARGET = 14
MAX_HOPS = 10
TOP = 10
NEAREST = 100
TOLERANCE = 1e-4
ITERATIONS = 20


@dataclass(frozen=True)
class SocialExport:
    """An ingested export: the written names and edge tables and the graph over them."""

    names: Ingested
    adjacency: Ingested
    graph: Graph
    path: str


def ingest_social(name_lines: DataFrame, adjacency_lines: DataFrame, out_dir: str) -> SocialExport:
    """Ingest both raw files into ``out_dir`` and build the graph over the written tables."""
    names = ingest_user_names(name_lines, f"{out_dir}/names")
    adjacency = ingest_adjacency(adjacency_lines, f"{out_dir}/edges")
    return SocialExport(names, adjacency, build_graph(names.rows, adjacency.rows), out_dir)


def _export(spark: SparkSession, data_dir: str, job: str, out_dir: str | None) -> SocialExport:
    out = out_dir or new_output_dir(spark, job)
    return ingest_social(read_table(spark, data_dir, "name_lines"), read_table(spark, data_dir, "adjacency_lines"), out)


def _written(df: DataFrame, path: str, *order: Column) -> DataFrame:
    df.write.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.orderBy(*order) if order else back


def _by_id_name() -> tuple[Column, Column]:
    """Tie-breakers of every named report: id, then name by code point."""
    return F.col("id").asc(), F.col("name").asc_nulls_last()


# -- the reports -------------------------------------------------------------


def most_connected_report(g: Graph, k: int = TOP) -> DataFrame:
    """The ``k`` named rows of highest degree: ``id, name, degree``."""
    named = ops.attach_names(ops.degrees(g), g.names)
    return ops.top_k(named, k, F.col("degree").desc(), *_by_id_name()).select("id", "name", "degree")


def separation_from_report(g: Graph, root: int = ROOT, limit: int = NEAREST) -> DataFrame:
    """The ``limit`` named rows nearest to ``root``: ``id, name, hops``."""
    named = ops.attach_names(ops.hop_distances(g, root, MAX_HOPS), g.names)
    return ops.top_k(named, limit, F.col("hops").asc(), *_by_id_name()).select("id", "name", "hops")


def separation_between_report(g: Graph, src: int = ROOT, dst: int = TARGET) -> DataFrame:
    """Hops from ``src`` to ``dst``: ``src, dst, hops`` (no row when ``dst`` is no vertex)."""
    return ops.separation_between(g, src, dst, MAX_HOPS)


def component_report(g: Graph, k: int = TOP) -> DataFrame:
    """The ``k`` named rows with the highest component labels: ``id, name, component``."""
    named = ops.attach_names(ops.connected_components(g), g.names)
    return ops.top_k(named, k, F.col("component").desc(), *_by_id_name()).select("id", "name", "component")


def rank_report(g: Graph, ranks: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` named rows of highest rank: ``id, name, rank``."""
    named = ops.attach_names(ranks, g.names)
    return ops.top_k(named, k, F.col("rank").desc(), *_by_id_name()).select("id", "name", "rank")


# -- ingest queries ------------------------------------------------------------


def read_user_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the names file; return the parsed ``id, name`` rows as written."""
    out = out_dir or new_output_dir(spark, "user_names")
    return ingest_user_names(read_table(spark, data_dir, "name_lines"), out).rows


def name_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the names file; return its quarantine ``line, bad_id`` as written."""
    out = out_dir or new_output_dir(spark, "user_names")
    return ingest_user_names(read_table(spark, data_dir, "name_lines"), out).rejects


def read_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the adjacency file; return the ``src, dst`` edges as written."""
    out = out_dir or new_output_dir(spark, "adjacency")
    return ingest_adjacency(read_table(spark, data_dir, "adjacency_lines"), out).rows


def adjacency_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the adjacency file; return its quarantine ``line, bad_token`` as written."""
    out = out_dir or new_output_dir(spark, "adjacency")
    return ingest_adjacency(read_table(spark, data_dir, "adjacency_lines"), out).rejects


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, used, skipped and rejected, and rows produced, per raw file."""
    return _ingest_summary(read_table(spark, data_dir, "name_lines"), read_table(spark, data_dir, "adjacency_lines"))


def build_social_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex table ``id, name`` of the export (least name per id, null if unnamed)."""
    export = _export(spark, data_dir, "social_vertices", out_dir)
    return _written(export.graph.vertices, f"{export.path}/vertices")


# -- single-report jobs ------------------------------------------------------


def social_most_connected_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten named users with the most connections, written as a table."""
    export = _export(spark, data_dir, "most_connected", out_dir)
    report = most_connected_report(export.graph)
    return _written(report, f"{export.path}/report", F.col("degree").desc(), *_by_id_name())


def social_separation_from_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 100 named users nearest to user 5306, written as a table."""
    export = _export(spark, data_dir, "separation_from", out_dir)
    report = separation_from_report(export.graph)
    return _written(report, f"{export.path}/report", F.col("hops").asc(), *_by_id_name())


def social_separation_between_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hops from user 5306 to user 14, written as a table."""
    export = _export(spark, data_dir, "separation_between", out_dir)
    return _written(separation_between_report(export.graph), f"{export.path}/report")


def social_component_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten named users with the highest component labels, written as a table."""
    export = _export(spark, data_dir, "component_report", out_dir)
    report = component_report(export.graph)
    return _written(report, f"{export.path}/report", F.col("component").desc(), *_by_id_name())


def social_pagerank_converged_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten named users by converged PageRank (tolerance 0.0001), written as a table."""
    export = _export(spark, data_dir, "pagerank_converged", out_dir)
    report = rank_report(export.graph, ops.pagerank(export.graph, TOLERANCE))
    return _written(report, f"{export.path}/report", F.col("rank").desc(), *_by_id_name())


def social_pagerank_static_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten named users by 20-iteration PageRank, written as a table."""
    export = _export(spark, data_dir, "pagerank_static", out_dir)
    report = rank_report(export.graph, ops.static_pagerank(export.graph, ITERATIONS))
    return _written(report, f"{export.path}/report", F.col("rank").desc(), *_by_id_name())


# -- full results over the export ------------------------------------------------


def social_connected_components(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Component label of every vertex of the export, named or not: ``id, component``."""
    export = _export(spark, data_dir, "social_components", out_dir)
    return _written(ops.connected_components(export.graph), f"{export.path}/components")


def social_user_components(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every parsed names row with its component label: ``id, name, component``."""
    export = _export(spark, data_dir, "social_user_components", out_dir)
    named = ops.attach_names(ops.connected_components(export.graph), export.graph.names)
    return _written(named.select("id", "name", "component"), f"{export.path}/user_components")


def social_pagerank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Converged PageRank of every vertex of the export: ``id, rank``."""
    export = _export(spark, data_dir, "social_pagerank", out_dir)
    return _written(ops.pagerank(export.graph, TOLERANCE), f"{export.path}/ranks")


def social_static_pagerank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twenty-iteration PageRank of every vertex of the export: ``id, rank``."""
    export = _export(spark, data_dir, "social_static_pagerank", out_dir)
    return _written(ops.static_pagerank(export.graph, ITERATIONS), f"{export.path}/ranks")


def social_triangle_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Triangles through every vertex of the export: ``id, triangles``."""
    export = _export(spark, data_dir, "social_triangles", out_dir)
    return _written(ops.triangle_count(export.graph), f"{export.path}/triangles")


def user_profiles(g: Graph, tol: float = TOLERANCE) -> DataFrame:
    """One row per vertex: ``id, name, degree, component, triangles, rank``."""
    profile = g.vertices.select("id", "name").join(ops.degrees(g), "id", "left")
    profile = profile.withColumn("degree", F.coalesce("degree", F.lit(0)))
    for measure in (ops.connected_components(g), ops.triangle_count(g), ops.pagerank(g, tol)):
        profile = profile.join(measure, "id")
    return profile


def user_profiles_job(spark: SparkSession, names_path: str, adjacency_path: str, out_dir: str | None = None) -> DataFrame:
    """From a user-names and an adjacency text file to a written profile of every user.

    Lines may end in a line feed, a carriage return or both.  Bad lines are quarantined beside the parsed tables.
    """
    out = out_dir or new_output_dir(spark, "user_profiles")
    export = ingest_social(read_lines(spark, names_path), read_lines(spark, adjacency_path), out)
    return _written(user_profiles(export.graph), f"{out}/profiles")


# -- the two entry-point jobs --------------------------------------------------


def _numbered(report: DataFrame, name: str, metric: str, order: list[Column]) -> DataFrame:
    """Number a small report's rows in its order (k rows, so one task is enough)."""
    w = Window.orderBy(*order)
    return report.select(
        F.lit(name).alias("report"),
        F.row_number().over(w).cast("bigint").alias("row_no"),
        "id",
        "name",
        F.col(metric).cast("double").alias("metric"),
    )


def run_social_graph_job(
    export: SocialExport, root: int = ROOT, target: int = TARGET, k: int = TOP, limit: int = NEAREST
) -> DataFrame:
    """The four social reports over an ingested export, each written as its own table.

    Returns ``report, row_no, id, name, metric`` in report order:
    ``most_connected`` (degree), ``separation_from`` (hops),
    ``separation_between`` (one row for the target, null name) and
    ``components`` (label).
    """
    g = export.graph
    base = f"{export.path}/reports"
    reports = []
    order = [F.col("degree").desc(), *_by_id_name()]
    top = _written(most_connected_report(g, k), f"{base}/most_connected")
    reports.append(_numbered(top, "most_connected", "degree", order))
    order = [F.col("hops").asc(), *_by_id_name()]
    near = _written(separation_from_report(g, root, limit), f"{base}/separation_from")
    reports.append(_numbered(near, "separation_from", "hops", order))
    between = _written(separation_between_report(g, root, target), f"{base}/separation_between")
    reports.append(
        between.select(
            F.lit("separation_between").alias("report"),
            F.lit(1).cast("bigint").alias("row_no"),
            F.col("dst").alias("id"),
            F.lit(None).cast("string").alias("name"),
            F.col("hops").alias("metric"),
        )
    )
    order = [F.col("component").desc(), *_by_id_name()]
    comps = _written(component_report(g, k), f"{base}/components")
    reports.append(_numbered(comps, "components", "component", order))
    out = reduce(lambda a, b: a.unionByName(b), reports)
    rank = F.when(F.col("report") == "most_connected", 1).when(F.col("report") == "separation_from", 2)
    rank = rank.when(F.col("report") == "separation_between", 3).otherwise(4)
    return out.orderBy(rank, "row_no")


def social_graph_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: int = ROOT,
    target: int = TARGET,
    k: int = TOP,
    limit: int = NEAREST,
) -> DataFrame:
    """Read both raw files once and produce the four social reports in order."""
    export = _export(spark, data_dir, "social_graph_job", out_dir)
    return run_social_graph_job(export, root, target, k, limit)


def run_social_ranking_job(
    export: SocialExport, tol: float = TOLERANCE, iterations: int = ITERATIONS, k: int = TOP
) -> DataFrame:
    """The two ranking reports, each written as its own table: ``report, row_no, id, name, rank``."""
    g = export.graph
    base = f"{export.path}/reports"
    order = [F.col("rank").desc(), *_by_id_name()]
    converged = _written(rank_report(g, ops.pagerank(g, tol), k), f"{base}/converged")
    fixed = _written(rank_report(g, ops.static_pagerank(g, iterations), k), f"{base}/fixed_rounds")
    out = _numbered(converged, "converged", "rank", order).unionByName(
        _numbered(fixed, "fixed_rounds", "rank", order)
    )
    return out.withColumnRenamed("metric", "rank").orderBy(F.col("report").asc(), "row_no")


def social_ranking_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tol: float = TOLERANCE,
    iterations: int = ITERATIONS,
    k: int = TOP,
) -> DataFrame:
    """Read both raw files once and report the top users under both PageRank strategies."""
    export = _export(spark, data_dir, "social_ranking_job", out_dir)
    return run_social_ranking_job(export, tol, iterations, k)
