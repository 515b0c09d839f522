"""Graphs over Parquet tables: the follow graph and the route graph.

Each loader selects only the columns the graph needs, so the Parquet scan
reads just those columns; filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.operators.graph import Graph, build_graph


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir`` (one file or folder per table)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def follow_graph_from(accounts: DataFrame, follows: DataFrame) -> Graph:
    """The follow graph: every account and every follower/followed id is a vertex.

    Each follows row is a directed edge ``src -> dst`` carrying
    ``followed_at``; repeats and self-follows are kept.  Vertex ``name`` is the
    least non-null name among an id's account rows; ``names`` keeps every
    account row for named reports.
    """
    names = accounts.select(F.col("account_id").alias("id"), F.col("name"))
    edges = follows.select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), F.col("followed_at")
    )
    return build_graph(names, edges, names)


def follow_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the follow graph from the ``accounts`` and ``follows`` tables."""
    return follow_graph_from(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "follows"))


def follow_edges(spark: SparkSession, data_dir: str) -> Graph:
    """The follow graph without the accounts table: vertices are follow endpoints only."""
    follows = read_table(spark, data_dir, "follows")
    edges = follows.select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), F.col("followed_at")
    )
    return build_graph(None, edges)


def route_graph_from(sites: DataFrame, routes: DataFrame) -> Graph:
    """The route graph: sites (``id, label``) and weighted one-way links."""
    vertices = sites.select(F.col("site_id").alias("id"), F.col("label"))
    edges = routes.select(
        F.col("src_site").alias("src"), F.col("dst_site").alias("dst"), F.col("weight")
    )
    return build_graph(vertices, edges)


def route_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the route graph from the ``sites`` and ``routes`` tables."""
    return route_graph_from(read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "routes"))
