"""Exact triangle counting on the simple undirected view of a graph.

Self-loops, direction and repeated edges are dropped first.  Each remaining
edge is then oriented from the endpoint of lower ``(degree, id)`` to the
higher one.  In that orientation every vertex has at most ``sqrt(2m)``
out-neighbours, so listing the pairs of out-neighbours of each vertex (the
wedges) costs O(m^1.5) in total however large the hubs are (Suri and
Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer",
WWW 2011): a hub is the *target* of its edges, not the source of wedges.
A wedge ``a -> b, a -> c`` closes a triangle when the oriented edge between
``b`` and ``c`` exists, checked with a semi-join, and each triangle is found
exactly once, at its lowest-ranked corner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.operators.graph import Graph
from graphweave.runtime import checkpoint


def _oriented(edges: DataFrame) -> DataFrame:
    """Simple undirected edges oriented low -> high by ``(degree, id)``: ``a, b``."""
    simple = (
        edges.select(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"))
        .where(F.col("x") != F.col("y"))
        .distinct()
    )
    simple, _ = checkpoint(simple)
    deg = simple.select(F.explode(F.array("x", "y")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    dx = deg.select(F.col("id").alias("x"), F.col("d").alias("dx"))
    dy = deg.select(F.col("id").alias("y"), F.col("d").alias("dy"))
    x_first = F.struct("dx", "x") < F.struct("dy", "y")
    oriented = simple.join(dx, "x").join(dy, "y").select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("a"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("b"),
        F.when(x_first, F.col("dy")).otherwise(F.col("dx")).alias("db"),
    )
    out, _ = checkpoint(oriented)
    return out


def triangles(g: Graph) -> DataFrame:
    """Every triangle once, as its three corners ``a, b, c``."""
    o = _oriented(g.edges)
    first = o.select("a", F.col("b").alias("b"), F.col("db").alias("db"))
    second = o.select("a", F.col("b").alias("c"), F.col("db").alias("dc"))
    # Pairs of out-neighbours of ``a``, each pair once: b before c by (degree, id).
    wedges = first.join(second, "a").where(F.struct("db", "b") < F.struct("dc", "c"))
    closing = o.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return wedges.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def triangle_count(g: Graph) -> DataFrame:
    """Number of triangles through each vertex, 0 included: ``id, triangles``."""
    tri, _ = checkpoint(triangles(g))
    per_vertex = (
        tri.select(F.explode(F.array("a", "b", "c")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return (
        g.vertices.select("id")
        .join(per_vertex, "id", "left")
        .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
    )


def triangles_total(g: Graph) -> DataFrame:
    """The number of distinct triangles, as one row ``triangles``."""
    return triangles(g).agg(F.count(F.lit(1)).alias("triangles"))


def simple_degrees(g: Graph) -> DataFrame:
    """Distinct neighbours of each vertex in the simple undirected view: ``id, degree``."""
    pairs = (
        g.edges.select(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"))
        .where(F.col("x") != F.col("y"))
        .distinct()
    )
    return pairs.select(F.explode(F.array("x", "y")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def clustering_coefficient(g: Graph) -> DataFrame:
    """Local clustering coefficient of every vertex: ``id, degree, triangles, coefficient``.

    ``coefficient = 2 * triangles / (degree * (degree - 1))`` over the simple
    undirected view, the share of a vertex's neighbour pairs that are linked;
    0.0 for vertices with fewer than two neighbours.
    """
    deg = simple_degrees(g)
    counted = triangle_count(g).join(deg, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "triangles"
    )
    d = F.col("degree").cast("double")
    return counted.select(
        "id",
        "degree",
        "triangles",
        F.when(F.col("degree") >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - F.lit(1.0))))
        .otherwise(F.lit(0.0))
        .alias("coefficient"),
    )
