"""Weakly connected components by alternating large-star and small-star steps.

The algorithm of Kiveris et al. ("Connected Components in MapReduce and
Beyond", SoCC 2014) works on an undirected edge set kept as pairs
``(u, v)`` with ``u > v``.  Both steps rewrite edges so that every vertex ends
up pointing at the smallest id of its component, in O(log^2 n) rounds, while
the edge set shrinks towards one edge per non-minimal vertex.

* **large-star**: every edge ``(u, v)`` becomes ``(u, m(v))`` where ``m(v)``
  is the least of ``v`` and its smaller neighbours.
* **small-star**: every vertex ``u`` with smaller neighbours gets
  ``m = min(smaller neighbours)``; each such neighbour ``w`` becomes ``(w, m)``
  and ``u`` itself ``(u, m)``.

Both are a ``groupBy(u).min(v)`` (partial aggregate, so a hub with a third of
all edges is reduced per task) and an equi-join back to the edges, which
adaptive execution splits when a key is skewed.  No vertex's neighbours are
ever gathered into one row.

When a whole graph is labelled, most edges never enter this loop.  It first runs on two edges of every vertex only,
to its smallest and its largest neighbour, which already joins nearly all of a well-linked
graph.  One pass over all edges then finds those that lead from one of these
parts to another; vertices outside the largest part are usually few, so that pass
needs no shuffle.  The loop runs once more on these edges, drawn between the parts.

The loop stops when the edge set is a forest of stars centred on component
minima: no edge's smaller end has a smaller neighbour of its own (large-star
changes nothing) and no vertex has two smaller neighbours (small-star
changes nothing).  Both counts are observed by the jobs that checkpoint each
step, so the test costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.operators.graph import Graph
from graphweave.runtime import broadcast_if_small, checkpoint, row_count, stored


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected simple edges as ``u > v``, repeats and self-loops removed."""
    return (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> tuple[DataFrame, int]:
    """One large-star step; also counts the edges it moved (0 means no change)."""
    parent = e.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("p"))
    step = (
        e.join(parent, "v", "left")
        .groupBy("u", F.coalesce("p", "v").alias("v"))
        .agg(F.max(F.col("p").isNotNull()).alias("moved"))
    )
    out, m = checkpoint(step, moved=F.count(F.when(F.col("moved"), 1)))
    return out.select("u", "v"), m["moved"]


def _small_star(e: DataFrame) -> tuple[DataFrame, int]:
    """One small-star step; also counts vertices with several smaller neighbours."""
    low = e.groupBy("u").agg(F.min("v").alias("m"), (F.count(F.lit(1)) > 1).alias("multi"))
    leaves = (
        e.join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"), F.lit(False).alias("multi"))
        .where(F.col("u") != F.col("v"))
    )
    centres = low.select("u", F.col("m").alias("v"), "multi")
    step = leaves.unionByName(centres).groupBy("u", "v").agg(F.max("multi").alias("multi"))
    out, m = checkpoint(step, multi=F.count(F.when(F.col("multi"), 1)))
    return out.select("u", "v"), m["multi"]


def component_pointers(edges: DataFrame) -> DataFrame:
    """``u, v``: each vertex ``u`` that is not its component's minimum, and that minimum ``v``.

    ``edges`` needs ``src`` and ``dst``; direction, repeats and self-loops
    are ignored.  Vertices that are their component's minimum have no row.
    """
    e, _ = checkpoint(_canonical(edges))
    while True:
        e, moved = _large_star(e)
        e, multi = _small_star(e)
        if moved == 0 and multi == 0:
            return e


def _two_links(edges: DataFrame) -> DataFrame:
    """The links of every vertex to its smallest and its largest neighbour: ``src, dst``."""
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ends = edges.select(F.inline(both)).groupBy("src").agg(F.min("dst").alias("low"), F.max("dst").alias("high"))
    return ends.select("src", F.explode(F.array("low", "high")).alias("dst"))


def _pointers_by_parts(edges: DataFrame) -> DataFrame:
    """As :func:`component_pointers`, for graphs in which one component holds most of the vertices."""
    edges = edges.select("src", "dst").where("src != dst")
    parts = component_pointers(_two_links(edges))
    sizes = parts.groupBy("v").agg(row_count().alias("n"))
    largest, m = stored(sizes.orderBy(F.desc("n"), "v").limit(1).select(F.col("v").alias("largest")), n=row_count())
    if not m["n"]:
        return parts
    largest = F.broadcast(largest)
    others = parts.unionByName(parts.select(F.col("v").alias("u"), "v").distinct()).join(largest, F.col("v") != F.col("largest"))
    others, m = stored(others.select("u", "v"), n=row_count())
    # An end without a row here is in the largest part.
    others = broadcast_if_small(others, m["n"])
    ends = edges.join(others.toDF("src", "a"), "src", "left").join(others.toDF("dst", "b"), "dst", "left").where("not a <=> b")
    between = ends.crossJoin(largest).select(F.coalesce("a", "largest").alias("src"), F.coalesce("b", "largest").alias("dst"))
    between, m = stored(between.distinct(), n=row_count())
    if not m["n"]:
        return parts
    joined, m = stored(component_pointers(between), n=row_count())
    moved = parts.join(broadcast_if_small(joined.toDF("v", "to"), m["n"]), "v", "left").select("u", F.coalesce("to", "v").alias("v"))
    return checkpoint(moved.unionByName(joined))[0]


def connected_components(g: Graph) -> DataFrame:
    """Label every vertex with the smallest id in its weakly connected component.

    Returns ``id, component``.  A vertex without edges (or with only
    self-loops) is its own component; the label may be an id that has no
    attributes.
    """
    pointers = _pointers_by_parts(g.edges)
    return (
        g.vertices.select("id")
        .join(pointers.select(F.col("u").alias("id"), F.col("v").alias("component")), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
