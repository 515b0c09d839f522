"""Vertex programs: spread values along edges in rounds with user-given rules.

A vertex program has three rules, all Spark column expressions so that
Catalyst compiles them into the round's plan:

* ``update(state, msg)``: a vertex's new state from its state and the merged
  message (a per-row expression),
* ``send``: the message an edge carries, an expression over the triplet
  columns ``src``, ``edge`` and ``dst`` (see :func:`triplets`); null sends
  nothing,
* ``merge``: an associative, commutative aggregate such as ``F.min`` that
  combines the messages a vertex receives, map-side before the shuffle.

First every vertex updates with ``initial_msg`` and every edge may send.
After that, only vertices that received a message update, and only edges
with such a vertex at either end may send.  The loop ends when nothing is
sent or after ``max_rounds`` rounds.  The edges are laid out by source once, for
all rounds.  The vertex table is checkpointed every
round, with the number of messages observed by the same job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.operators.graph import Graph
from graphweave.operators.links import SpreadLinks, spread_links
from graphweave.runtime import checkpoint, row_count

Update = Callable[[Column, Column], Column]
Merge = Callable[[Column], Column]


def _triplets(vertices: DataFrame, n: int, links: SpreadLinks, columns: list[str], state: str) -> DataFrame:
    """The columns ``src, edge, dst``; the structs are made last, so that no value moves twice in one row."""

    def side(name: str) -> DataFrame:
        return vertices.select(F.col("id").alias(name), F.col(state).alias(f"_{name}_state"), F.col("_active").alias(f"_{name}_active"))

    def end(name: str) -> Column:
        return F.struct(F.col(name).alias("id"), F.col(f"_{name}_state").alias(state), F.col(f"_{name}_active").alias("_active")).alias(name)

    t = links.join(side("src"), n).join(side("dst"), "dst")
    return t.select(end("src"), F.struct(*columns).alias("edge"), end("dst"))


def propagate(
    g: Graph,
    state: str,
    initial_msg: Column,
    update: Update,
    merge: Merge,
    send_to_dst: Column | None = None,
    send_to_src: Column | None = None,
    max_rounds: int | None = None,
) -> Graph:
    """Run a vertex program over ``g`` and return the graph with the final ``state``.

    ``state`` names a vertex column that already holds each vertex's start
    value (set it with :func:`map_vertices`).  Message expressions refer to
    ``src.<state>``, ``dst.<state>``, ``src.id``, ``dst.id`` and
    ``edge.<attribute>``.
    """
    if send_to_dst is None and send_to_src is None:
        raise ValueError("give send_to_dst, send_to_src or both")
    others = [c for c in g.vertices.columns if c not in ("id", state)]
    first = g.vertices.select(
        "id", *others, update(F.col(state), initial_msg).alias(state), F.lit(True).alias("_active")
    )
    vertices, m = checkpoint(first, n=row_count())
    n, rounds = m["n"], 0
    links = spread_links(g.edges)
    try:
        while max_rounds is None or rounds < max_rounds:
            t = _triplets(vertices, n, links, g.edges.columns, state)
            t = t.where(F.col("src._active") | F.col("dst._active"))
            sent = []
            if send_to_dst is not None:
                sent.append(t.select(F.col("dst.id").alias("id"), send_to_dst.alias("msg")))
            if send_to_src is not None:
                sent.append(t.select(F.col("src.id").alias("id"), send_to_src.alias("msg")))
            msgs = sent[0] if len(sent) == 1 else sent[0].unionByName(sent[1])
            merged = msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))
            merged, m = checkpoint(merged, n=row_count())
            if m["n"] == 0:
                break
            rounds += 1
            step = vertices.join(merged, "id", "left").select(
                "id",
                *others,
                F.when(F.col("msg").isNotNull(), update(F.col(state), F.col("msg")))
                .otherwise(F.col(state))
                .alias(state),
                F.col("msg").isNotNull().alias("_active"),
            )
            vertices, _ = checkpoint(step)
    finally:
        links.unpersist()
    return Graph(vertices.drop("_active"), g.edges, g.names)
