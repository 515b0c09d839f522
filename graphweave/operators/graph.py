"""The property graph as two DataFrames, and the operators that need no loop.

A :class:`Graph` holds

* ``vertices``: one row per vertex id (``id BIGINT``) plus attribute columns,
* ``edges``: one row per directed edge (``src BIGINT, dst BIGINT``) plus
  attribute columns; parallel edges and self-loops are allowed,
* ``names``: the vertex rows exactly as supplied (``id, name``), possibly with
  an id on several rows.  Named reports join to this table, so an id listed
  twice is reported twice and ids without a row drop out.

Everything here is a lazy DataFrame transformation; nothing runs until the
caller asks for rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    names: DataFrame | None = None
    #: Ids as supplied (``id``, repeats allowed), which with the ends of all edges are the vertices.
    listed: DataFrame | None = None

    @property
    def listed_ids(self) -> DataFrame:
        """Ids that give all vertices once the ends of edges are added, for loops that meet these ends anyway."""
        return self.vertices.select("id") if self.listed is None else self.listed

    @property
    def vertex_attributes(self) -> list[str]:
        return [c for c in self.vertices.columns if c != "id"]

    @property
    def edge_attributes(self) -> list[str]:
        return [c for c in self.edges.columns if c not in ("src", "dst")]


def _one_row_per_id(rows: DataFrame, attrs: list[str]) -> DataFrame:
    """Collapse repeated ids to one row: the least non-null value of each attribute.

    One hash aggregate with a map-side partial step, so an id that fills a
    third of the input is reduced inside each task before the shuffle.
    """
    if not attrs:
        return rows.select("id").distinct()
    if len(attrs) == 1:
        return rows.groupBy("id").agg(F.min(attrs[0]).alias(attrs[0]))
    key = F.struct(
        *[F.struct(F.col(a).isNull().alias("missing"), F.col(a).alias("value")).alias(a) for a in attrs]
    )
    picked = rows.groupBy("id").agg(F.min(key).alias("_row"))
    return picked.select("id", *[F.col(f"_row.{a}.value").alias(a) for a in attrs])


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Every src and dst of ``edges`` as one ``id`` column, one row per edge end."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def build_graph(vertices: DataFrame | None, edges: DataFrame, names: DataFrame | None = None) -> Graph:
    """Make a graph whose vertex table holds every listed id and every edge endpoint.

    ``vertices`` may repeat ids (the least non-null attribute wins) and may
    omit endpoints, which are added with null attributes.  ``names`` defaults
    to ``vertices`` as supplied, for named reports.
    """
    # Endpoint ids are de-duplicated by a hash aggregate on the id alone, so the
    # least-attribute aggregate below (a sort-based one for strings) sees about
    # one row per vertex instead of two rows per edge.
    ends = endpoint_ids(edges).distinct()
    if vertices is None:
        return Graph(ends, edges, names, ends.limit(0))
    attrs = [c for c in vertices.columns if c != "id"]
    filler = [F.lit(None).cast(vertices.schema[a].dataType).alias(a) for a in attrs]
    rows = vertices.select("id", *attrs).unionByName(ends.select("id", *filler))
    return Graph(_one_row_per_id(rows, attrs), edges, vertices if names is None else names, vertices.select("id"))


def map_vertices(g: Graph, **columns: Column) -> Graph:
    """Recompute or add vertex attributes with column expressions."""
    return replace(g, vertices=g.vertices.withColumns(columns))


def map_edges(g: Graph, **columns: Column) -> Graph:
    """Recompute or add edge attributes with column expressions."""
    return replace(g, edges=g.edges.withColumns(columns))


def filter_vertices(g: Graph, condition: Column) -> DataFrame:
    """The vertex rows that satisfy ``condition`` (rows, not a subgraph)."""
    return g.vertices.filter(condition)


def degrees(g: Graph) -> DataFrame:
    """In-degree plus out-degree of every vertex with an edge: ``id, degree``.

    Parallel edges each count and a self-loop counts twice.
    """
    return endpoint_ids(g.edges).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def in_degrees(g: Graph) -> DataFrame:
    """Incoming edge count of every vertex with at least one: ``id, in_degree``."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(g: Graph) -> DataFrame:
    """Outgoing edge count of every vertex with at least one: ``id, out_degree``."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def _vertex_struct(vertices: DataFrame, prefix: str) -> DataFrame:
    attrs = [c for c in vertices.columns if c != "id"]
    return vertices.select(
        F.col("id").alias(f"{prefix}_key"),
        F.struct(F.col("id"), *[F.col(a) for a in attrs]).alias(prefix),
    )


def triplets(g: Graph) -> DataFrame:
    """Each edge with both endpoints: struct columns ``src``, ``edge`` and ``dst``.

    ``src`` and ``dst`` hold the endpoint's ``id`` and vertex attributes;
    ``edge`` holds ``src``, ``dst`` and the edge attributes.  Two equi-joins
    on the vertex id; Spark picks the join strategy and splits skewed keys.
    """
    e = g.edges.select(
        F.col("src").alias("src_key"),
        F.col("dst").alias("dst_key"),
        F.struct(*[F.col(c) for c in g.edges.columns]).alias("edge"),
    )
    t = e.join(_vertex_struct(g.vertices, "src"), "src_key").join(_vertex_struct(g.vertices, "dst"), "dst_key")
    return t.select("src", "edge", "dst")


def edge_view(g: Graph) -> DataFrame:
    """Edges in the triplet layout without vertex attributes (no join needed)."""
    return g.edges.select(
        F.struct(F.col("src").alias("id")).alias("src"),
        F.struct(*[F.col(c) for c in g.edges.columns]).alias("edge"),
        F.struct(F.col("dst").alias("id")).alias("dst"),
    )


Merge = Callable[[Column], Column]


def aggregate_messages(
    g: Graph,
    merge: Merge,
    to_dst: Column | None = None,
    to_src: Column | None = None,
    with_vertex_attributes: bool = True,
) -> DataFrame:
    """Send a message along every edge and reduce the messages per receiver.

    ``to_dst`` / ``to_src`` are column expressions over the triplet columns
    ``src``, ``edge`` and ``dst`` (see :func:`triplets`); a null message is
    not sent.  ``merge`` is an aggregate such as ``F.min`` or ``F.sum`` and
    must be associative and commutative, which lets Spark combine messages
    map-side before the shuffle.  Returns ``id, msg`` for every vertex that
    received at least one message.
    """
    if to_dst is None and to_src is None:
        raise ValueError("give to_dst, to_src or both")
    view = triplets(g) if with_vertex_attributes else edge_view(g)
    sent = []
    if to_dst is not None:
        sent.append(view.select(F.col("dst.id").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        sent.append(view.select(F.col("src.id").alias("id"), to_src.alias("msg")))
    msgs = sent[0] if len(sent) == 1 else sent[0].unionByName(sent[1])
    return msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))


def attach_names(result: DataFrame, names: DataFrame) -> DataFrame:
    """Inner-join a per-vertex result to the name rows: an id on k rows gives k rows."""
    return result.join(names.select("id", "name"), "id", "inner")


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order (all rows when ``k`` is None).

    An order followed by a limit plans as a per-partition top-k and a merge
    of the partial results, never as a global sort of the input.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
