"""Jobs over the follow graph (``accounts`` and ``follows`` tables).

Vertices are every ``account_id`` and every follower or followed id; each
``follows`` row is a directed edge, repeats and self-follows included.
Named reports join results to every accounts row, so an id listed twice is
reported twice, null names stay null, and ids without an accounts row drop
out.  Text order is by code point with nulls last; ties break by id.

Every function takes the session and the folder holding the tables and
returns a DataFrame; iterative parts run when called and the rest stays lazy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave import operators as ops
from graphweave.functions.dates import utc_day
from graphweave.operators.graph import Graph
from graphweave.runtime import new_output_dir
from graphweave.sources.tables import follow_edges, follow_graph, read_table

ROOT = 5306
TARGET = 14
MAX_HOPS = 10
TOP = 10
NEAREST = 100
TOLERANCE = 1e-4
ITERATIONS = 20
PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def _named_top(result: DataFrame, g: Graph, k: int | None, *order) -> DataFrame:
    named = ops.attach_names(result, g.names)
    return ops.top_k(named, k, *order, F.col("id").asc(), F.col("name").asc_nulls_last())


# -- vertex table and degrees -----------------------------------------------


def graph_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the complete vertex table (``id, name``) and return it read back.

    One row per id; ``name`` is the least non-null name of the id's account
    rows, null for follow endpoints without one.
    """
    out = out_dir or new_output_dir(spark, "graph_vertices")
    follow_graph(spark, data_dir).vertices.write.parquet(out)
    return spark.read.parquet(out)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges touching each id, both directions: ``id, degree``."""
    return ops.degrees(follow_edges(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming follows per followed id: ``id, in_degree``."""
    return ops.in_degrees(follow_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing follows per follower id, the PageRank divisor: ``id, out_degree``."""
    return ops.out_degrees(follow_edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertices have each degree: ``degree, vertices``."""
    return degrees(spark, data_dir).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def approx_degree_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate degree percentiles (0.5, 0.9, 0.99, 0.999): ``percentile, degree``.

    One pass with a mergeable quantile sketch; the rank error is at most
    ``1 / accuracy`` of the vertex count.
    """
    ps = list(PERCENTILES)
    sketch = degrees(spark, data_dir).agg(
        F.percentile_approx("degree", ps, accuracy).alias("q")
    )
    return sketch.select(
        F.posexplode(F.array(*[F.lit(p) for p in ps])).alias("i", "percentile"), "q"
    ).select(F.col("percentile").cast("double"), F.col("q")[F.col("i")].cast("bigint").alias("degree"))


def most_connected(spark: SparkSession, data_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` account rows with the highest degree: ``id, name, degree``."""
    g = follow_graph(spark, data_dir)
    return _named_top(ops.degrees(g), g, k, F.col("degree").desc()).select("id", "name", "degree")


def named_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row whose id has an edge, with its degree: ``id, name, degree``."""
    g = follow_graph(spark, data_dir)
    return ops.attach_names(ops.degrees(g), g.names).select("id", "name", "degree")


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow with both ends' display names.

    ``src_id, src_name, dst_id, dst_name, followed_at``; a name is the least
    non-null one of the id's account rows, so repeated accounts rows never
    multiply edges.
    """
    t = ops.triplets(follow_graph(spark, data_dir))
    return t.select(
        F.col("src.id").alias("src_id"),
        F.col("src.name").alias("src_name"),
        F.col("dst.id").alias("dst_id"),
        F.col("dst.name").alias("dst_name"),
        F.col("edge.followed_at").alias("followed_at"),
    )


def first_follow_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest time each id was followed by someone else: ``id, first_followed_at``.

    Each follow with a time and two different ends sends its time to the
    followed id; messages are reduced with ``min`` (late rows count).
    """
    g = follow_edges(spark, data_dir)
    qualifies = (F.col("edge.src") != F.col("edge.dst")) & F.col("edge.followed_at").isNotNull()
    msgs = ops.aggregate_messages(
        g, F.min, to_dst=F.when(qualifies, F.col("edge.followed_at")), with_vertex_attributes=False
    )
    return msgs.select("id", F.col("msg").alias("first_followed_at"))


# -- separation --------------------------------------------------------------


def hop_distances(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Directed hops from ``root`` to every vertex, capped at 10: ``id, hops``."""
    return ops.hop_distances(follow_graph(spark, data_dir), root, MAX_HOPS)


def separation_from(spark: SparkSession, data_dir: str, root: int = ROOT, limit: int = NEAREST) -> DataFrame:
    """The ``limit`` nearest account rows to ``root``: ``id, name, hops``."""
    g = follow_graph(spark, data_dir)
    hops = ops.hop_distances(g, root, MAX_HOPS)
    return _named_top(hops, g, limit, F.col("hops").asc()).select("id", "name", "hops")


def separation_between(spark: SparkSession, data_dir: str, src: int = ROOT, dst: int = TARGET) -> DataFrame:
    """Directed hops from ``src`` to ``dst``: one row ``src, dst, hops`` (none if ``dst`` is no vertex)."""
    return ops.separation_between(follow_graph(spark, data_dir), src, dst, MAX_HOPS)


def separation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored separation request with one multi-source search.

    ``request_id, from_id, to_id, hops``: hops capped at 10, Infinity beyond
    or when unreachable, null when the target is not a vertex.  The search
    stops early once every requested pair has been reached.
    """
    g = follow_graph(spark, data_dir)
    requests = read_table(spark, data_dir, "separation_requests").select("request_id", "from_id", "to_id")
    pairs = requests.select(F.col("from_id").alias("source"), F.col("to_id").alias("id"))
    reached = ops.multi_source_hops(g, pairs.select("source"), MAX_HOPS, targets=pairs)
    found = reached.select(
        F.col("source").alias("from_id"), F.col("id").alias("to_id"), F.col("hops").cast("double").alias("h")
    )
    targets = g.vertices.select(F.col("id").alias("to_id"), F.lit(True).alias("is_vertex"))
    answered = requests.join(found, ["from_id", "to_id"], "left").join(targets, "to_id", "left")
    return answered.select(
        "request_id",
        "from_id",
        "to_id",
        F.when(F.col("is_vertex"), F.coalesce("h", F.lit(float("inf")))).alias("hops"),
    )


def separation_histogram(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """How many vertices lie at each hop count from ``root``: ``hops, vertices``."""
    hops = hop_distances(spark, data_dir, root)
    return hops.groupBy("hops").agg(F.count(F.lit(1)).alias("vertices"))


def reachable_from(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Every vertex reachable from ``root`` along follows, no depth limit: ``id, hops``."""
    return ops.reachable_hops(follow_edges(spark, data_dir), root)


def undirected_separation(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Hops from ``root`` to every vertex when a follow in either direction counts as friendship: ``id, hops``."""
    return ops.hop_distances(follow_graph(spark, data_dir), root, None, directed=False)


# -- components and triangles ------------------------------------------------


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest id in each vertex's weakly connected component: ``id, component``."""
    return ops.connected_components(follow_graph(spark, data_dir))


def user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row with its component label: ``id, name, component``."""
    g = follow_graph(spark, data_dir)
    return ops.attach_names(ops.connected_components(g), g.names).select("id", "name", "component")


def users_by_component(spark: SparkSession, data_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` account rows with the highest component labels: ``id, name, component``."""
    g = follow_graph(spark, data_dir)
    cc = ops.connected_components(g)
    return _named_top(cc, g, k, F.col("component").desc()).select("id", "name", "component")


def _component_sizes(g: Graph, cc: DataFrame) -> DataFrame:
    vertices = cc.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    edges = (
        g.edges.select(F.col("src").alias("id"))
        .join(cc, "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return vertices.join(edges, "component", "left").select(
        "component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and follows rows in every weakly connected component: ``component, vertices, edges``."""
    g = follow_graph(spark, data_dir)
    return _component_sizes(g, ops.connected_components(g))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex of the simple undirected view: ``id, triangles``."""
    return ops.triangle_count(follow_graph(spark, data_dir))


def total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct triangles, one row: ``triangles``."""
    return ops.triangles_total(follow_edges(spark, data_dir))


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly each vertex's neighbours are linked: ``id, degree, triangles, coefficient``."""
    return ops.clustering_coefficient(follow_graph(spark, data_dir))


def component_triangle_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles per vertex of each weakly connected component: ``component, vertices, triangles, density``.

    A triangle lies in one component and is counted at its three corners.
    """
    g = follow_graph(spark, data_dir)
    counted = ops.connected_components(g).join(ops.triangle_count(g), "id").groupBy("component")
    corners = F.sum("triangles")
    sums = counted.agg(F.count(F.lit(1)).alias("vertices"), (corners / 3).cast("bigint").alias("triangles"))
    return sums.withColumn("density", F.col("triangles") / F.col("vertices"))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest id among the vertices that each vertex reaches and that reach it: ``id, component``."""
    return ops.strongly_connected_components(follow_graph(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts with many follows inside and few between: ``id, community``."""
    return ops.communities(follow_graph(spark, data_dir))


def follow_suggestions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP) -> DataFrame:
    """Write up to ``k`` accounts that each account may want to follow, and return the table.

    ``id, place, suggested_id, suggested_name, shared``, where ``shared`` counts the accounts that ``id`` follows and
    that follow the suggested one.  Only ids with an accounts row are suggested.
    """
    g = follow_graph(spark, data_dir)
    best = ops.follow_suggestions(g, g.names, k)
    names = g.vertices.select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    out = out_dir or new_output_dir(spark, "follow_suggestions")
    named = best.join(names, "suggested_id").select("id", "place", "suggested_id", "suggested_name", "shared")
    named.write.parquet(out)
    return spark.read.parquet(out)


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocity: for each id, how many other ids it follows that follow it back.

    ``id, mutual`` for ids with at least one mutual follow.  Each follow pair
    is matched against its reverse with one equi-join on ``(src, dst)``, so no
    vertex's neighbours are paired with each other.
    """
    pairs = (
        follow_edges(spark, data_dir).edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    )
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = pairs.join(back, ["src", "dst"], "left_semi")
    return mutual.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("mutual"))


# -- ranking -----------------------------------------------------------------


def pagerank(spark: SparkSession, data_dir: str, tol: float = TOLERANCE) -> DataFrame:
    """Converged PageRank of every vertex: ``id, rank`` (ranks sum to the vertex count)."""
    return ops.pagerank(follow_graph(spark, data_dir), tol)


def static_pagerank(spark: SparkSession, data_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """Twenty-iteration PageRank of every vertex: ``id, rank``."""
    return ops.static_pagerank(follow_graph(spark, data_dir), iterations)


def personalized_pagerank(spark: SparkSession, data_dir: str, user: int = ROOT) -> DataFrame:
    """Twenty-iteration PageRank as seen from one account: ``id, rank`` (ranks sum to 1)."""
    return ops.personalized_pagerank(follow_graph(spark, data_dir), user, ITERATIONS)


def top_ranked(spark: SparkSession, data_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` account rows with the highest converged rank: ``id, name, rank``."""
    g = follow_graph(spark, data_dir)
    return _named_top(ops.pagerank(g, TOLERANCE), g, k, F.col("rank").desc()).select("id", "name", "rank")


def top_ranked_static(spark: SparkSession, data_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` account rows with the highest 20-iteration rank: ``id, name, rank``."""
    g = follow_graph(spark, data_dir)
    ranks = ops.static_pagerank(g, ITERATIONS)
    return _named_top(ranks, g, k, F.col("rank").desc()).select("id", "name", "rank")


def pagerank_strategy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged and 20-iteration ranks side by side: ``id, converged, fixed_rounds, gap``."""
    g = follow_graph(spark, data_dir)
    return ops.pagerank_strategies(g, TOLERANCE, ITERATIONS).select(
        "id", "converged", "fixed_rounds", (F.col("converged") - F.col("fixed_rounds")).alias("gap")
    )


def component_leaders(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """The highest-ranked vertex of each component: ``component, vertices, leader, rank``.

    Ranks are the 20-iteration PageRank; ranks within ``rel_tol`` of the
    component's best count as equal and the lowest id among them leads.
    """
    g = follow_graph(spark, data_dir)
    scored = ops.connected_components(g).join(ops.static_pagerank(g, ITERATIONS), "id")
    best = scored.groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"), F.max("rank").alias("best")
    )
    near = scored.join(best, "component").where(F.col("rank") >= F.col("best") * F.lit(1.0 - rel_tol))
    lead = near.groupBy("component", "vertices").agg(F.min(F.struct("id", "rank")).alias("lead"))
    return lead.select(
        "component", "vertices", F.col("lead.id").alias("leader"), F.col("lead.rank").alias("rank")
    )


# -- growth and reach --------------------------------------------------------


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each vertex sits in the densely linked core: ``id, core``."""
    return ops.core_numbers(follow_graph(spark, data_dir))


def campaign_reach_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP) -> DataFrame:
    """Write ``k`` accounts that together reach many different followers.

    ``place, id, name, followers, added, reached``; see :func:`graphweave.operators.reach.widest_reach`.
    """
    g = follow_graph(spark, data_dir)
    chosen = ops.widest_reach(g, g.names, k)
    names = g.names.join(F.broadcast(chosen.select("id")), "id", "left_semi").groupBy("id").agg(F.min("name").alias("name"))
    out = out_dir or new_output_dir(spark, "campaign_reach")
    chosen.join(names, "id").select("place", "id", "name", "followers", "added", "reached").write.parquet(out)
    return spark.read.parquet(out)


def network_growth_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write how the graph grew by calendar month (UTC): ``month, new_accounts, new_links, groups, largest_group``.

    ``groups`` and ``largest_group`` describe all follows up to the end of the month.  Undated follows take no part.
    """
    day = utc_day(F.col("followed_at"))
    dated = follow_edges(spark, data_dir).edges.where("followed_at is not null")
    grown = ops.growth(dated.select("src", "dst", (F.year(day) * 12 + F.month(day) - 1).alias("period")))
    month = F.make_date(F.floor(F.col("period") / 12).cast("int"), F.col("period") % 12 + 1, F.lit(1))
    out = out_dir or new_output_dir(spark, "network_growth")
    counts = [F.col("new_vertices").alias("new_accounts"), "new_links", "groups", "largest_group"]
    grown.select(month.alias("month"), *counts).write.parquet(out)
    return spark.read.parquet(out)


def follow_graph_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph as the two text files of a social export, and return their lines: ``file, line``.

    ``names`` has a line ``id<TAB>name`` for each account row with a name, in which tabs and line breaks become spaces;
    ``adjacency`` has one line for each follower: its id, then all ids that it follows, ascending.
    """
    out = out_dir or new_output_dir(spark, "follow_graph_files")
    accounts = read_table(spark, data_dir, "accounts").where("name != ''")
    name = F.translate("name", "\t\n\r", "   ")
    accounts.select(F.concat(F.col("account_id").cast("string"), F.lit("\t"), name)).write.text(f"{out}/names")
    followed = read_table(spark, data_dir, "follows").groupBy("src_id").agg(F.sort_array(F.collect_list("dst_id")).alias("ids"))
    followed.select(F.concat_ws(" ", F.col("src_id").cast("string"), F.col("ids").cast("array<string>"))).write.text(f"{out}/adjacency")
    files = [spark.read.text(f"{out}/{f}").select(F.lit(f).alias("file"), F.col("value").alias("line")) for f in ("names", "adjacency")]
    return files[0].unionByName(files[1])


# -- validation --------------------------------------------------------------


def unnamed_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow ids with no accounts row, with their edge counts: ``id, in_edges, out_edges``."""
    follows = read_table(spark, data_dir, "follows")
    accounts = read_table(spark, data_dir, "accounts").select(F.col("account_id").alias("id"))
    ends = follows.select(
        F.explode(
            F.array(
                F.struct(F.col("dst_id").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src_id").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_edges"), F.sum("o").cast("bigint").alias("out_edges")
    )
    return counts.join(accounts, "id", "left_anti")


def repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids on several rows: ``id, row_count, distinct_names`` (non-null, exact)."""
    accounts = read_table(spark, data_dir, "accounts")
    grouped = accounts.groupBy(F.col("account_id").alias("id")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("name").alias("distinct_names")
    )
    return grouped.where(F.col("row_count") > 1)


def isolated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account ids that neither follow nor are followed: ``id``."""
    accounts = read_table(spark, data_dir, "accounts").select(F.col("account_id").alias("id")).distinct()
    return accounts.join(ops.endpoint_ids(follow_edges(spark, data_dir).edges).distinct(), "id", "left_anti")


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the follow graph.

    ``vertices, edges, duplicate_edges, self_loops, isolated_vertices,
    components, triangles``.  Each figure is a one-row aggregate; they are
    stacked as ``(metric, value)`` rows and pivoted into one row.
    """
    g = follow_graph(spark, data_dir)
    follows = g.edges
    figures = [
        g.vertices.agg(F.lit("vertices").alias("metric"), F.count(F.lit(1)).alias("value")),
        follows.agg(F.lit("edges").alias("metric"), F.count(F.lit(1)).alias("value")),
        follows.select("src", "dst").distinct().agg(F.lit("pairs").alias("metric"), F.count(F.lit(1)).alias("value")),
        follows.agg(
            F.lit("self_loops").alias("metric"), F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("value")
        ),
        g.vertices.select("id")
        .join(ops.endpoint_ids(follows).distinct(), "id", "left_anti")
        .agg(F.lit("isolated_vertices").alias("metric"), F.count(F.lit(1)).alias("value")),
        ops.connected_components(g)
        .where(F.col("id") == F.col("component"))
        .agg(F.lit("components").alias("metric"), F.count(F.lit(1)).alias("value")),
        ops.triangles_total(g).select(F.lit("triangles").alias("metric"), F.col("triangles").alias("value")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), figures)

    def pick(name: str):
        return F.max(F.when(F.col("metric") == name, F.col("value"))).cast("bigint")

    return stacked.agg(
        pick("vertices").alias("vertices"),
        pick("edges").alias("edges"),
        (pick("edges") - pick("pairs")).alias("duplicate_edges"),
        pick("self_loops").alias("self_loops"),
        pick("isolated_vertices").alias("isolated_vertices"),
        pick("components").alias("components"),
        pick("triangles").alias("triangles"),
    )


# -- vertex programs ---------------------------------------------------------


def propagate(spark: SparkSession, data_dir: str, root: int = ROOT, max_rounds: int = MAX_HOPS) -> DataFrame:
    """Hop distances from ``root`` computed as a vertex program: ``id, hops``.

    The start vertex holds 0 and the rest Infinity; an edge sends
    ``src + 1`` when that improves ``dst``; messages merge with ``min``; the
    program stops when nothing is sent or after ``max_rounds`` rounds, which
    caps the result at 10 hops like :func:`hop_distances`.
    """
    g = follow_graph(spark, data_dir)
    g = ops.map_vertices(
        g, hops=F.when(F.col("id") == F.lit(root), F.lit(0.0)).otherwise(F.lit(float("inf")))
    )
    step = F.col("src.hops") + F.lit(1.0)
    out = ops.propagate(
        Graph(g.vertices.select("id", "hops"), g.edges.select("src", "dst"), g.names),
        state="hops",
        initial_msg=F.lit(float("inf")),
        update=F.least,
        merge=F.min,
        send_to_dst=F.when(step < F.col("dst.hops"), step),
        max_rounds=max_rounds,
    )
    return out.vertices.select("id", "hops")
