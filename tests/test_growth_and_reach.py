"""Core numbers, chosen accounts, growth by period, detours and weekly places against plain-Python models."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from graphweave import operators as ops
from graphweave.plans import follow
from graphweave.streaming.follower_counts import follow_stream
from graphweave.streaming.trending import current_trending, places_writer, start_trending
from helpers import collect_map, graph_of, model_components, vertices_of
from test_streaming import run_in_pieces


def model_cores(edges):
    near = {v: set() for v in vertices_of(edges)}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        low = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[low]))
        core[low] = k
        for u in near.pop(low):
            near[u].discard(low)
    return core


def model_reach(edges, candidates, k):
    followers = defaultdict(set)
    for a, b in edges:
        if a != b and b in candidates:
            followers[b].add(a)
    seen, out = set(), []
    while len(out) < k:
        added, best = max(((len(f - seen), -v) for v, f in followers.items()), default=(0, 0))
        if not added:
            break
        seen |= followers[-best]
        out.append((len(out) + 1, -best, len(followers[-best]), added, len(seen)))
    return out


@pytest.mark.parametrize("k", [4, 100])
def test_chosen_accounts_reach_the_most_new_followers(spark, k):
    random.seed(k)
    edges = [(random.randrange(60), int(30 * random.random() ** 2)) for _ in range(250)]
    candidates = [(i, None) for i in range(1, 30) for _ in range(1 + i % 2)]
    g = graph_of(spark, edges, candidates)
    found = [tuple(r) for r in ops.widest_reach(g, g.names, k).orderBy("place").collect()]
    assert found == model_reach(edges, {i for i, _ in candidates}, k)


def model_growth(rows):
    out, seen_ids, seen_links = [], set(), set()
    for period in sorted({p for _, _, p in rows}):
        so_far = [(a, b) for a, b, p in rows if p <= period]
        ids, links = vertices_of(so_far), {(a, b) for a, b in so_far if a != b}
        groups = defaultdict(int)
        for label in model_components(so_far, []).values():
            groups[label] += 1
        out.append((period, len(ids - seen_ids), len(links - seen_links), len(groups), max(groups.values())))
        seen_ids, seen_links = ids, links
    return out


def test_growth_job_counts_every_dated_account_once(spark, odd_tables):
    rows = follow.network_growth_job(spark, odd_tables).orderBy("month").collect()
    dated = spark.read.parquet(f"{odd_tables}/follows.parquet").where("followed_at is not null")
    accounts = dated.select(F.explode(F.array("src_id", "dst_id"))).distinct().count()
    assert sum(r.new_accounts for r in rows) == accounts
    assert len(rows) == dated.select(F.trunc("followed_at", "month")).distinct().count()


def test_campaign_job_names_its_accounts(spark, odd_tables):
    rows = follow.campaign_reach_job(spark, odd_tables).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(1, 11))
    names = collect_map(follow.follow_graph(spark, odd_tables).vertices.where(F.col("id").isin([r.id for r in rows])))
    assert all(names[r.id] == r.name for r in rows)


def test_weekly_places_survive_restarts_and_repeated_batches(spark, small_tables, tmp_path):
    follows = spark.read.parquet(f"{small_tables}/follows.parquet")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run_in_pieces(spark, follows.unionByName(follows.limit(100)), tmp_path, lambda s: start_trending(follow_stream(spark, s), out, ckpt))
    (tmp_path / "whole").mkdir()
    follows.write.parquet(str(tmp_path / "whole" / "follows"))
    whole = str(tmp_path / "at_once")
    start_trending(follow_stream(spark, str(tmp_path / "whole" / "follows")), whole, str(tmp_path / "other")).awaitTermination()
    expected = sorted(current_trending(spark, whole).collect())
    assert sorted(current_trending(spark, out).collect()) == expected
    gains = spark.read.parquet(f"{whole}/gains").where("batch_id = 0")
    again = gains.select("week_start", "id", F.explode(F.sequence(F.lit(1), "gained")).alias("src_id"))
    places_writer(whole, 10)(again, 0)
    assert sorted(current_trending(spark, whole).collect()) == expected
