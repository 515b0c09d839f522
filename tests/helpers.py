"""Small graph builders and plain-Python models that the tests check Spark against."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque

from graphweave.operators.graph import Graph, build_graph


def graph_of(spark, edges, names=None, weighted=False):
    """A graph from Python lists: edges as (src, dst[, weight]), names as (id, name)."""
    if weighted:
        e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    else:
        e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame(names or [], "id bigint, name string")
    return build_graph(v, e)


def collect_map(df, key="id", value=None):
    cols = df.columns
    value = value or [c for c in cols if c != key][0]
    return {r[key]: r[value] for r in df.collect()}


def vertices_of(edges, names=()):
    vs = {i for i, _ in names}
    for e in edges:
        vs.add(e[0])
        vs.add(e[1])
    return vs


def model_hops(edges, names, root, cap=None):
    vs = vertices_of(edges, names)
    adj = defaultdict(set)
    for e in edges:
        if e[0] != e[1]:
            adj[e[0]].add(e[1])
    dist = {}
    if root in vs:
        dist[root] = 0
        q = deque([root])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    q.append(w)
    out = {}
    for v in vs:
        d = dist.get(v)
        out[v] = float(d) if d is not None and (cap is None or d <= cap) else float("inf")
    return out


def model_components(edges, names):
    vs = vertices_of(edges, names)
    parent = {v: v for v in vs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, *_ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vs}


def model_triangles(edges, names):
    vs = vertices_of(edges, names)
    adj = defaultdict(set)
    for a, b, *_ in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    count = dict.fromkeys(vs, 0)
    for a in vs:
        for b in adj[a]:
            if b > a:
                for c in adj[a] & adj[b]:
                    if c > b:
                        for x in (a, b, c):
                            count[x] += 1
    return count


def model_static_pagerank(edges, names, iterations=20, reset=0.15):
    vs = sorted(vertices_of(edges, names))
    out = defaultdict(int)
    for a, b, *_ in edges:
        out[a] += 1
    rank = dict.fromkeys(vs, 1.0)
    for _ in range(iterations):
        s = dict.fromkeys(vs, 0.0)
        for a, b, *_ in edges:
            s[b] += rank[a] / out[a]
        rank = {v: reset + (1 - reset) * s[v] for v in vs}
    total = sum(rank.values())
    return {v: r * len(vs) / total for v, r in rank.items()}


def model_pagerank(edges, names, tol=1e-4, reset=0.15):
    vs = sorted(vertices_of(edges, names))
    out = defaultdict(int)
    for a, b, *_ in edges:
        out[a] += 1
    rank = dict.fromkeys(vs, reset)
    delta = dict.fromkeys(vs, reset)
    active = set(vs)
    while True:
        msgs = defaultdict(float)
        sent = False
        for a, b, *_ in edges:
            if a in active and delta[a] > tol:
                msgs[b] += delta[a] / out[a]
                sent = True
        if not sent:
            break
        active = set(msgs)
        for v, m in msgs.items():
            delta[v] = (1 - reset) * m
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r * len(vs) / total for v, r in rank.items()}


def model_distances(edges, names, source):
    """Bellman-Ford from ``source``; None when a negative cycle is reachable."""
    vs = vertices_of(edges, names)
    dist = {v: float("inf") for v in vs}
    if source not in vs:
        return dist
    dist[source] = 0.0
    for _ in range(len(vs)):
        changed = False
        for a, b, w in edges:
            if w is not None and dist[a] + w < dist[b]:
                dist[b] = dist[a] + w
                changed = True
        if not changed:
            return dist
    return None


def model_dijkstra(edges, names, source):
    vs = vertices_of(edges, names)
    adj = defaultdict(list)
    for a, b, w in edges:
        adj[a].append((b, w))
    dist = {v: float("inf") for v in vs}
    if source in vs:
        dist[source] = 0.0
        heap = [(0.0, source)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist[u]:
                continue
            for w, c in adj[u]:
                if d + c < dist[w]:
                    dist[w] = d + c
                    heapq.heappush(heap, (dist[w], w))
    return dist


__all__ = ["Graph"]
