"""Graph operators equal brute-force results on a small hand-built graph.

The graph has a self-loop, an isolated node, a dangling node and two
equal-length shortest paths, so ties and dangling mass are exercised.
"""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from plantline.operators import graph

EDGES = [("a", "b", 3), ("b", "c", 3), ("a", "d", 3), ("d", "c", 3), ("c", "a", 1),
         ("c", "c", 5), ("b", "e", 2), ("e", "b", 7)]
NODES = ["a", "b", "c", "d", "e", "z"]


def brute_pagerank(d=0.85, iters=500):
    n = len(NODES)
    out = {u: sum(w for s, _t, w in EDGES if s == u) for u in NODES}
    pr = {u: 1.0 / n for u in NODES}
    for _ in range(iters):
        nxt = {u: (1 - d) / n for u in NODES}
        dangling = sum(pr[u] for u in NODES if out[u] == 0)
        for u in NODES:
            nxt[u] += d * dangling / n
        for s, t, w in EDGES:
            nxt[t] += d * pr[s] * w / out[s]
        pr = nxt
    return pr


def lengths():
    return {(s, t): 1.0 / math.log1p(max(w, 1)) for s, t, w in EDGES if s != t}


def floyd():
    inf = float("inf")
    dist = {(u, v): (0.0 if u == v else lengths().get((u, v), inf)) for u in NODES for v in NODES}
    for k, i, j in itertools.product(NODES, NODES, NODES):
        if dist[i, k] + dist[k, j] < dist[i, j]:
            dist[i, j] = dist[i, k] + dist[k, j]
    return dist


def brute_closeness():
    dist = floyd()
    n = len(NODES)
    out = {}
    for v in NODES:
        ds = [dist[u, v] for u in NODES if u != v and dist[u, v] < float("inf")]
        r = len(ds)
        out[v] = (r / sum(ds)) * (r / (n - 1)) if r else 0.0
    return out


def brute_betweenness():
    dist = floyd()
    inf = float("inf")
    lens = lengths()
    n = len(NODES)

    def paths(s, t):
        if dist[s, t] == inf:
            return []
        found = []

        def walk(u, acc, cost):
            if u == t:
                found.append(acc)
                return
            for (a, b), w in lens.items():
                if a == u and abs(cost + w + dist[b, t] - dist[s, t]) < 1e-9 and b not in acc:
                    walk(b, acc + [b], cost + w)
        walk(s, [s], 0.0)
        return found

    bc = {v: 0.0 for v in NODES}
    for s, t in itertools.permutations(NODES, 2):
        ps = paths(s, t)
        for p in ps:
            for v in p[1:-1]:
                bc[v] += 1.0 / len(ps)
    return {v: b / ((n - 1) * (n - 2)) for v, b in bc.items()}


@pytest.fixture(scope="module")
def frames(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight long")
    nodes = spark.createDataFrame([(x,) for x in NODES], "node string")
    return edges, nodes


def test_pagerank_matches_power_iteration(frames):
    got = {r["station_key"]: r["pagerank"] for r in graph.pagerank(*frames).collect()}
    want = brute_pagerank()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_closeness_matches_floyd_warshall(frames):
    got = {r["station_key"]: r["closeness"] for r in graph.closeness(*frames).collect()}
    for k, v in brute_closeness().items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_betweenness_matches_path_enumeration(frames):
    got = {r["station_key"]: r["betweenness"] for r in graph.betweenness(*frames).collect()}
    for k, v in brute_betweenness().items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_degrees(frames):
    got = {r["station_key"]: r for r in graph.node_degrees(*frames).collect()}
    assert got["c"]["out_degree"] == 2 and got["c"]["in_degree"] == 3
    assert got["z"]["in_degree"] == 0 and got["z"]["degree_centrality"] == 0.0
    assert got["b"]["in_flow"] == 10


def test_many_graphs_are_each_ranked_as_if_alone(spark, frames):
    edges, nodes = frames
    other = spark.createDataFrame([("a", "b", 1), ("b", "z", 4)], edges.schema)
    one, two, empty = (F.lit(i).alias("period") for i in (1, 2, 3))
    got = graph.node_roles(edges.select(one, "*").union(other.select(two, "*")),
                           nodes.select(one, "*").union(nodes.select(two, "*")).union(nodes.select(empty, "*")), by=["period"])
    found = {(r["period"], r["station_key"]): (r["pagerank"], r["closeness"], r["betweenness"]) for r in got.collect()}
    assert len(found) == 3 * len(NODES)
    for period, own in ((1, edges), (2, other)):
        for r in graph.node_roles(own, nodes).collect():
            assert found[period, r["station_key"]] == pytest.approx((r["pagerank"], r["closeness"], r["betweenness"]), rel=1e-9)
    assert all(found[3, node] == pytest.approx((1 / len(NODES), 0.0, 0.0)) for node in NODES)
