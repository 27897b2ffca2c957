"""Graph algorithms checked against plain-Python brute force on small made-up networks and the test tables."""

import heapq
import math
import os
from collections import defaultdict, deque

import pytest
from skyroute.operators import graph

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 5), (6, 7), (8, 6), (1, 2), (9, 9), (2, 10)]
WEIGHTS = {(1, 2): 5.0, (2, 3): 1.0, (3, 1): 2.0, (3, 4): 7.0, (4, 5): 1.5, (6, 7): 1.0,
           (8, 6): 2.0, (2, 10): 30.0, (5, 5): 0.0, (9, 9): 0.0}


def _edges(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint").distinct()


def test_components(spark):
    out = {r.airport_id: (r.component, r.size) for r in graph.connected_components(_edges(spark)).collect()}
    assert out[4] == (1, 6) and out[10] == (1, 6) and out[7] == (6, 3) and out[9] == (9, 1)


def test_components_of_long_chains_and_of_many_links(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100 + i * 7 % 31, 100 + (i + 1) * 7 % 31) for i in range(30)]
    crowd = [(1000 + i, 1000 + j) for i in range(40) for j in range(i)]
    stored = []
    store = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    out = graph.connected_components(spark.createDataFrame(chain + crowd, "src bigint, dst bigint"))
    got = {r.airport_id: (r.component, r.size) for r in out.collect()}
    assert got == {**{i: (1, 60) for i in range(1, 61)}, **{i: (100, 31) for i in range(100, 131)},
                   **{i: (1000, 40) for i in range(1000, 1040)}}
    # Links within what is already one component aren't followed again.
    links = [df.count() for df in stored if df.columns == ["a", "b"]]
    assert links[0] == len(chain + crowd) and sum(links[1:]) < 60


def test_min_legs(spark):
    out = {r.airport_id: r.legs for r in graph.min_legs(_edges(spark), 1).collect()}
    adj = defaultdict(set)
    for a, b in EDGES:
        adj[a].add(b)
    seen, todo = {1: 0}, deque([1])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in seen:
                seen[w] = seen[v] + 1
                todo.append(w)
    assert out == seen


def test_shortest_km(spark):
    w = spark.createDataFrame([(a, b, WEIGHTS[(a, b)]) for a, b in set(EDGES)], "src bigint, dst bigint, w double")
    out = {r.airport_id: r.km for r in graph.shortest_km(w, 1).collect()}
    best, heap = {1: 0.0}, [(0.0, 1)]
    while heap:
        d, v = heapq.heappop(heap)
        if d > best.get(v, math.inf):
            continue
        for (a, b), x in WEIGHTS.items():
            if a == v and d + x < best.get(b, math.inf):
                best[b] = d + x
                heapq.heappush(heap, (d + x, b))
    assert out.keys() == best.keys()
    assert all(math.isclose(out[k], best[k]) for k in best)


def test_pagerank(spark):
    out = {r.airport_id: r.score for r in graph.pagerank(_edges(spark)).collect()}
    nodes = sorted({v for e in EDGES for v in e})
    links = {(a, b) for a, b in EDGES if a != b}
    out_deg = defaultdict(int)
    for a, _ in links:
        out_deg[a] += 1
    n = len(nodes)
    s = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(s[v] for v in nodes if out_deg[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b in links:
            new[b] += 0.85 * s[a] / out_deg[a]
        s = new
    assert math.isclose(sum(out.values()), 1.0, rel_tol=1e-9)
    assert all(math.isclose(out[v], s[v], rel_tol=1e-6) for v in nodes)


def test_pagerank_with_short_lists_and_joined_scores(spark, monkeypatch):
    expected = {r.airport_id: r.score for r in graph.pagerank(_edges(spark), rel_tol=0.01).collect()}
    monkeypatch.setattr(graph, "MAX_PACKED", 1)
    monkeypatch.setattr(graph, "MAX_BROADCAST_VERTICES", 0)
    out = {r.airport_id: r.score for r in graph.pagerank(_edges(spark), rel_tol=0.01).collect()}
    assert out.keys() == expected.keys() and all(math.isclose(out[v], expected[v], rel_tol=1e-9) for v in out)


def test_two_leg_reach(spark):
    out = {r.airport_id: (r.direct, r.within_two) for r in graph.two_leg_reach(_edges(spark)).collect()}
    adj = defaultdict(set)
    for a, b in EDGES:
        if a != b:
            adj[a].add(b)
    for a in {a for a, _ in EDGES}:
        one = adj[a] - {a}
        two = (one | {c for b in one for c in adj[b]}) - {a}
        assert out[a] == (len(one), len(two))


@pytest.mark.parametrize("hubs", [0, 3, 64])
def test_two_leg_reach_around_hubs(spark, monkeypatch, hubs):
    # A made-up network in which a few airports have links to most others.
    links = [(a, b) for a in range(90) for b in range(90) if (a * 7 + b * 3) % (1 + min(a, b)) == 0]
    monkeypatch.setattr(graph, "HUBS", hubs)
    out = graph.two_leg_reach(spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    to = defaultdict(set)
    for a, b in links:
        to[a].add(b)
    assert {r.airport_id: (r.direct, r.within_two) for r in out} == {
        a: (len(one - {a}), len(one.union(*[to[b] for b in one]) - {a})) for a, one in to.items()}


def test_all_pairs_min_legs(spark):
    out = {(r.origin_airport_id, r.airport_id): r.legs
           for r in graph.all_pairs_min_legs(_edges(spark)).collect()}
    adj = defaultdict(set)
    for a, b in EDGES:
        adj[a].add(b)
    expected = {}
    for origin in {v for e in EDGES for v in e}:
        seen, todo = {origin: 0}, deque([origin])
        while todo:
            v = todo.popleft()
            for w in adj[v]:
                if w not in seen:
                    seen[w] = seen[v] + 1
                    todo.append(w)
        expected.update({(origin, v): d for v, d in seen.items()})
    assert out == expected


def test_all_pairs_agrees_with_single_origin(spark):
    pairs = graph.all_pairs_min_legs(_edges(spark))
    for origin in (1, 6):
        one = {r.airport_id: r.legs for r in graph.min_legs(_edges(spark), origin).collect()}
        many = {r.airport_id: r.legs for r in pairs.where(f"origin_airport_id = {origin}").collect()}
        assert one == many
