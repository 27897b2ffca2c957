"""Nearest airports, closures, legs and demand against brute force on made-up networks."""

import math
import random
from collections import defaultdict

import numpy as np

from skyroute.operators.demand import least_squares, route_demand


def km(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, c)) for c in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return round(2 * 6371.0 * math.asin(math.sqrt(min(1.0, h))), 3)


def three_nearest(places):
    return {(a, i + 1): (b, d) for a in places for i, (d, b) in enumerate(sorted(
        (km(places[a], places[b]), b) for b in places if a != b)[:3])}


def reachable(links, start, closed=None):
    seen, todo = {start}, [start]
    while todo:
        for b in links[todo.pop()]:
            if b != closed and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def closed_one_by_one(edges):
    links = defaultdict(set)
    for a, b in edges:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    found = {}
    for airport in list(links):
        left, parts = reachable(links, airport) - {airport}, []
        while left:
            parts.append(reachable(links, next(iter(left)), airport))
            left -= parts[-1]
        if len(parts) > 1:
            sizes = sorted(map(len, parts))
            found[airport] = (len(parts), sum(sizes[:-1]))
    return found


def test_demand_equals_a_library_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3)) * [1, 50, 0.01]
    y = x @ [2, -0.1, 30] + 4 + rng.normal(size=200)
    for inputs in (x, np.c_[x[:, :2], x[:, 0] * 3 - 1], np.c_[x[:, :2], np.full(200, 7.0)]):
        frame = spark.createDataFrame([tuple(map(float, r)) for r in np.c_[inputs, y]], "a double, b double, c double, y double")
        base, weights = least_squares(frame, "y", ["a", "b", "c"])
        design = np.c_[np.ones(200), inputs]
        fitted = design @ np.linalg.lstsq(design, y, rcond=None)[0]
        assert np.allclose(base + inputs @ weights, fitted, rtol=1e-8, atol=1e-8)
    routes = [(int(a), int(b), float(d)) for a, b, d in zip(
        rng.integers(0, 9, 400), rng.integers(0, 9, 400), rng.uniform(0, 3_000, 400))] + [(1, 2, 0.0), (2, 3, None)]
    frame = spark.createDataFrame(routes, "source_airport_id long, dest_airport_id long, distance_km double")
    rows = route_demand(frame).collect()
    assert sum(r.routes for r in rows) == sum(a != b for a, b, d in routes if d)
    assert abs(np.mean([math.log(r.ratio) for r in rows])) < 1e-9
    assert route_demand(frame.where("false")).count() == 0
