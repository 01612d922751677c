"""Greedy picks by cell bounds against plain searches over all points, on made-up points."""

import random

import numpy as np
import pandas as pd
import pytest
from brute import dist, first_guess, kcenter

from larkspur.operators import kcenter as K
from larkspur.operators import kernels

POINTS = "point_id long, coords array<double>"


def scattered(seed, n=260):
    """Two dense spots, repeated locations and a few points far away."""
    rng = random.Random(seed)
    spots = [(45.0, 11.0, 0.05), (45.2, 11.3, 0.02), (45.1, 11.1, 0.5)]
    points = []
    for i in range(n):
        x, y, wide = rng.choice(spots)
        points.append((i * 3, [round(rng.gauss(x, wide), 3), round(rng.gauss(y, wide), 3)]))
    return [*points, (5000, [0.0, 0.0]), (5001, [11.0, 45.0]), (5002, [-45.0, -11.0])]


def test_expansion_sites_equal_plain_search(spark):
    points, depots, radius = scattered(2), [[45.0, 11.0], [45.3, 11.3]], 0.05
    open_points = {i: c for i, c in points if all(dist(c, d) >= radius for d in depots)}
    expected = []
    for rank in range(1, 5):
        balls = {i: [j for j, other in open_points.items() if dist(c, other) < radius] for i, c in points}
        best = min(balls, key=lambda i: (-len(balls[i]), i))
        for j in balls[best]:
            del open_points[j]
        expected.append((rank, best, dict(points)[best], len(balls[best]), len(open_points)))
    centers = spark.createDataFrame(list(enumerate(depots)), "center_index int, coords array<double>")
    table = spark.createDataFrame(points, POINTS).repartition(3)
    assert [tuple(r) for r in K.expansion_sites(table, centers, 4, radius).orderBy("site_rank").collect()] == expected
    assert K.expansion_sites(table, centers, 4, 100.0).collect() == []


def test_picks_at_scale_keep_the_allowed_error(spark):
    points, k, z, alpha = scattered(3), 3, 5, 0.05
    picks = K.kcenter_outliers_at_scale(spark.createDataFrame(points, POINTS).repartition(3), k, z, alpha).orderBy("center_index").collect()
    start, radius = first_guess(points, k + z + 1)[0], picks[0]["final_radius"]
    assert all(r["initial_radius"] == start and r["final_radius"] == radius == start * 2 ** (r["n_guesses"] - 1) for r in picks)
    uncovered, at = [c for _, c in points], dict(points)
    for pick in picks:
        site = at[pick["point_id"]]
        assert pick["ball_weight"] == sum(dist(site, c) < (1 + 2 * alpha) * radius for c in uncovered)
        assert pick["ball_weight"] >= max(sum(dist(c, other) < radius for other in uncovered) for c in at.values())
        uncovered = [c for c in uncovered if dist(site, c) >= (3 + 4 * alpha) * radius]
        assert pick["uncovered_weight"] == len(uncovered)
    assert len(uncovered) <= z
    exact = kcenter(points, [1] * len(points), k, z, 0.0)
    assert radius <= 2 * exact[2]


def test_one_location_at_scale(spark):
    (pick,) = K.kcenter_outliers_at_scale(spark.createDataFrame([(7, [1.0, 1.0]), (4, [1.0, 1.0])], POINTS), 2, 0).collect()
    assert tuple(pick) == (0, 4, 2, 0, 0.0, 0.0, 1)


def test_best_candidate_is_found_without_weighing_all(spark, monkeypatch):
    """Ever smaller cells lead to the same location as weighing every ball."""
    monkeypatch.setattr(K, "FEW_LOCATIONS", 10)
    weighed = []
    weigh = K._ball_weights
    monkeypatch.setattr(K, "_ball_weights", lambda rows, balls, dim: weighed.append(len(balls[""][1])) or weigh(rows, balls, dim))
    points, radius = scattered(4, 1500), 0.3
    rows = spark.createDataFrame([("", radius, i, *c, 1) for i, c in points], "_g string, _r double, point_id long, _c0 double, _c1 double, weight long").repartition(3)
    best = max(points, key=lambda p: (sum(dist(p[1], c) < radius for _, c in points), -p[0]))
    expected = (sum(dist(best[1], c) < radius for _, c in points), -best[0], *best[1])
    assert K._heaviest_of(rows, rows, {"": radius}, 0.3, 2) == [("", expected)]
    assert sum(weighed) < len(points)


def test_guesses_ruled_out_by_far_locations_are_not_tried(spark, monkeypatch):
    """Ten distant spots cannot be covered by two picks until the radius is large."""
    tried = []
    heaviest = K._heaviest_balls
    monkeypatch.setattr(K, "_heaviest_balls", lambda table, radii, *rest: tried.append(radii[""]) or heaviest(table, radii, *rest))
    points = sorted((7 * i % 101, [10.0 * (i % 10) + 0.01 * (i // 10), 0.0]) for i in range(100))
    (found, *_) = K.kcenter_outliers(spark.createDataFrame(points, POINTS), 2, 3).collect()
    assert (found["initial_radius"], found["final_radius"], found["n_guesses"]) == kcenter(points, [1] * len(points), 2, 3, 0.0)[1:]
    assert min(tried) >= 10 / 6 / 2


def test_evenly_spread_points_are_not_paired(spark, monkeypatch):
    """Many cells may hold the heaviest ball; it is found without comparing points around each of them."""
    coords = np.random.default_rng(5).random((50_000, 2))
    weights = kernels.ball_weights(coords, np.ones(len(coords), np.int64), coords, np.full(len(coords), 0.08))
    points = spark.createDataFrame(pd.DataFrame({"point_id": np.arange(len(coords)), "coords": coords.tolist()}), "point_id bigint, coords array<double>")
    monkeypatch.setattr(K, "cells_around", None)
    pick = K.greedy_cover(points, 1, 0.08).first()
    assert (pick["point_id"], pick["ball_weight"]) == (int(weights.argmax()), int(weights.max()))
