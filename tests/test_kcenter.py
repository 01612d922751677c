"""k-center solvers against plain-Python brute-force versions on small inputs.

The inputs are built here: clusters with exact duplicates, equal distances
and far outliers, so that every tie rule is exercised.
"""

from __future__ import annotations

import random

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators import geometry, kcenter, kernels


def make_points(seed: int, n: int = 60, dup: int = 6):
    rng = random.Random(seed)
    pts = []
    for c in [(0, 0), (10, 0), (0, 10)]:
        for _ in range(n // 3):
            pts.append([round(c[0] + rng.uniform(-1, 1), 1), round(c[1] + rng.uniform(-1, 1), 1)])
    pts += [[50.0, 50.0], [-40.0, 7.0], [3.0, 4.0], [3.0, 4.0]]
    pts += [list(pts[rng.randrange(len(pts))]) for _ in range(dup)]
    ids = rng.sample(range(1000, 5000), len(pts))
    return sorted(zip(ids, pts))


def frame(spark, points, weights=None):
    rows = [(pid, c, (weights[i] if weights else 1)) for i, (pid, c) in enumerate(points)]
    return spark.createDataFrame(rows, "point_id bigint, coords array<double>, weight bigint").repartition(4)


@pytest.mark.parametrize("seed", [1, 2])
def test_farthest_first_matches_brute_force(spark, seed):
    points = make_points(seed)
    picks, pick_d = brute.farthest_first(points, 7)
    got = kcenter.farthest_first(frame(spark, points), 7).orderBy("center_index").collect()
    assert [r.point_id for r in got] == [points[i][0] for i in picks]
    assert [r.pick_distance for r in got] == pick_d
    summary = kcenter.farthest_first_summary(frame(spark, points), 3).first()
    three, _ = brute.farthest_first(points, 4)
    assert summary.n_centers == 3
    assert summary.radius == brute.farthest_first(points, 4)[1][3] if len(three) == 4 else 0.0


def test_farthest_first_stops_when_all_points_sit_on_picks(spark):
    points = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 1.0])]
    got = kcenter.farthest_first(frame(spark, points), 5).collect()
    assert [r.point_id for r in got] == [1, 3]


def test_traversal_keeps_its_order_among_many_equal_distances(spark):
    rng = random.Random(8)
    points = [(i, [float(rng.randrange(40)), float(rng.randrange(25))]) for i in rng.sample(range(9000), 1500)]
    points = sorted([*points, (9001, [400.0, -90.0]), (9002, [400.0, -90.0])])
    picks, pick_d = brute.farthest_first(points, 40)
    got = kcenter.farthest_first(frame(spark, points), 40).orderBy("center_index").collect()
    assert [(r.point_id, r.pick_distance) for r in got] == [(points[i][0], d) for i, d in zip(picks, pick_d)]


@pytest.mark.parametrize("seed", [3, 4])
def test_weighted_coreset_matches_brute_force(spark, seed):
    points = make_points(seed)
    want = brute.coreset(points, 5, 3)
    got = kcenter.weighted_coreset(frame(spark, points), 5, 3).collect()
    by_bucket = {}
    for r in sorted(got, key=lambda r: (r.bucket, r.center_index)):
        by_bucket.setdefault(r.bucket, []).append((r.point_id, list(r.coords), r.weight))
    assert by_bucket == want
    assert sum(r.weight for r in got) == len(points)


def test_coreset_with_more_buckets_than_points(spark):
    points = [(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])]
    got = kcenter.weighted_coreset(frame(spark, points), 4, 8).collect()
    assert sorted((r.bucket, r.point_id, r.weight) for r in got) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_greedy_cover_matches_brute_force(spark):
    points = make_points(4)
    picks, balls, left = brute.greedy(points, [1] * len(points), 3, 0.8, 0.0)
    got = kcenter.greedy_cover(frame(spark, points), 3, 0.8).orderBy("center_index").collect()
    assert [(r.point_id, r.ball_weight, r.uncovered_weight) for r in got] == [
        (points[p][0], b, u) for p, b, u in zip(picks, balls, left)
    ]


@pytest.mark.parametrize("k,z,alpha", [(3, 2, 0.0), (3, 0, 0.0), (4, 6, 2.0)])
def test_kcenter_outliers_matches_brute_force(spark, k, z, alpha):
    points = make_points(5)
    weights = [1 + (pid % 3) for pid, _ in points]
    picks, r0, r, g = brute.kcenter(points, weights, k, z, alpha)
    got = kcenter.kcenter_outliers(frame(spark, points, weights), k, z, alpha, weight_col="weight")
    rows = got.orderBy("center_index").collect()
    assert [x.point_id for x in rows] == [points[p][0] for p in picks]
    assert {(x.initial_radius, x.final_radius, x.n_guesses) for x in rows} == {(r0, r, g)}


def test_kcenter_on_one_location_terminates(spark):
    points = [(5, [1.0, 1.0]), (3, [1.0, 1.0]), (9, [1.0, 1.0])]
    got = kcenter.kcenter_outliers(frame(spark, points), 2, 0).collect()
    assert [(r.point_id, r.initial_radius, r.final_radius, r.n_guesses) for r in got] == [(3, 0.0, 0.0, 1)]


def test_isolated_heavy_point_is_covered(spark):
    points = [(1, [0.0, 0.0]), (2, [0.1, 0.0]), (3, [100.0, 0.0])]
    got = kcenter.kcenter_outliers(frame(spark, points, [1, 1, 5]), 2, 2, weight_col="weight").collect()
    assert 3 in {r.point_id for r in got}


def test_by_group_equals_each_group_alone(spark):
    points = make_points(6)
    df = frame(spark, points).withColumn(
        "zone", F.when(F.col("point_id") % 3 == 0, None).otherwise((F.col("point_id") % 3).cast("string"))
    )
    grouped = kcenter.kcenter_outliers_by_group(df, ["zone"], 2, 1).collect()
    for zone in [None, "1", "2"]:
        part = df.filter(F.col("zone").isNull() if zone is None else F.col("zone") == zone)
        alone = [(r.center_index, r.point_id, r.final_radius) for r in
                 kcenter.kcenter_outliers(part, 2, 1).orderBy("center_index").collect()]
        assert sorted((r.center_index, r.point_id, r.final_radius) for r in grouped if r.zone == zone) == alone


def test_distributed_solver_uses_coreset_order(spark):
    points = make_points(7)
    core = brute.coreset(points, 3 + 2 + 1, 2)
    ordered = [(pid, c) for b in sorted(core) for pid, c, _ in core[b]]
    weights = [w for b in sorted(core) for _, _, w in core[b]]
    picks, r0, r, g = brute.kcenter(ordered, weights, 3, 2, 2.0)
    got = kcenter.mr_kcenter_outliers(frame(spark, points), 3, 2, 2).orderBy("center_index").collect()
    assert [x.point_id for x in got] == [ordered[p][0] for p in picks]
    assert {(x.initial_radius, x.final_radius, x.n_guesses) for x in got} == {(r0, r, g)}


def test_bad_arguments_raise(spark):
    df = frame(spark, make_points(8))
    with pytest.raises(ValueError):
        kcenter.kcenter_outliers(df, 0, 1)
    with pytest.raises(ValueError):
        kcenter.kcenter_outliers(df, 2, -1)
    with pytest.raises(ValueError):
        kcenter.mr_kcenter_outliers(df, 2, 1, 0)
    zero = spark.createDataFrame([(1, [0.0, 0.0], 0)], "point_id bigint, coords array<double>, weight bigint")
    with pytest.raises(Exception):
        kcenter.kcenter_outliers(zero, 1, 0, weight_col="weight")


def test_distinct_locations_give_the_same_solution(spark):
    points = make_points(9, n=45, dup=12)
    raw = frame(spark, points).select("point_id", "coords")
    locs = geometry.distinct_point_locations(raw).select(
        F.col("first_point_id").alias("point_id"), "coords", F.col("multiplicity").alias("weight")
    )
    a = kcenter.kcenter_outliers(raw, 3, 4).orderBy("center_index").collect()
    b = kcenter.kcenter_outliers(locs, 3, 4, weight_col="weight").orderBy("center_index").collect()
    assert a == b


def test_one_bucket_coreset_is_farthest_first_with_weights(spark):
    points = make_points(10)
    df = frame(spark, points).select("point_id", "coords")
    ff = kcenter.farthest_first(df, 6).orderBy("center_index").collect()
    centers = [(r.center_index, list(r.coords)) for r in ff]
    counts = {r.center_index: r.n for r in geometry.assign_to_centers(df, centers).groupBy("center_index")
              .agg(F.count("*").alias("n")).collect()}
    core = kcenter.weighted_coreset(df, 6, 1).orderBy("center_index").collect()
    assert [(r.point_id, r.weight) for r in core] == [(r.point_id, counts.get(r.center_index, 0)) for r in ff]


def test_rims_of_many_leading_cells_are_not_broadcast(spark):
    """Evenly spread points of equal weight: every cell may hold the heaviest ball."""
    rows = spark.range(2500).selectExpr("'' AS _g", "id AS point_id", "CAST(id % 50 AS double) AS _c0", "CAST(id div 50 AS double) AS _c1", "1L AS weight", "false AS _cov")
    picks = kcenter._heaviest_balls(rows, {"": 0.9}, 1.0, None, 2)
    assert "Broadcast" not in picks._jdf.queryExecution().executedPlan().toString()
    assert [(r["b"]["bw"], r["b"]["neg_id"]) for r in picks.collect()] == [(1, 0)]


@pytest.mark.parametrize("dim", [1, 2, 3])
def test_nearest_sites_are_those_of_all_distances(dim):
    rng = np.random.default_rng(dim)
    coords = np.concatenate([rng.integers(0, 30, (3000, dim)) / 4, rng.normal(500, 0.1, (900, dim)), np.full((1, dim), -1e6)])
    sites = coords[rng.integers(0, len(coords), 400)]  # with repeats and many equal distances
    nearest, distance = kernels.nearest_sites(coords, sites)
    apart = kernels.pair_distances(coords, sites)
    assert (nearest == apart.argmin(axis=1)).all()
    assert (distance == apart.min(axis=1)).all()


def test_points_are_compared_with_few_of_many_sites(monkeypatch):
    rng, compared, measure = np.random.default_rng(4), [], kernels.pair_distances
    coords = rng.uniform(0, 1, (50_000, 2))
    monkeypatch.setattr(kernels, "pair_distances", lambda a, b: compared.append(len(a) * len(b)) or measure(a, b))
    kernels.nearest_sites(coords, coords[:1000])
    assert sum(compared) < len(coords) * 1000 / 10


def test_one_traversal_serves_coresets_of_several_sizes(spark, monkeypatch):
    points, traverse, runs = frame(spark, make_points(6)), kcenter._farthest_first_loop, []
    alone = [sorted(map(str, kcenter.weighted_coreset(points, size, 3).collect())) for size in (2, 9)]
    monkeypatch.setattr(kcenter, "_farthest_first_loop", lambda *a: runs.append(a) or traverse(*a))
    assert [sorted(map(str, c.collect())) for c in kcenter.weighted_coresets(points, [2, 9], 3)] == alone
    assert len(runs) == 1
