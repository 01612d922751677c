"""Distance joins and center scoring: the SQL statements and boundary cases."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from larkspur.functions.distance import euclidean_distance
from larkspur.operators import geometry
from larkspur.operators.kernels import pair_distances
from larkspur.plans import pickup_reports as P


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


CASES = [
    (P.euclidean_distance_report, P.EUCLIDEAN_DISTANCE_TO_SINGLE_DEPOT_SQL),
    (P.radius_join_report, P.PICKUP_PAIRS_WITHIN_0_0002_SQL),
    (P.uncovered_points_report, P.UNCOVERED_BY_BASELINE_8_SQL),
    (P.assign_to_centers_report, P.ASSIGN_TO_BASELINE_8_SQL),
    (P.initial_radius_report, P.INITIAL_RADIUS_K8_Z20_SQL),
    (P.ball_weights_report, P.BALL_WEIGHTS_0_01_SQL),
    (P.center_weights_report, P.CENTER_WEIGHTS_BASELINE_8_SQL),
    (P.densest_ball_report, P.DENSEST_BALL_0_0005_SQL),
    (P.find_outliers_report, P.FIND_100_OUTLIERS_BASELINE_8_SQL),
    (P.kcenter_objective_report, P.KCENTER_OBJECTIVE_BASELINE_8_Z100_SQL),
    (P.depot_set_objectives_report, P.DEPOT_SET_OBJECTIVES_Z100_SQL),
    (P.depot_loads_report, P.DEPOT_LOADS_SQL),
    (P.depot_closure_impact_report, P.DEPOT_CLOSURE_IMPACT_Z100_SQL),
    (P.depot_uncovered_pickups_report, P.DEPOT_UNCOVERED_PICKUPS_0_03_SQL),
    (P.depot_zone_uncovered_report, P.DEPOT_ZONE_UNCOVERED_0_03_SQL),
    (P.distinct_point_locations_report, P.DISTINCT_POINT_LOCATIONS_SQL),
    (P.pickup_neighbor_counts_report, P.PICKUP_NEIGHBOR_COUNTS_0_0005_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables_dir, con, report, sql):
    assert_same_rows(report(spark, tables_dir), con, sql)


def pts(spark, coords):
    return spark.createDataFrame([(i, list(map(float, c))) for i, c in enumerate(coords)],
                                 "point_id bigint, coords array<double>")


def centers(spark, coords):
    return spark.createDataFrame([(i, list(map(float, c))) for i, c in enumerate(coords)],
                                 "center_index int, coords array<double>")


def test_open_balls_and_self_pairs(spark):
    p = pts(spark, [(0, 0), (3, 4), (3, 4), (10, 10)])
    pairs = {(r.left_id, r.right_id) for r in geometry.radius_join(p, 5.0).collect()}
    assert pairs == {(0, 0), (1, 1), (2, 2), (3, 3), (1, 2), (2, 1)}
    assert geometry.radius_join(p, 0.0).count() == 0
    counts = {r.point_id: r.n_neighbors for r in geometry.neighbor_counts(p, 5.0).collect()}
    assert counts == {0: 1, 1: 2, 2: 2, 3: 1}
    best = geometry.densest_ball(p, 5.0).first()
    assert (best.point_id, best.ball_weight) == (1, 2)
    sites = pts(spark, [(0, 0), (2, 2), (9, 9)])
    best = geometry.densest_ball(p, 5.0, candidates=sites).first()
    assert (best.point_id, best.ball_weight) == (1, 3)


def test_many_points_at_one_location(spark):
    p = spark.range(100_000).selectExpr("id AS point_id", "array(1.0D, IF(id < 10, 1.5D, 2.0D)) AS coords")
    counts = geometry.neighbor_counts(p, 0.1).groupBy("n_neighbors").count().collect()
    assert {(r["n_neighbors"], r["count"]) for r in counts} == {(10, 10), (99_990, 99_990)}
    best = geometry.densest_ball(p, 0.1).first()
    assert (best.point_id, best.ball_weight) == (10, 99_990)


def test_ties_go_to_lower_center_and_id(spark):
    p = pts(spark, [(0, 0), (2, 0), (1, 5)])
    c = centers(spark, [(1, 1), (1, -1)])
    got = {r.point_id: (r.center_index, r.distance) for r in geometry.assign_to_centers(p, c).collect()}
    assert got[0][0] == 0 and got[1][0] == 0
    out = geometry.find_outliers(pts(spark, [(0, 1), (0, -1), (0, 0)]), centers(spark, [(0, 0)]), 1).collect()
    assert [r.point_id for r in out] == [0]
    w = {r.center_index: r.weight for r in geometry.center_weights(p, centers(spark, [(1, 1), (1, 1)])).collect()}
    assert w == {0: 3, 1: 0}


def test_objective_edge_cases(spark):
    p = pts(spark, [(0, 0), (0, 1), (0, 3)])
    c = centers(spark, [(0, 0)])
    assert geometry.kcenter_objective(p, c, 0).first().objective == 3.0
    assert geometry.kcenter_objective(p, c, 1).first().objective == 1.0
    assert geometry.kcenter_objective(p, c, 5).first().objective == 0.0
    assert geometry.kcenter_objective(p, centers(spark, []), 1).first().objective is None
    assert geometry.kcenter_objective(p.limit(0), c, 1).first().objective is None
    with pytest.raises(ValueError):
        geometry.find_outliers(p, c, -1)


def test_initial_radius_uses_distinct_locations(spark):
    p = pts(spark, [(0, 0), (0, 0), (4, 0), (4, 3), (100, 0)])
    r = geometry.initial_radius(p, 1, 0).first()
    assert (r.n_used, r.initial_radius) == (2, 2.0)
    one = geometry.initial_radius(pts(spark, [(1, 1), (1, 1)]), 2, 1).first()
    assert (one.n_used, one.initial_radius) == (1, 0.0)


def test_unequal_lengths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        df.select(euclidean_distance("a", "b")).collect()


def test_ball_weights_keep_empty_candidates(spark):
    cand = spark.createDataFrame([("s", 0, [0.0, 0.0]), ("s", 1, [50.0, 50.0])],
                                 "set_id string, center_index int, coords array<double>")
    got = {r.center_index: r.ball_weight for r in
           geometry.ball_weights(cand, pts(spark, [(0, 0), (0, 0.5), (0, 1)]), 1.0).collect()}
    assert got == {0: 2, 1: 0}


def test_large_center_tables_are_scored(spark):
    points = spark.createDataFrame([(i, [i + 0.25, 0.0]) for i in range(8)], "point_id bigint, coords array<double>")
    rows = [(name, i, [i + shift, 0.0]) for name, shift in (("a", 0.0), ("b", 2.0)) for i in range(6000)]
    centers = spark.createDataFrame(rows, "set_id string, center_index int, coords array<double>")
    found = {tuple(r) for r in geometry.center_set_objectives(points, centers, 1).collect()}
    assert found == {("a", 6000, 0.25, 0.25), ("b", 6000, 1.75, 0.75)}
    loads = geometry.center_set_loads(points, centers).filter("weight > 0").collect()
    assert {(r["center_index"], r["weight"]) for r in loads if r["set_id"] == "b"} == {(0, 3), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1)}


@pytest.mark.parametrize("report,sql", [
    (P.assign_to_centers_report, P.ASSIGN_TO_BASELINE_8_SQL), (P.depot_set_objectives_report, P.DEPOT_SET_OBJECTIVES_Z100_SQL)])
def test_joined_centers_give_the_same_answer(spark, con, tables_dir, monkeypatch, report, sql):
    monkeypatch.setattr(geometry.collect_centers, "__defaults__", ("center_index", "coords", 3))
    monkeypatch.setattr(geometry.collect_center_sets, "__defaults__", ("set_id", 3))
    assert_same_rows(report(spark, tables_dir), con, sql)


def test_many_centers(spark):
    """More centers than a plan holds, some at one place and most in one dense spot."""
    rng = np.random.default_rng(5)
    sites = np.round(np.concatenate([rng.normal(0, 0.01, (2500, 2)), rng.uniform(-5, 5, (500, 2))]), 3)
    points = np.round(np.concatenate([rng.normal(0, 1, (400, 2)), [[300.0, -200.0], [300.0, -200.0]]]), 3)
    centers = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(sites)], "center_index int, coords array<double>")
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(points)], "point_id long, coords array<double>")
    d = pair_distances(points, sites)
    got = sorted(tuple(r) for r in geometry.assign_to_centers(table, centers).collect())
    assert got == [(i, int(row.argmin()), float(row.min())) for i, row in enumerate(d)]


@pytest.mark.parametrize("join", [geometry.radius_join, geometry.neighbor_counts, geometry.densest_ball])
def test_copied_points_are_not_broadcast(spark, join):
    points = pts(spark, [(0, 0), (0, 0.5), (3, 3)])
    assert "Broadcast" not in join(points, 1.0)._jdf.queryExecution().executedPlan().toString()


def test_closures_pass_on_only_the_largest_distances(spark):
    points = spark.range(20_000).selectExpr("id AS point_id", "array(id % 997 / 7.0D, id % 101 / 3.0D) AS coords").repartition(2)
    centers = spark.createDataFrame([("a", 0, [1.0, 2.0]), ("a", 1, [90.0, 9.0]), ("b", 0, [5.0, 5.0])], "set_id string, center_index int, coords array<double>")
    rows = geometry._two_nearest_by_set(points, centers, 4)
    counts = {r.set_id: r.n for r in rows.groupBy("set_id").agg(F.sum("n").alias("n")).collect()}
    assert counts == {"a": 20_000, "b": 20_000}
    assert rows.where("distance IS NOT NULL").count() <= 5 * 5 * rows.rdd.getNumPartitions()
