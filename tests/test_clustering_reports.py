"""Clustering reports and jobs against plain-Python brute-force versions, on tables built here."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from test_kcenter import make_points

from larkspur.operators import geometry
from larkspur.plans import clustering_reports as reports

K, Z, BUCKETS = 3, 2, 2
#: Ids count from 0, as those of points read from text do.
POINTS = [(i, coords) for i, (_, coords) in enumerate(make_points(11))]


def zone_of(point_id):
    return None if point_id % 3 == 0 else f"zone {point_id % 3}"


@pytest.fixture(scope="module")
def point_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("points"))
    rows = [(i, c, zone_of(i)) for i, c in POINTS]
    spark.createDataFrame(rows, "point_id bigint, coords array<double>, zone string").write.parquet(f"{folder}/pickups.parquet")
    lines = [("points.txt", i + 1, f"{c[0]},{c[1]}") for i, c in POINTS]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string").write.parquet(f"{folder}/pickup_text.parquet")
    return folder


def solution(points, k=K, z=Z, buckets=BUCKETS):
    """Centers, first radius, last radius, guesses and coreset size."""
    core = brute.coreset(points, k + z + 1, buckets)
    rows = [row for b in sorted(core) for row in core[b]]
    picks, *search = brute.kcenter([(i, c) for i, c, _ in rows], [w for _, _, w in rows], k, z, 2.0)
    return [rows[p][:2] for p in picks], *search, len(rows)


def assigned(points, centers):
    near = brute.assign(points, [c for _, c in centers])
    return [(i, center, distance) for (i, _), (center, distance) in zip(points, near)]


def farthest(points, centers, z):
    return sorted(assigned(points, centers), key=lambda row: (-row[2], row[0]))[:z]


def objective(points, centers, z=Z):
    return farthest(points, centers, z + 1)[-1][2]


def test_summary(spark, point_tables):
    centers, first, last, guesses, _ = solution(POINTS)
    got = reports.kcenter_summary_report(spark, point_tables, K, Z, BUCKETS).collect()
    assert got == [(len(POINTS), len(centers), Z, first, last, guesses, objective(POINTS, centers))]


def test_outliers_assignments_and_sizes(spark, point_tables):
    centers = solution(POINTS)[0]
    outliers = farthest(POINTS, centers, Z)
    assert reports.solution_outliers_report(spark, point_tables, K, Z, BUCKETS).collect() == outliers

    rows = [(*row, row in outliers) for row in assigned(POINTS, centers)]
    assert sorted(reports.solution_assignments_report(spark, point_tables, K, Z, BUCKETS).collect()) == rows

    sizes, lost = Counter(row[1] for row in rows), Counter(row[1] for row in outliers)
    got = reports.solution_cluster_sizes_report(spark, point_tables, K, Z, BUCKETS).collect()
    assert sorted(got) == [(i, point_id, sizes[i], lost[i]) for i, (point_id, _) in enumerate(centers)]


def test_each_zone_is_solved_alone(spark, point_tables):
    got = reports.mr_kcenter_outliers_by_zone_report(spark, point_tables, 2, 1, BUCKETS).collect()
    want = []
    for zone in {zone_of(i) for i, _ in POINTS}:
        part = [p for p in POINTS if zone_of(p[0]) == zone]
        centers, *search, _ = solution(part, 2, 1)
        want += [(zone, i, point_id, *search, objective(part, centers, 1)) for i, (point_id, _) in enumerate(centers)]
    assert {tuple(row) for row in got} == set(want) and len(got) == len(want)


def test_sweeps(spark, point_tables):
    def row(k, z, buckets):
        centers, first, last, guesses, size = solution(POINTS, k, z, buckets)
        return len(centers), first, last, guesses, size, objective(POINTS, centers, z)

    for k, got in zip((2, 4), reports.kcenter_k_sweep_report(spark, point_tables, (2, 4), Z, BUCKETS).collect()):
        n, first, last, guesses, _, cost = row(k, Z, BUCKETS)
        assert got == (k, n, first, last, guesses, cost)
    for z, got in zip((0, 5), reports.kcenter_z_sweep_report(spark, point_tables, (0, 5), K, BUCKETS).collect()):
        n, first, last, guesses, _, cost = row(K, z, BUCKETS)
        assert got == (z, n, first, last, guesses, cost)
    for buckets, got in zip((1, 4), reports.coreset_bucket_sweep_report(spark, point_tables, (1, 4), K, Z).collect()):
        n, _, last, guesses, size, cost = row(K, Z, buckets)
        assert got == (buckets, size, n, last, guesses, cost)


def test_jobs_from_text(spark, point_tables):
    centers, first, last, guesses, size = solution(POINTS)
    got = reports.mr_kcenter_outliers_job(spark, point_tables, K, Z, BUCKETS).collect()
    assert got == [(len(POINTS), size, len(centers), K, Z, BUCKETS, first, last, guesses, objective(POINTS, centers))]

    picks, first, last, guesses = brute.kcenter(POINTS, [1] * len(POINTS), K, Z, 0.0)
    centers = [POINTS[p] for p in picks]
    got = reports.kcenter_outliers_job(spark, point_tables, K, Z).collect()
    assert got == [(len(POINTS), len(centers), K, Z, first, last, guesses, objective(POINTS, centers))]


@pytest.mark.parametrize("z", [0, 2, 10])
def test_estimated_objective_is_exact_on_few_points(spark, point_tables, z):
    centers = solution(POINTS)[0]
    points = spark.read.parquet(f"{point_tables}/pickups.parquet")
    got = geometry.approx_kcenter_objective(points, [(i, c) for i, (_, c) in enumerate(centers)], z).first()
    assert got.est_objective == objective(POINTS, centers, z)
