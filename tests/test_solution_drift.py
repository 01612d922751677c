"""Sites chosen on early pickups, measured on later ones."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

from larkspur.operators import kcenter
from larkspur.plans.clustering_reports import solution_drift

SCHEMA = "point_id bigint, coords array<double>, pickup_time timestamp_ntz"


def test_later_months_are_measured_by_earlier_sites(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(0, 3), rng.uniform(0, 2)], datetime(2023 + i % 2, 1 + i % 5, 1 + i % 28)) for i in range(300)]
    past = [(i, c) for i, c, t in rows if t < datetime(2024, 1, 1)]
    solution = kcenter.mr_kcenter_outliers(spark.createDataFrame(past, "point_id bigint, coords array<double>"), 3, 4, 2).collect()
    to_site = lambda c: min(math.dist(c, r["coords"]) for r in solution)
    base = sorted((to_site(c) for _, c in past), reverse=True)[4]
    got = {r["month"]: r for r in solution_drift(spark.createDataFrame(rows, SCHEMA), "2024-01-01", 3, 4, 2).collect()}
    assert set(got) == {date(2024, m, 1) for m in range(1, 6)}
    for month, r in got.items():
        found = [to_site(c) for _, c, t in rows if (t.year, t.month) == (month.year, month.month)]
        assert (r["n_points"], r["n_beyond"]) == (len(found), sum(d > base + 1e-12 for d in found))
        assert math.isclose(r["mean_distance"], sum(found) / len(found)) and math.isclose(r["base_objective"], base)


def test_without_earlier_pickups_there_are_no_figures(spark):
    rows = [(1, [0.0, 1.0], datetime(2024, 3, 9)), (2, [0.0, 2.0], datetime(2024, 3, 1))]
    got = solution_drift(spark.createDataFrame(rows, SCHEMA), "2024-01-01", 3, 4, 2).collect()
    assert [tuple(r) for r in got] == [(date(2024, 3, 1), 2, None, None, None)]
