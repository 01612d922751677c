"""Physical plans: pushdown, pruning, bounded top-k, no nested loops, no row-at-a-time Python."""

from __future__ import annotations

from larkspur.operators import geometry, retail
from larkspur.plans import pickup_reports, retail_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, tables_dir):
    p = plan(retail_reports.product_popularity_report(spark, tables_dir, country="Brevia"))
    pushed = p[p.index("PushedFilters:"):].split("]")[0]
    assert "EqualTo(country,Brevia)" in pushed and "GreaterThan(quantity,0)" in pushed
    assert "ReadSchema: struct<product_id:string,quantity:int,customer_id:bigint,country:string>" in p


def test_top_products_is_a_bounded_top_k(spark, tables_dir):
    p = plan(retail_reports.top_products_report(spark, tables_dir))
    assert "TakeOrderedAndProject" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p


def test_radius_join_is_an_equi_join(spark, tables_dir):
    pts = pickup_reports.pickups(spark, tables_dir)
    p = plan(geometry.radius_join(pts, 0.0002))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p or "ShuffledHashJoin" in p


def test_assignment_never_shuffles_points(spark, tables_dir):
    pts = pickup_reports.pickups(spark, tables_dir)
    p = plan(geometry.assign_to_centers(pts, pickup_reports.depot_set(spark, tables_dir, "baseline_8")))
    assert "Exchange" not in p and "Join" not in p


def test_objective_uses_a_bounded_top_k(spark, tables_dir):
    pts = pickup_reports.pickups(spark, tables_dir)
    p = plan(geometry.kcenter_objective(pts, pickup_reports.depot_set(spark, tables_dir, "baseline_8"), 100))
    assert "TakeOrderedAndProject" in p or "limit=101" in p.lower()


def test_distinct_pairs_aggregate_partially(spark, tables_dir):
    tx = spark.read.parquet(f"{tables_dir}/invoice_lines.parquet")
    p = plan(retail.product_popularity(tx))
    assert p.count("HashAggregate") >= 3


def test_per_group_rankings_limit_before_the_shuffle(spark, tables_dir):
    assert "WindowGroupLimit" in plan(retail_reports.top_products_by_country_report(spark, tables_dir))
    assert "WindowGroupLimit" in plan(pickup_reports.depot_set_objectives_report(spark, tables_dir))
