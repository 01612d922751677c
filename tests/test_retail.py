"""Popularity operators: SQL statements at sf0.01 and hand-made edge cases."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from larkspur.operators import retail
from larkspur.operators.ordering import number_in_order
from larkspur.plans import retail_reports as R

SALE_COLS = "transaction_id string, product_id string, description string, quantity int, " \
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


CASES = [
    (R.filter_purchases_report, R.FILTER_PURCHASES_BREVIA_SQL),
    (R.purchase_counts_report, R.PURCHASE_COUNTS_SQL),
    (R.product_customer_pairs_report, R.PRODUCT_CUSTOMER_PAIRS_SQL),
    (R.product_popularity_report, R.PRODUCT_POPULARITY_SQL),
    (R.top_products_report, R.TOP_10_PRODUCTS_SQL),
    (R.popularity_listing_report, R.POPULARITY_LISTING_BREVIA_SQL),
    (R.popularity_by_country_report, R.POPULARITY_BY_COUNTRY_SQL),
    (R.top_products_by_country_report, R.TOP_5_PRODUCTS_BY_COUNTRY_SQL),
    (R.purchase_counts_by_country_report, R.PURCHASE_COUNTS_BY_COUNTRY_SQL),
    (R.top_products_described_report, R.TOP_10_PRODUCTS_DESCRIBED_SQL),
    (R.product_popularity_by_month_report, R.PRODUCT_POPULARITY_BY_MONTH_SQL),
    (R.top_products_by_month_report, R.TOP_10_PRODUCTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables_dir, con, report, sql):
    assert_same_rows(report(spark, tables_dir), con, sql)


def sales(spark, rows):
    return spark.createDataFrame(
        [(None, p, None, q, None, None, c, k) for p, q, c, k in rows], SALE_COLS
    )


def test_filter_and_popularity_rules(spark):
    tx = sales(spark, [
        ("A", 1, 1, "Brevia"), ("A", 2, 1, "Brevia"),    # repeat buyer counts once
        ("A", 1, 2, "Dunmark"),                          # same product, other country
        ("A", -5, 3, "Brevia"), ("A", 0, 4, "Brevia"),   # returns and zero are not purchases
        ("B", 3, 1, "BREVIA"), ("B", 3, 5, "Brevia "),   # case and spaces matter
        ("B", 1, None, "Brevia"),                        # guest sale: kept by the filter, no buyer
        ("C", 1, 6, None),                               # NULL country never matches a country
        ("a", 1, 1, "Brevia"),                           # lower-case code is another product
    ])
    kept = retail.filter_purchases(tx, "Brevia").collect()
    assert sorted((r.product_id, r.customer_id) for r in kept) == [
        ("A", 1), ("A", 1), ("B", None), ("a", 1)
    ]
    assert retail.filter_purchases(tx, "all").count() == 8
    pop = {r.product_id: r.popularity for r in retail.product_popularity(tx).collect()}
    assert pop == {"A": 2, "B": 2, "C": 1, "a": 1}
    brevia = {r.product_id: r.popularity for r in retail.product_popularity(tx, "Brevia").collect()}
    assert brevia == {"A": 1, "a": 1}
    counts = retail.purchase_counts(tx).first()
    assert (counts.n_rows, counts.n_pairs) == (10, 6)
    assert sum(pop.values()) == counts.n_pairs


def test_ranking_ties_and_limits(spark):
    tx = sales(spark, [("9", 1, 1, "X"), ("10", 1, 2, "X"), ("8", 1, 1, "X"), ("8", 1, 2, "X")])
    top = [(r["rank"], r.product_id, r.popularity) for r in retail.top_products(tx, 5).orderBy("rank").collect()]
    assert top == [(1, "8", 2), (2, "10", 1), (3, "9", 1)]
    listing = [(r.position, r.product_id) for r in retail.popularity_listing(tx).collect()]
    assert listing == [(1, "10"), (2, "8"), (3, "9")]
    with pytest.raises(ValueError):
        retail.top_products(tx, 0)
    by_country = retail.top_products_by_country(tx, 1).collect()
    assert [(r.country, r.product_id) for r in by_country] == [("X", "8")]


def test_purchase_counts_by_country_keeps_null_group(spark):
    tx = sales(spark, [("A", 1, 1, None), ("A", -1, 1, None), ("A", 1, 1, "X")])
    got = {r.country: (r.n_rows, r.n_pairs) for r in retail.purchase_counts_by_country(tx).collect()}
    assert got == {None: (2, 1), "X": (1, 1)}


def test_sketches_stay_within_bounds(spark, tables_dir):
    tx = spark.read.parquet(f"{tables_dir}/invoice_lines.parquet")
    exact = {r.product_id: r.popularity for r in retail.product_popularity(tx).collect()}
    est = {r.product_id: r.est_popularity for r in retail.approx_product_popularity(tx).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] + 1 for p in exact)
    n = retail.purchase_counts(tx).first()
    a = retail.approx_purchase_counts(tx).first()
    assert a.n_rows == n.n_rows and abs(a.est_pairs - n.n_pairs) <= 0.02 * n.n_pairs + 1
    top = retail.approx_top_products(tx, 10).collect()
    p_h = retail.top_products(tx, 10).orderBy(F.col("rank").desc()).first().popularity
    assert len(top) == 10 and all(exact[r.product_id] >= 0.9 * p_h for r in top)
    assert {p for p, v in exact.items() if v > 1.1 * p_h} <= {r.product_id for r in top}
    exact_c = {(r.country, r.product_id): r.popularity for r in retail.popularity_by_country(tx).collect()}
    est_c = {(r.country, r.product_id): r.est_popularity for r in retail.approx_popularity_by_country(tx).collect()}
    assert set(est_c) == set(exact_c)
    assert all(abs(est_c[k] - v) <= 0.05 * v + 1 for k, v in exact_c.items())
    buyers = {
        r.country: r.b for r in tx.filter("quantity > 0 AND customer_id IS NOT NULL AND country IS NOT NULL")
        .groupBy("country").agg(F.count_distinct("customer_id").alias("b")).collect()
    }
    est_b = {r.country: r.est_buyers for r in retail.approx_buyers_by_country(tx).collect()}
    assert set(est_b) == set(buyers) and all(abs(est_b[c] - b) <= 0.02 * b + 1 for c, b in buyers.items())


def test_result_ignores_partitioning(spark, tables_dir):
    tx = spark.read.parquet(f"{tables_dir}/invoice_lines.parquet")
    a = sorted(retail.product_popularity(tx).collect())
    b = sorted(retail.product_popularity(tx.repartition(13, "customer_id")).collect())
    assert a == b


def test_numbering_in_order_spans_partitions(spark):
    rows = [(f"p{i:05d}", i) for i in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "product_id string, v int").repartition(5)
    got = [(r.product_id, r.position) for r in number_in_order(df, "product_id").orderBy("position").collect()]
    assert got == [(p, i + 1) for i, (p, _) in enumerate(sorted(rows))]
    assert number_in_order(df.limit(0), "product_id").count() == 0


def test_sketches_of_few_buyers_are_exact(spark):
    """Most of many groups have few buyers; their sketches are lists of these, not thousands of registers."""
    rows = spark.range(3000).selectExpr("CAST(id % 300 AS string) AS product_id", "id AS customer_id", "1 AS quantity", "'x' AS country")
    estimates = retail.approx_popularity_by_country(rows)
    assert "ObjectHashAggregate" in estimates._jdf.queryExecution().executedPlan().toString()
    assert [r["est_popularity"] for r in estimates.collect()] == [10] * 300
