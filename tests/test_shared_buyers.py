"""Products with common buyers against SQL, and against a plain count on small blocks."""

from collections import defaultdict
from itertools import combinations

import pytest

from larkspur.operators import shared_buyers
from larkspur.plans import retail_reports

from conftest import assert_same_rows, duck


def test_also_bought_equals_sql(spark, tables_dir):
    assert_same_rows(retail_reports.also_bought_report(spark, tables_dir), duck(tables_dir), retail_reports.ALSO_BOUGHT_5_SQL)


@pytest.mark.parametrize("block,purchases", [(4000, 1 << 24), (7, 20)])
def test_every_shared_buyer_counts_once(spark, monkeypatch, block, purchases):
    """Customer 0 buys everything and product p0 is bought by all; small blocks and slices split both."""
    monkeypatch.setattr(shared_buyers, "BLOCK_PRODUCTS", block)
    monkeypatch.setattr(shared_buyers, "SLICE_PURCHASES", purchases)
    monkeypatch.setattr(shared_buyers, "STEP_PAIRS", 5)
    bought = {(f"p{p}", c) for p in range(40) for c in range(60) if p == 0 or c == 0 or (p * c) % 7 == 1}
    buyers, expected = defaultdict(set), {}
    for product, customer in bought:
        buyers[product].add(customer)
    for a, b in combinations(sorted(buyers), 2):
        expected[a, b] = (len(buyers[a] & buyers[b]), {len(buyers[a]), len(buyers[b])})
    got = shared_buyers.shared_buyers(spark.createDataFrame(sorted(bought), "product_id string, customer_id long").repartition(5)).collect()
    assert len(got) == len(expected)
    assert {tuple(sorted((r["a"], r["b"]))): (r["shared"], {r["a_buyers"], r["b_buyers"]}) for r in got} == expected


def test_one_buyer_of_everything_adds_no_pairs(spark, monkeypatch):
    """All 400 products share a buyer, but only the closest ones of each are passed on."""
    monkeypatch.setattr(shared_buyers, "BLOCK_PRODUCTS", 100)
    bought = [(f"p{p:03}", c) for p in range(400) for c in (0, 1 + p // 4)]
    pairs = spark.createDataFrame(bought, "product_id string, customer_id long")
    _, counted = shared_buyers.numbered_shared_buyers(pairs, best=3)
    assert counted.count() <= 400 * 4 * 3
    sales = pairs.selectExpr("*", "1 AS quantity", "'x' AS country")
    got = {(r["product_id"], r["rank"]): (r["other_product_id"], r["shared_buyers"]) for r in shared_buyers.also_bought(sales, 4).collect()}
    assert len(got) == 1600
    assert [got["p005", i] for i in (1, 2, 3, 4)] == [("p004", 2), ("p006", 2), ("p007", 2), ("p000", 1)]


def test_no_sales(spark):
    sales = spark.createDataFrame([], "product_id string, customer_id long, quantity int, country string")
    assert shared_buyers.also_bought(sales).collect() == []
    assert shared_buyers.recommend_products(sales).collect() == []


def test_recommendations_equal_sql(spark, tables_dir):
    assert_same_rows(retail_reports.recommend_products_report(spark, tables_dir), duck(tables_dir), retail_reports.RECOMMEND_10_PRODUCTS_SQL)
