"""Popularity reports over the typed sales table ``invoice_lines``.

Each ``*_report(spark, tables_dir, ...)`` reads ``invoice_lines`` (and the
product ``catalog`` where needed) from ``tables_dir`` and applies one operator
of :mod:`larkspur.operators.retail`.  The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators import retail, shared_buyers
from larkspur.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def filter_purchases_report(spark: SparkSession, tables_dir: str, country: str = "Brevia") -> DataFrame:
    return retail.filter_purchases(_sales(spark, tables_dir), country)


def purchase_counts_report(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    return retail.purchase_counts(_sales(spark, tables_dir), country)


def product_customer_pairs_report(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    return retail.product_customer_pairs(_sales(spark, tables_dir), country)


def product_popularity_report(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    return retail.product_popularity(_sales(spark, tables_dir), country)


def top_products_report(spark: SparkSession, tables_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    return retail.top_products(_sales(spark, tables_dir), h, country)


def popularity_listing_report(spark: SparkSession, tables_dir: str, country: str = "Brevia") -> DataFrame:
    return retail.popularity_listing(_sales(spark, tables_dir), country)


def popularity_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.popularity_by_country(_sales(spark, tables_dir))


def top_products_by_country_report(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    return retail.top_products_by_country(_sales(spark, tables_dir), h)


def purchase_counts_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.purchase_counts_by_country(_sales(spark, tables_dir))


def also_bought_report(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """For every product, the products whose buyers overlap most with its own."""
    return shared_buyers.also_bought(_sales(spark, tables_dir), h)


def recommend_products_report(spark: SparkSession, tables_dir: str, h: int = 10) -> DataFrame:
    """For every buyer, new products that go best with those already bought."""
    return shared_buyers.recommend_products(_sales(spark, tables_dir), h)


def top_products_described_report(
    spark: SparkSession, tables_dir: str, h: int = 10, country: str = "all"
) -> DataFrame:
    catalog = read_table(spark, tables_dir, "catalog")
    return retail.top_products_described(_sales(spark, tables_dir), catalog, h, country)


def product_popularity_by_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.product_popularity_by_month(_sales(spark, tables_dir))


def top_products_by_month_report(spark: SparkSession, tables_dir: str, h: int = 10) -> DataFrame:
    return retail.top_products_by_month(_sales(spark, tables_dir), h)


def approx_product_popularity_report(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    return retail.approx_product_popularity(_sales(spark, tables_dir), country)


def approx_purchase_counts_report(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    return retail.approx_purchase_counts(_sales(spark, tables_dir), country)


def approx_top_products_report(
    spark: SparkSession, tables_dir: str, h: int = 10, country: str = "all"
) -> DataFrame:
    return retail.approx_top_products(_sales(spark, tables_dir), h, country)


def approx_popularity_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.approx_popularity_by_country(_sales(spark, tables_dir))


def approx_buyers_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.approx_buyers_by_country(_sales(spark, tables_dir))


_ELIGIBLE = "quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL"

FILTER_PURCHASES_BREVIA_SQL = """
SELECT * FROM invoice_lines WHERE quantity > 0 AND country = 'Brevia'
"""

PURCHASE_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id
                                   FROM invoice_lines WHERE {_ELIGIBLE})) AS BIGINT) AS n_pairs
FROM invoice_lines
"""

PRODUCT_CUSTOMER_PAIRS_SQL = f"""
SELECT DISTINCT product_id, customer_id FROM invoice_lines WHERE {_ELIGIBLE}
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_ELIGIBLE} GROUP BY product_id
"""

TOP_10_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({PRODUCT_POPULARITY_SQL}) AS pop
QUALIFY rank <= 10
"""

POPULARITY_LISTING_BREVIA_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS position, product_id,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_ELIGIBLE} AND country = 'Brevia'
GROUP BY product_id
"""

POPULARITY_BY_COUNTRY_SQL = f"""
SELECT country, product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_ELIGIBLE} AND country IS NOT NULL
GROUP BY country, product_id
"""

TOP_5_PRODUCTS_BY_COUNTRY_SQL = f"""
SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER)
         AS rank,
       product_id, popularity
FROM ({POPULARITY_BY_COUNTRY_SQL}) AS pop
QUALIFY rank <= 5
"""

PURCHASE_COUNTS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT CASE WHEN {_ELIGIBLE} THEN (product_id, customer_id) END) AS BIGINT)
         AS n_pairs
FROM invoice_lines GROUP BY country
"""

TOP_10_PRODUCTS_DESCRIBED_SQL = f"""
SELECT t.rank, t.product_id, t.popularity, c.description, c.category, c.list_price
FROM ({TOP_10_PRODUCTS_SQL}) AS t LEFT JOIN catalog AS c ON c.product_id = t.product_id
"""

PRODUCT_POPULARITY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, product_id,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
"""

TOP_10_PRODUCTS_BY_MONTH_SQL = f"""
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({PRODUCT_POPULARITY_BY_MONTH_SQL}) AS pop
QUALIFY rank <= 10
"""

ALSO_BOUGHT_5_SQL = """
WITH pairs AS (
  SELECT DISTINCT product_id, customer_id FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
), sizes AS (
  SELECT product_id, count(*) AS n FROM pairs GROUP BY product_id
), shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
  FROM pairs AS a JOIN pairs AS b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), scored AS (
  SELECT s.*, s.shared_buyers / CAST(x.n + y.n - s.shared_buyers AS DOUBLE) AS similarity
  FROM shared AS s JOIN sizes AS x ON x.product_id = s.product_id JOIN sizes AS y ON y.product_id = s.other_product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER) AS rank FROM scored
)
SELECT product_id, rank, other_product_id, shared_buyers, similarity FROM ranked WHERE rank <= 5
"""

RECOMMEND_10_PRODUCTS_SQL = f"""
WITH also_bought AS ({ALSO_BOUGHT_5_SQL}), bought AS (
  SELECT DISTINCT customer_id, product_id FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
), votes AS (
  SELECT b.customer_id, a.other_product_id AS product_id, count(*) AS votes
  FROM bought AS b JOIN also_bought AS a ON a.product_id = b.product_id GROUP BY ALL
), popularity AS (
  SELECT product_id, count(*) AS popularity FROM bought GROUP BY product_id
), ranked AS (
  SELECT v.*, CAST(row_number() OVER (PARTITION BY v.customer_id ORDER BY votes DESC, popularity DESC, v.product_id) AS INTEGER) AS rank
  FROM votes AS v JOIN popularity AS p ON p.product_id = v.product_id
  ANTI JOIN bought AS b ON b.customer_id = v.customer_id AND b.product_id = v.product_id
)
SELECT customer_id, rank, product_id, votes FROM ranked WHERE rank <= 10
"""
