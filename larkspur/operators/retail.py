"""Product popularity over a sales log: distinct buyers per product.

Input is a sales DataFrame with at least ``product_id`` (string),
``customer_id`` (long), ``quantity`` (int) and ``country`` (string).  A row is
a *purchase* when ``quantity > 0``; returns never cancel earlier purchases.
The country parameter is compared exactly (case and spaces matter) and the
lower-case word ``all`` switches the country test off.  Popularity is the
number of distinct non-NULL customers, so repeated rows change nothing.

Distinct counts are planned by Catalyst as a partial aggregate on
``(product_id, customer_id)`` followed by a count per product, so a product
holding a large share of the rows is still spread over many tasks before the
final, one-row-per-partition merge.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import number_in_order

ALL_COUNTRIES = "all"

# Relative standard deviation of the HyperLogLog sketches, chosen so that a
# stated error bound is five standard deviations wide.
SIGMAS_PER_BOUND = 5.0


def _country_test(country: str) -> Column:
    if country == ALL_COUNTRIES:
        return F.lit(True)
    return F.col("country") == F.lit(country)


def purchase_mask(country: str = ALL_COUNTRIES) -> Column:
    """Rows that are purchases in ``country``.

    A NULL country makes the test NULL, which filters and ``when`` treat as
    false, so it never matches; the plain comparison is pushed to the scan.
    """
    return (F.col("quantity") > 0) & _country_test(country)


def eligible_mask(country: str = ALL_COUNTRIES) -> Column:
    """Purchases with a known product and buyer: the rows that count."""
    return purchase_mask(country) & F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()


def _check_h(h: int) -> None:
    if h < 1:
        raise ValueError(f"h must be at least 1, got {h}")


def filter_purchases(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchase rows in ``country``, every column unchanged, repeats kept."""
    return tx.filter(purchase_mask(country))


def product_customer_pairs(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct ``(product_id, customer_id)`` among eligible purchases."""
    return tx.filter(eligible_mask(country)).select("product_id", "customer_id").distinct()


def purchase_counts(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: ``n_rows`` (every input row) and ``n_pairs`` (distinct eligible pairs)."""
    keep = eligible_mask(country)
    return tx.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(keep, F.col("product_id")), F.when(keep, F.col("customer_id"))).alias(
            "n_pairs"
        ),
    )


def product_popularity(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``(product_id, popularity)``: distinct eligible buyers per product."""
    return (
        product_customer_pairs(tx, country)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def rank_by_popularity(popularity: DataFrame, h: int, value: str = "popularity") -> DataFrame:
    """The ``h`` rows with the largest ``value``, ties to the lower product_id.

    The ordering and limit become one ``TakeOrderedAndProject`` (a per-task
    top-h, then a merge of at most h rows per task); the 1-based ``rank`` is
    numbered over those h rows only.
    """
    _check_h(h)
    order = [F.col(value).desc(), F.col("product_id").asc()]
    top = popularity.orderBy(*order).limit(h)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        value,
    )


def top_products(tx: DataFrame, h: int = 10, country: str = ALL_COUNTRIES) -> DataFrame:
    """``(rank, product_id, popularity)`` of the ``h`` most popular products."""
    _check_h(h)
    return rank_by_popularity(product_popularity(tx, country), h)


def popularity_listing(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Every product with eligible purchases in binary product_id order.

    ``position`` is the 1-based place in that order, numbered from per-range
    counts rather than one window over the whole listing.
    """
    pop = product_popularity(tx, country)
    return number_in_order(pop, "product_id").select("position", "product_id", "popularity").orderBy("position")


def popularity_by_country(tx: DataFrame) -> DataFrame:
    """``(country, product_id, popularity)`` for every exact country value."""
    keep = eligible_mask() & F.col("country").isNotNull()
    return (
        tx.filter(keep)
        .select("country", "product_id", "customer_id")
        .distinct()
        .groupBy("country", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products_by_country(tx: DataFrame, h: int = 5) -> DataFrame:
    """The ``h`` most popular products within each country, ranked 1..h.

    ``row_number() <= h`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most h rows per country.
    """
    _check_h(h)
    w = Window.partitionBy("country").orderBy(F.col("popularity").desc(), F.col("product_id").asc())
    return (
        popularity_by_country(tx)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= h)
        .select("country", "rank", "product_id", "popularity")
    )


def purchase_counts_by_country(tx: DataFrame) -> DataFrame:
    """Per exact country value (NULL is one group): ``n_rows`` and ``n_pairs``."""
    keep = purchase_mask() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    return tx.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(keep, F.col("product_id")), F.when(keep, F.col("customer_id"))).alias(
            "n_pairs"
        ),
    )


def top_products_described(
    tx: DataFrame, catalog: DataFrame, h: int = 10, country: str = ALL_COUNTRIES
) -> DataFrame:
    """``top_products`` with the catalog's description, category and list price.

    The ranked side holds at most ``h`` rows: it is broadcast to pick the
    matching catalog rows, so the catalog is only scanned, never shuffled.
    """
    top = top_products(tx, h, country)
    cat = catalog.select("product_id", "description", "category", "list_price")
    matched = cat.join(F.broadcast(top.select("product_id")), "product_id", "inner")
    return top.join(F.broadcast(matched), "product_id", "left").select(
        "rank", "product_id", "popularity", "description", "category", "list_price"
    )


def product_popularity_by_month(tx: DataFrame) -> DataFrame:
    """``(month, product_id, popularity)`` by calendar month of ``invoice_date``."""
    month = F.trunc(F.to_date("invoice_date"), "month").alias("month")
    return (
        tx.filter(eligible_mask())
        .select(month, "product_id", "customer_id")
        .distinct()
        .groupBy("month", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products_by_month(tx: DataFrame, h: int = 10) -> DataFrame:
    """``(month, rank, product_id, popularity)``: the ``h`` most popular products
    of each calendar month of ``invoice_date``, ties to the lower product_id.

    Built on :func:`product_popularity_by_month`; the ``row_number() <= h``
    filter lets Spark keep only h rows per month in each task before the shuffle.
    """
    _check_h(h)
    w = Window.partitionBy("month").orderBy(F.col("popularity").desc(), F.col("product_id").asc())
    return (
        product_popularity_by_month(tx)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= h)
        .select("month", "rank", "product_id", "popularity")
    )


def _rsd(rel_error: float) -> float:
    return rel_error / SIGMAS_PER_BOUND


def _estimated_buyers(rel_error: float) -> Column:
    """Distinct customers by a sketch that starts as a short list, as most of many groups have few buyers."""
    registers = ceil(log2((1.04 / _rsd(rel_error)) ** 2))
    return F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", min(max(registers, 4), 21)))


def approx_product_popularity(
    tx: DataFrame, country: str = ALL_COUNTRIES, rel_error: float = 0.05
) -> DataFrame:
    """``(product_id, est_popularity)`` from a HyperLogLog sketch per product.

    No pair shuffle: each task keeps one sketch per product and only sketches
    are exchanged.
    """
    return (
        tx.filter(eligible_mask(country))
        .groupBy("product_id")
        .agg(_estimated_buyers(rel_error).alias("est_popularity"))
    )


def approx_purchase_counts(
    tx: DataFrame, country: str = ALL_COUNTRIES, rel_error: float = 0.02
) -> DataFrame:
    """One row: exact ``n_rows`` and sketched ``est_pairs``."""
    keep = eligible_mask(country)
    pair = F.when(keep, F.concat_ws("\u0000", F.col("product_id"), F.col("customer_id").cast("string")))
    return tx.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(pair, _rsd(rel_error)).cast("bigint").alias("est_pairs"),
    )


def approx_top_products(
    tx: DataFrame, h: int = 10, country: str = ALL_COUNTRIES, rel_error: float = 0.05
) -> DataFrame:
    """``(rank, product_id, est_popularity)``: heavy hitters by sketched buyers.

    Each product's estimate is within ``rel_error`` (five standard deviations
    of the sketch), so products more than that above the h-th popularity are
    always ranked in, and those far below it never are.
    """
    _check_h(h)
    est = approx_product_popularity(tx, country, rel_error)
    return rank_by_popularity(est, h, value="est_popularity")


def approx_popularity_by_country(tx: DataFrame, rel_error: float = 0.05) -> DataFrame:
    """``(country, product_id, est_popularity)`` from one sketch per pair of keys."""
    keep = eligible_mask() & F.col("country").isNotNull()
    return (
        tx.filter(keep)
        .groupBy("country", "product_id")
        .agg(_estimated_buyers(rel_error).alias("est_popularity"))
    )


def approx_buyers_by_country(tx: DataFrame, rel_error: float = 0.02) -> DataFrame:
    """``(country, est_buyers)``: sketched distinct buyers per country."""
    keep = purchase_mask() & F.col("customer_id").isNotNull() & F.col("country").isNotNull()
    return (
        tx.filter(keep)
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_id", _rsd(rel_error)).cast("bigint").alias("est_buyers"))
    )
