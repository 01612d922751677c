"""Batch jobs over raw sales text: parse, quarantine, count and rank.

The landing table ``sales_text`` holds one raw line per row with its
``source_file`` and ``line_no``.  Jobs read it with a declared schema, parse
every line once, write the typed rows and the rejected lines as tables, and
compute the popularity figures from the written typed table, so a lost
executor does not cause the text to be parsed again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import retail
from larkspur.session import new_output_path, write_table
from larkspur.sources import sales_text


def _landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{tables_dir}/sales_text.parquet"
    return spark.read.schema(sales_text.LINE_SCHEMA).parquet(path)


def load_sales_text(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once; write and return (typed table, quarantine table)."""
    parsed = sales_text.parse_sales_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.filter(F.col("reason").isNull()).select(
            "source_file", "line_no", *[c.name for c in sales_text.SALE_SCHEMA.fields]
        )
        bad = parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
        typed = write_table(good, new_output_path(spark, "sales_typed"))
        rejected = write_table(bad, new_output_path(spark, "sales_quarantine"))
    finally:
        parsed.unpersist()
    return typed, rejected


def read_transactions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale rows of every valid landing line, written as a table."""
    good = sales_text.read_transactions(_landing_lines(spark, tables_dir))
    return write_table(good, new_output_path(spark, "read_transactions"))


def invoice_text_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected landing line with its reason, written as a table."""
    bad = sales_text.invoice_text_quarantine(_landing_lines(spark, tables_dir))
    return write_table(bad, new_output_path(spark, "sales_quarantine"))


def _run_figures(typed: DataFrame, rejected: DataFrame, country: str) -> list:
    """Columns holding the run's n_lines, n_bad and n_pairs (three scalars)."""
    n_bad = rejected.count()
    n_good = typed.count()
    n_pairs = retail.purchase_counts(typed, country).first()["n_pairs"]
    return [
        F.lit(n_good + n_bad).cast("bigint").alias("n_lines"),
        F.lit(n_bad).cast("bigint").alias("n_bad"),
        F.lit(n_pairs).cast("bigint").alias("n_pairs"),
    ]


def top_products_job(spark: SparkSession, tables_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    """Rank the ``h`` products with the most distinct buyers, from raw text.

    Each ranked row repeats the run's ``n_lines``, ``n_bad`` and ``n_pairs``.
    """
    if h < 1:
        raise ValueError(f"h must be at least 1, got {h}")
    typed, rejected = load_sales_text(spark, _landing_lines(spark, tables_dir))
    ranked = retail.top_products(typed, h, country)
    figures = _run_figures(typed, rejected, country)
    out = ranked.select("rank", "product_id", "popularity", *figures)
    return write_table(out, new_output_path(spark, "top_products"))


def popularity_listing_job(spark: SparkSession, tables_dir: str, country: str = "Brevia") -> DataFrame:
    """List every product's distinct buyers in product code order, from raw text."""
    typed, rejected = load_sales_text(spark, _landing_lines(spark, tables_dir))
    listing = retail.popularity_listing(typed, country)
    figures = _run_figures(typed, rejected, country)
    out = listing.select("position", "product_id", "popularity", *figures).orderBy("position")
    return write_table(out, new_output_path(spark, "popularity_listing"))


# The parse of every landing line, in SQL: typed fields and the first failed check.
SALES_LINES_PARSED_SQL = r"""
WITH body AS (
  SELECT source_file, line_no, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                      ',') AS f
  FROM sales_text
), typed AS (
  SELECT source_file, line_no, line, len(f) AS n_fields,
         NULLIF(f[1], '') AS transaction_id, NULLIF(f[2], '') AS product_id,
         NULLIF(f[3], '') AS description,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS invoice_date,
         f[6] AS price_text,
         CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[6] AS DOUBLE) END AS unit_price,
         f[7] AS customer_text,
         CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS customer_id,
         NULLIF(f[8], '') AS country
  FROM body
)
SELECT *,
       CASE WHEN n_fields <> 8 THEN 'field_count'
            WHEN quantity IS NULL THEN 'quantity'
            WHEN invoice_date IS NULL THEN 'invoice_date'
            WHEN price_text <> '' AND unit_price IS NULL THEN 'unit_price'
            WHEN customer_text <> '' AND customer_id IS NULL THEN 'customer_id'
       END AS reason
FROM typed
"""

READ_TRANSACTIONS_SQL = f"""
SELECT source_file, line_no, transaction_id, product_id, description, quantity, invoice_date,
       unit_price, customer_id, country
FROM ({SALES_LINES_PARSED_SQL}) AS p WHERE reason IS NULL
"""

INVOICE_TEXT_QUARANTINE_SQL = f"""
SELECT source_file, line_no, line, reason FROM ({SALES_LINES_PARSED_SQL}) AS p WHERE reason IS NOT NULL
"""

_JOB_FIGURES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_bad,
       CAST(count(DISTINCT CASE WHEN reason IS NULL AND quantity > 0 AND customer_id IS NOT NULL
                                 AND product_id IS NOT NULL @COUNTRY@
                            THEN (product_id, customer_id) END) AS BIGINT) AS n_pairs
FROM ({SALES_LINES_PARSED_SQL}) AS p
"""

_JOB_POPULARITY_SQL = f"""
SELECT product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM ({SALES_LINES_PARSED_SQL}) AS p
WHERE reason IS NULL AND quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL @COUNTRY@
GROUP BY product_id
"""

TOP_10_PRODUCTS_FROM_TEXT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pop.popularity DESC, pop.product_id) AS INTEGER) AS rank,
       pop.product_id, pop.popularity, fig.n_lines, fig.n_bad, fig.n_pairs
FROM ({_JOB_POPULARITY_SQL.replace("@COUNTRY@", "")}) AS pop,
     ({_JOB_FIGURES_SQL.replace("@COUNTRY@", "")}) AS fig
QUALIFY rank <= 10
"""

POPULARITY_LISTING_BREVIA_FROM_TEXT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pop.product_id) AS BIGINT) AS position,
       pop.product_id, pop.popularity, fig.n_lines, fig.n_bad, fig.n_pairs
FROM ({_JOB_POPULARITY_SQL.replace("@COUNTRY@", "AND country = 'Brevia'")}) AS pop,
     ({_JOB_FIGURES_SQL.replace("@COUNTRY@", "AND country = 'Brevia'")}) AS fig
"""
