"""Keeping the product-buyer pair table current from daily arrival batches.

A batch is the sale rows whose ``received_at`` falls on one calendar day.
Merging a batch writes that day's aggregated pairs (first and last invoice
date per pair) into its own ``day=`` folder of the table, replacing any
earlier attempt of the same day, and then records the day as applied.  The
table is the merge of all applied days: per pair the earliest first date, the
latest last date and the number of days it arrived on.  So

- re-applying a day rewrites identical rows and changes nothing;
- a run that stopped part way resumes at the first unapplied day, because
  only days with an applied marker are skipped;
- pending days are merged in one job, each into its own folder, which is the
  same as merging them one after another in date order.

Applied days are recorded by appending one small marker file per run;
a day recorded twice is still one applied day.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import new_output_path
from larkspur.sources.tables import read_table
from larkspur.streaming.sinks import _exists

# Each day's aggregated pairs are written by up to this many tasks (a hash of
# the pair picks the task), so one busy day is not written by a single task.
WRITERS_PER_DAY = 4

PAIR_DELTA_SCHEMA = (
    "product_id string, customer_id bigint, first_invoice_date timestamp_ntz, "
    "last_invoice_date timestamp_ntz, day date"
)


def _applied_days(spark: SparkSession, table_dir: str) -> set:
    path = os.path.join(table_dir, "applied")
    if not _exists(spark, path):
        return set()
    return {r["day"] for r in spark.read.schema("marker int, day date").parquet(path).select("day").collect()}


def merge_daily_batches(
    spark: SparkSession, sales: DataFrame, table_dir: str, days: Iterable | None = None
) -> list:
    """Merge the pending daily batches of ``sales`` into the pair table at ``table_dir``.

    ``days`` limits the run to those calendar dates (all days otherwise).
    Returns the days merged by this run, in date order.
    """
    day = F.to_date("received_at")
    eligible = sales.filter((F.col("quantity") > 0) & F.col("customer_id").isNotNull()).withColumn("day", day)
    all_days = sorted(r["day"] for r in eligible.select("day").distinct().collect())
    wanted = set(days) if days is not None else None
    done = _applied_days(spark, table_dir)
    pending = [d for d in all_days if d not in done and (wanted is None or d in wanted)]
    if not pending:
        return []
    received = (F.col("received_at") >= F.lit(pending[0])) & (F.col("received_at") < F.lit(pending[-1] + timedelta(days=1)))
    deltas = (
        eligible.filter(received & F.col("day").isin(pending))  # the range lets the scan skip other days
        .groupBy("day", "product_id", "customer_id")
        .agg(F.min("invoice_date").alias("first_invoice_date"), F.max("invoice_date").alias("last_invoice_date"))
    )
    salt = F.pmod(F.xxhash64("product_id", "customer_id"), F.lit(WRITERS_PER_DAY))
    (
        deltas.repartition("day", salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(os.path.join(table_dir, "pairs"))
    )
    markers = spark.createDataFrame([(1, d) for d in pending], "marker int, day date").coalesce(1)
    markers.write.mode("append").parquet(os.path.join(table_dir, "applied"))
    return pending


def pair_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged pair table: one row per pair over all applied days."""
    path = os.path.join(table_dir, "pairs")
    applied = sorted(_applied_days(spark, table_dir))
    if not applied:
        return spark.createDataFrame(
            [], "product_id string, customer_id bigint, first_invoice_date timestamp_ntz, "
            "last_invoice_date timestamp_ntz, n_days bigint"
        )
    deltas = spark.read.schema(PAIR_DELTA_SCHEMA).parquet(path).filter(F.col("day").isin(applied))
    return deltas.groupBy("product_id", "customer_id").agg(
        F.min("first_invoice_date").alias("first_invoice_date"),
        F.max("last_invoice_date").alias("last_invoice_date"),
        F.count(F.lit(1)).alias("n_days"),
    )


def upsert_product_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every daily batch of ``invoice_lines`` into a fresh pair table and return it."""
    sales = read_table(spark, tables_dir, "invoice_lines")
    table_dir = new_output_path(spark, "product_customer_pairs")
    merge_daily_batches(spark, sales, table_dir)
    return pair_table(spark, table_dir)


PAIR_TABLE_SQL = """
SELECT product_id, customer_id, min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date,
       CAST(count(DISTINCT CAST(received_at AS DATE)) AS BIGINT) AS n_days
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
GROUP BY product_id, customer_id
"""
