"""Streaming popularity over sale rows arriving in a landing folder of Parquet files.

Distinct buyers are exact: eligible ``(product, customer)`` pairs pass a
streaming ``dropDuplicates`` whose state (every pair seen so far) lives in the
checkpointed state store, partitioned by the pair, and only new pairs reach
the per-product count.  Late rows still count.  Results are upserted per
micro-batch into ``batch_id=`` folders, so a replayed batch rewrites its own
output and a restart continues from the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators import retail
from larkspur.streaming.sinks import (
    ANY_AGE,
    batch_writer,
    last_batch,
    latest_rows,
    newest_batch_id,
    read_batch,
    read_batches,
    run_until_caught_up,
    write_batch,
)

SALE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


#: Bytes of new files in one batch; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def read_sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Sale rows from the Parquet files of ``landing``, oldest files first.

    Without ``files_per_batch`` a batch takes files up to ``BATCH_BYTES`` in total.
    """
    batch_size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return (
        spark.readStream.schema(SALE_ROW_SCHEMA)
        .options(**batch_size, maxFileAge=ANY_AGE)
        .parquet(landing)
    )


def _pairs(src: DataFrame, country: str, extra: tuple[str, ...] = ()) -> DataFrame:
    keep = retail.eligible_mask(country)
    for c in extra:
        keep = keep & F.col(c).isNotNull()
    return src.filter(keep).select(*extra, "product_id", "customer_id").dropDuplicates(
        [*extra, "product_id", "customer_id"]
    )


def _popularity_stream(src: DataFrame, country: str, keys: tuple[str, ...]) -> DataFrame:
    extra = tuple(k for k in keys if k != "product_id")
    return _pairs(src, country, extra).groupBy(*keys).agg(F.count(F.lit(1)).alias("popularity"))


def streaming_product_popularity(
    spark: SparkSession, landing: str, state_dir: str, country: str = "all", files_per_batch: int | None = None
) -> DataFrame:
    """``(product_id, popularity)`` kept current while sale rows arrive."""
    out = os.path.join(state_dir, "popularity")
    pop = _popularity_stream(read_sales_stream(spark, landing, files_per_batch), country, ("product_id",))
    run_until_caught_up(
        pop.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return latest_rows(spark, out, "product_id string, popularity bigint", ["product_id"])


def streaming_popularity_by_country(
    spark: SparkSession, landing: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """``(country, product_id, popularity)`` kept current while sale rows arrive."""
    out = os.path.join(state_dir, "popularity")
    pop = _popularity_stream(
        read_sales_stream(spark, landing, files_per_batch), "all", ("country", "product_id")
    )
    run_until_caught_up(
        pop.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return latest_rows(
        spark, out, "country string, product_id string, popularity bigint", ["country", "product_id"]
    )


def streaming_top_products(
    spark: SparkSession, landing: str, state_dir: str, h: int = 10, country: str = "all",
    files_per_batch: int | None = None,
) -> DataFrame:
    """The current top ``h`` products, republished after every micro-batch.

    Distinct-buyer counts never fall, so a product outside the previous top
    ``h`` can only enter it by being updated: each batch ranks the previous
    top ``h`` together with the batch's updated products, which costs
    ``h`` plus the batch's updates rather than a pass over all products.
    """
    if h < 1:
        raise ValueError(f"h must be at least 1, got {h}")
    pop_dir = os.path.join(state_dir, "popularity")
    rank_dir = os.path.join(state_dir, "ranking")
    rank_schema = "rank int, product_id string, popularity bigint"

    def publish(updates: DataFrame, batch_id: int) -> None:
        session = updates.sparkSession
        write_batch(updates, pop_dir, batch_id)
        previous = read_batch(
            session, rank_dir, rank_schema, newest_batch_id(session, rank_dir, before=batch_id)
        ).select("product_id", "popularity")
        candidates = (
            updates.select("product_id", "popularity")
            .unionByName(previous)
            .groupBy("product_id")
            .agg(F.max("popularity").alias("popularity"))
        )
        write_batch(retail.rank_by_popularity(candidates, h), rank_dir, batch_id)

    pop = _popularity_stream(read_sales_stream(spark, landing, files_per_batch), country, ("product_id",))
    run_until_caught_up(
        pop.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return last_batch(spark, rank_dir, rank_schema)


def streaming_pair_dedup(
    spark: SparkSession, landing: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Append each new ``(product_id, customer_id)`` once, with ``first_received_at``.

    The state of a pair is its earliest ``received_at`` and the first and last
    batch that it came in.  Only in its first batch are these two equal, and
    then it is appended; a batch that runs again replaces its own rows.
    """
    out = os.path.join(state_dir, "pairs")
    src = read_sales_stream(spark, landing, files_per_batch).filter(
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    seen = (
        src.select("product_id", "customer_id", "received_at", F.current_timestamp().alias("_batch"))
        .groupBy("product_id", "customer_id")
        .agg(F.min("received_at").alias("first_received_at"), F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    )
    run_until_caught_up(
        seen.where("_first = _last").drop("_first", "_last").writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return read_batches(spark, out, "product_id string, customer_id bigint, first_received_at timestamp_ntz").drop("batch_id")


def streaming_purchase_counts(
    spark: SparkSession, landing: str, state_dir: str, country: str = "all", files_per_batch: int = 1
) -> DataFrame:
    """Running ``n_rows`` and ``n_pairs``; one row after all input.

    Two queries over the same landing folder, each with its own checkpoint:
    a running row count, and the stream of new distinct pairs appended once
    each by the file sink.
    """
    counts_dir = os.path.join(state_dir, "row_counts")
    pairs_dir = os.path.join(state_dir, "pairs")
    src = read_sales_stream(spark, landing, files_per_batch)
    run_until_caught_up(
        src.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
        .writeStream.outputMode("complete")
        .foreachBatch(batch_writer(counts_dir))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint_rows"))
    )
    run_until_caught_up(
        _pairs(read_sales_stream(spark, landing, files_per_batch), country)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", pairs_dir)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint_pairs"))
    )
    n_rows = last_batch(spark, counts_dir, "n_rows bigint").agg(F.sum("n_rows").alias("n_rows"))
    n_pairs = spark.read.schema("product_id string, customer_id bigint").parquet(pairs_dir).agg(
        F.count(F.lit(1)).alias("n_pairs")
    )
    row = (n_rows.first()["n_rows"] or 0, n_pairs.first()["n_pairs"])
    return spark.createDataFrame([row], "n_rows bigint, n_pairs bigint")


def _event_instant(ts: str) -> F.Column:
    """The instant whose UTC wall-clock time is the ``timestamp_ntz`` value."""
    c = F.col(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def streaming_daily_popularity_watermarked(
    spark: SparkSession, landing: str, state_dir: str, lateness: str = "3 days", files_per_batch: int = 1
) -> DataFrame:
    """Distinct buyers per product per invoice day, each day closed after ``lateness``.

    The watermark trails the largest invoice time seen by ``lateness``; a day
    is emitted once, when the watermark passes its end, and rows for a closed
    day are dropped.  Two chained windowed aggregates keep the state bounded:
    distinct ``(day, product, customer)`` first, then the count per
    ``(day, product)``.
    """
    out = os.path.join(state_dir, "daily")
    src = read_sales_stream(spark, landing, files_per_batch).filter(
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    daily = (
        src.withColumn("_ev", _event_instant("invoice_date"))
        .withWatermark("_ev", lateness)
        .groupBy(F.window("_ev", "1 day").alias("_w"), "product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_w", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("_w.start")) / 86400).cast("int")).alias("day"),
            "product_id",
            "popularity",
        )
    )
    run_until_caught_up(
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return spark.read.schema("day date, product_id string, popularity bigint").parquet(out)


__all__ = [
    "read_batches",
    "read_sales_stream",
    "streaming_daily_popularity_watermarked",
    "streaming_pair_dedup",
    "streaming_popularity_by_country",
    "streaming_product_popularity",
    "streaming_purchase_counts",
    "streaming_top_products",
]
