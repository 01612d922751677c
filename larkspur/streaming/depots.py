"""Streaming jobs over arriving pickups: depot assignment, alerts and a live solution.

Pickups land as Parquet files and are read in arrival order.  The candidate
depot set is read once, checked for size and written into the plan, so every
micro-batch is a map-only job.  Assignments and alerts go to Parquet file
sinks, which commit each micro-batch exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.distance import nearest_center
from larkspur.operators import geometry, kcenter
from larkspur.streaming.sinks import ANY_AGE, last_batch, newest_batch_id, read_batch, run_until_caught_up, write_batch

PICKUP_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("coords", T.ArrayType(T.DoubleType())),
        T.StructField("zone", T.StringType()),
        T.StructField("pickup_time", T.TimestampNTZType()),
    ]
)


# A stream carries its centers in its plan, so their number is limited.
MAX_STREAM_CENTERS = 10_000


def _fixed_centers(centers: DataFrame) -> list[tuple[int, list[float]]]:
    fixed = geometry.collect_centers(centers, max_centers=MAX_STREAM_CENTERS)
    if fixed is None:
        raise ValueError(f"a stream takes at most {MAX_STREAM_CENTERS} centers")
    return fixed


def read_pickup_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    files = spark.readStream.schema(PICKUP_SCHEMA).options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE)
    return files.parquet(landing)


def streaming_depot_assignment(
    spark: SparkSession, landing: str, state_dir: str, centers: DataFrame, files_per_batch: int = 1
) -> DataFrame:
    """Append ``(point_id, zone, pickup_time, center_index, distance)`` per pickup."""
    out = os.path.join(state_dir, "assignments")
    near = nearest_center("coords", _fixed_centers(centers))
    assigned = read_pickup_stream(spark, landing, files_per_batch).select(
        "point_id", "zone", "pickup_time",
        near["center_index"].alias("center_index"), near["distance"].alias("distance"),
    )
    run_until_caught_up(
        assigned.writeStream.format("parquet").outputMode("append").option("path", out)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return spark.read.schema(
        "point_id bigint, zone string, pickup_time timestamp_ntz, center_index int, distance double"
    ).parquet(out)


def streaming_uncovered_alerts(
    spark: SparkSession, landing: str, state_dir: str, centers: DataFrame, radius: float = 0.03,
    files_per_batch: int = 1,
) -> DataFrame:
    """Append one alert per pickup with no depot strictly within ``radius``."""
    out = os.path.join(state_dir, "alerts")
    near = nearest_center("coords", _fixed_centers(centers))
    alerts = (
        read_pickup_stream(spark, landing, files_per_batch)
        .select("point_id", "zone", "pickup_time", near["distance"].alias("nearest_distance"))
        .filter(F.col("nearest_distance") >= F.lit(float(radius)))
    )
    run_until_caught_up(
        alerts.writeStream.format("parquet").outputMode("append").option("path", out)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return spark.read.schema(
        "point_id bigint, zone string, pickup_time timestamp_ntz, nearest_distance double"
    ).parquet(out)


SUMMARY_SCHEMA = "bucket int, center_index int, point_id bigint, coords array<double>, weight bigint"
SOLUTION_SCHEMA = (
    "center_index int, point_id bigint, coords array<double>, initial_radius double, "
    "final_radius double, n_guesses int, n_points bigint"
)


def streaming_kcenter_coreset(
    spark: SparkSession, landing: str, state_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16,
    files_per_batch: int = 1,
) -> DataFrame:
    """A k-center-with-outliers solution kept current from a bounded weighted summary.

    The summary holds at most ``num_buckets * (k+z+1)`` weighted points.  Each
    micro-batch reduces its own pickups to a weighted coreset, merges it with
    the previous summary and reduces the union again by weighted
    farthest-first per bucket (weights add up, so the summary always weighs as
    much as all pickups seen).  The solution is the coreset solver with
    ``alpha = 2`` on the summary.  Summary and solution are written per batch;
    a replayed batch starts again from the previous batch's summary.
    """
    size = k + z + 1
    summary_dir = os.path.join(state_dir, "summary")
    solution_dir = os.path.join(state_dir, "solution")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = kcenter.weighted_coreset(batch.select("point_id", "coords"), size, num_buckets)
        newest = newest_batch_id(session, summary_dir, before=batch_id)
        union = fresh if newest is None else fresh.unionByName(
            read_batch(session, summary_dir, SUMMARY_SCHEMA, newest)
        )
        merged = kcenter.weighted_coreset(union, size, num_buckets, weight_col="weight")
        write_batch(merged, summary_dir, batch_id)
        merged = read_batch(session, summary_dir, SUMMARY_SCHEMA, batch_id)
        total = merged.agg(F.sum("weight")).first()[0] or 0
        solution = kcenter.solve_coreset(merged, k, z, 2.0).withColumn(
            "n_points", F.lit(int(total)).cast("bigint")
        )
        write_batch(solution, solution_dir, batch_id)

    run_until_caught_up(
        read_pickup_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return last_batch(spark, solution_dir, SOLUTION_SCHEMA)
