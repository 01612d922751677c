"""Numbering the rows of a table in sort order without a single-task window.

The table is range-partitioned on the (unique) sort key and sorted within
partitions, then written as a reliable checkpoint so that the partition
boundaries cannot change if a task is re-run.  One small aggregate counts the
rows of each partition; a row's position is the number of rows in earlier
partitions plus its index within its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import work_dir


def number_in_order(df: DataFrame, order_col: str, position_col: str = "position") -> DataFrame:
    """Add 1-based ``position_col`` in ascending order of the unique ``order_col``."""
    spark = df.sparkSession
    work_dir(spark)
    n = max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, F.col(order_col).asc()).sortWithinPartitions(order_col).checkpoint(eager=True)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
    counts = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        return ranged.select("*", F.lit(None).cast("bigint").alias(position_col))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    index = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.select(
        *[F.col(c) for c in ranged.columns], (offset + index + 1).alias(position_col)
    )
