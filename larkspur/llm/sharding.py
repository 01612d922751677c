"""Shards by weighted rendezvous hashing of a record key.

Every shard draws a pseudo-random arrival time from the record's key, scaled
by the shard's weight, and the earliest arrival takes the record.  The draw
depends on the key and the shard's number only, so adding a shard moves
exactly the records that the new shard wins, and none between old shards.

Odd input: a null key is one more key value.  Records with equal keys share a
shard, however many there are; their slots are still numbered by many tasks.
Input columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import with_running_totals
from larkspur.sources.tables import read_table

SHARDS = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``; shares follow ``weights``."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive numbers, one for each shard")
    arrivals = F.array(*[
        -F.log((F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))
        for shard, weight in enumerate(weights)
    ])
    return (F.array_position(arrivals, F.array_min(arrivals)) - 1).cast("int")


def shard_records(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with their ``shard`` and a gapless ``slot`` from 0 within it."""
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    placed = records.select(*kept, rendezvous_shard(F.col(key), weights).alias("shard"))
    return with_running_totals(placed, F.col("shard"), F.lit(1), "shards").withColumnRenamed("before_in_group", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 16 equal shards, and where each would go with a 17th."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return shard_records(records, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
