"""Helpers shared by the corpus operators: text keys and running totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.session import new_output_path, write_table


def text_key(text: Column) -> Column:
    """A 128-bit key of the whole text, the same for equal texts; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


_passing: ContextVar[list[str] | None] = ContextVar("passing tables", default=None)


def materialize(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    The result no longer depends on how ``df`` was computed, so a lost
    executor cannot change row order, partition numbers or random choices.
    ``keep`` spares the table from the end of :func:`passing_tables`.
    """
    path = new_output_path(df.sparkSession, name)
    paths = _passing.get()
    if paths is not None and not keep:
        paths.append(path)
    return write_table(df, path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are materialized in this block when it ends."""
    paths: list[str] = []
    before = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(before)
        for name in paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_running_totals(df: DataFrame, group: Column, amount: Column, name: str) -> DataFrame:
    """Write ``df`` with ``before_in_group``: the amounts of earlier rows of its group.

    Each task numbers its own rows while they are written; sums per group and
    task then give every task its starting point.  No group is ever gathered
    in one task.  Rows with a null group form one group; a null amount is 0.
    The columns of ``df`` may have any names; one named ``before_in_group`` is replaced.
    """
    kept = F.struct(*[c for c in df.columns if c.lower() != "before_in_group"])
    tagged = df.select(kept.alias("_row"), group.cast("string").alias("_group"), F.coalesce(amount.cast("bigint"), F.lit(0).cast("bigint")).alias("_amount"))
    schema = T.StructType(tagged.schema.fields + [T.StructField("_part", T.LongType()), T.StructField("_within", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        reached: dict = {}
        for batch in batches:
            groups = pc.dictionary_encode(batch.column("_group"), null_encoding="encode")
            codes = groups.indices.to_numpy(zero_copy_only=False)
            amounts = batch.column("_amount").to_numpy(zero_copy_only=False)
            within = np.empty(len(codes), np.int64)
            order = np.argsort(codes, kind="stable")
            bounds = np.searchsorted(codes[order], np.arange(len(groups.dictionary) + 1))
            for i, value in enumerate(groups.dictionary.to_pylist()):
                rows = order[bounds[i]:bounds[i + 1]]
                sums = np.cumsum(amounts[rows]) + reached.get(value, 0)
                within[rows] = sums - amounts[rows]
                if len(rows):
                    reached[value] = int(sums[-1])
            columns = [*batch.columns, pa.array(np.full(len(codes), part, np.int64)), pa.array(within)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_part", "_within"])

    rows = materialize(tagged.mapInArrow(number, schema), name)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("_group", "_part").agg(F.sum("_amount").alias("_sum"))
        .select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    return (
        rows.join(starts, rows["_group"].eqNullSafe(starts["_g"]) & (rows["_part"] == starts["_p"]))
        .select("_row.*", (F.col("_start") + F.col("_within")).alias("before_in_group"))
    )
