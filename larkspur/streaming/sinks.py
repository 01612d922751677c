"""Sinks and helpers shared by the streaming jobs.

``batch_writer`` makes an idempotent ``foreachBatch`` sink: batch ``N`` is
written to ``<path>/batch_id=N`` with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.  ``latest_rows``
reads such a table back, keeping for every key the row of its latest batch,
which turns per-batch updates into an upserted table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "batch_id"

#: Streams remember files for this long.  The usual week would skip files that land with an older date, and load old files again.
ANY_AGE = "36500d"


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch sink, with their ``batch_id``."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema + f", {BATCH_COL} bigint")
    return spark.read.schema(schema + f", {BATCH_COL} bigint").parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The upserted table: for every key, the row of the latest batch."""
    rows = read_batches(spark, path, schema)
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def newest_batch_id(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The largest ``batch_id`` folder under ``path`` (below ``before`` if given).

    Found by listing folder names; no data is read.
    """
    if not _exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{BATCH_COL}="
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            ids.append(int(name[len(prefix):]))
    ids = [i for i in ids if before is None or i < before]
    return max(ids) if ids else None


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int | None) -> DataFrame:
    """The rows one batch wrote (empty when ``batch_id`` is None)."""
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(path, batch_id))


def last_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the most recent batch only (for sinks that rewrite a whole result)."""
    return read_batch(spark, path, schema, newest_batch_id(spark, path))


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a query that processes all available input, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
