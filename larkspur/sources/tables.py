"""Loading the Parquet tables a report reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
