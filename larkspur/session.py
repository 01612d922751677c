"""Where jobs keep the tables and checkpoints they write.

Jobs write into the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage visible to every executor.  Only a local
session without that setting gets a fresh folder under the system temp
directory, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            path = sc_dir
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        app = spark.sparkContext.applicationId
        path = _LOCAL_DIRS.get(app)
        if path is None:
            path = tempfile.mkdtemp(prefix="larkspur-")
            _LOCAL_DIRS[app] = path
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path below the work folder for one written table."""
    return os.path.join(work_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df, path: str, mode: str = "errorifexists"):
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
