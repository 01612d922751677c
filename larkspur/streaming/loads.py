"""Loading raw sales files into the typed table as they land.

Files are read and numbered as in a batch load, so a large one is split over
many tasks, and lines are judged exactly like by the batch parser.  Valid rows go to the typed
table and rejected lines to the quarantine, both written per micro-batch into
``batch_id=`` folders.  A batch takes files up to a total size, so that many small
files don't take a batch each.  The file source's checkpoint remembers every file it
has committed, so a restart or a file landing again never loads a line twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larkspur.sources import sales_text
from larkspur.sources.text_files import LINE_OPTIONS, located_lines, number_lines
from larkspur.streaming.sinks import ANY_AGE, read_batches, run_until_caught_up, write_batch

TYPED_SCHEMA = (
    "source_file string, line_no bigint, transaction_id string, product_id string, description string, "
    "quantity int, invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)
#: Bytes of new files in one batch; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30
QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string"


def streaming_invoice_load(
    spark: SparkSession, landing: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load landing files exactly once; return the typed table."""
    typed_dir = os.path.join(state_dir, "typed")
    bad_dir = os.path.join(state_dir, "quarantine")
    batch_size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    files = (
        spark.readStream.format("text")
        .options(**LINE_OPTIONS, **batch_size, maxFileAge=ANY_AGE)
        .load(landing)
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        good, bad = sales_text.split_sales_lines(number_lines(batch))
        write_batch(good, typed_dir, batch_id)
        write_batch(bad, bad_dir, batch_id)

    run_until_caught_up(
        located_lines(files, landing).writeStream.foreachBatch(load).option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return read_batches(spark, typed_dir, TYPED_SCHEMA).drop("batch_id")


def loaded_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantine table written by :func:`streaming_invoice_load`."""
    return read_batches(spark, os.path.join(state_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch_id")
