"""Daily pair merges: same table however the days are applied, and idempotent."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, duck

from larkspur.plans import pair_upsert


def test_resume_and_reapply(spark, small_tables_dir):
    sales = spark.read.parquet(f"{small_tables_dir}/invoice_lines.parquet")
    table = os.path.join(tempfile.mkdtemp(prefix="pairs-"), "t")
    eligible = sales.filter("quantity > 0 AND customer_id IS NOT NULL")
    days = sorted(r[0] for r in eligible.selectExpr("to_date(received_at)").distinct().collect())
    first = pair_upsert.merge_daily_batches(spark, sales, table, days[: len(days) // 2])
    assert first == days[: len(days) // 2]
    assert pair_upsert.merge_daily_batches(spark, sales, table, days[:3]) == []
    rest = pair_upsert.merge_daily_batches(spark, sales, table)
    assert first + rest == days
    assert_same_rows(pair_upsert.pair_table(spark, table), duck(small_tables_dir), pair_upsert.PAIR_TABLE_SQL)
