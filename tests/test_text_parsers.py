"""Raw sales and point line parsing: reasons, NULLs, ids and the SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck

from larkspur.plans import pickup_reports as P
from larkspur.plans import sales_jobs as S


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize(
    "report,sql",
    [
        (S.read_transactions_report, S.READ_TRANSACTIONS_SQL),
        (S.invoice_text_quarantine_report, S.INVOICE_TEXT_QUARANTINE_SQL),
        (S.top_products_job, S.TOP_10_PRODUCTS_FROM_TEXT_SQL),
        (S.popularity_listing_job, S.POPULARITY_LISTING_BREVIA_FROM_TEXT_SQL),
        (P.read_points_report, P.READ_POINTS_SQL),
        (P.pickup_text_quarantine_report, P.PICKUP_TEXT_QUARANTINE_SQL),
    ],
    ids=["read_transactions", "sales_quarantine", "top_products_job", "listing_job", "read_points",
         "point_quarantine"],
)
def test_jobs_match_sql(spark, tables_dir, con, report, sql):
    assert_same_rows(report(spark, tables_dir), con, sql)
