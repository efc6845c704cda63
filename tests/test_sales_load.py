"""Sales load jobs: parity with DuckDB statements and multi-run behaviour."""

from __future__ import annotations

import datetime as dt

import pytest

from lakelark.plans import sales_load as ld
from tests.conftest import assert_same_bag, duck, rows_of

CASES = [
    (ld.sales_fact_load, ld.SALES_FACT_LOAD_SQL),
    (ld.sales_dimension_load, ld.SALES_DIMENSION_LOAD_SQL),
    (ld.load_audit, ld.LOAD_AUDIT_SQL),
    (ld.pending_row_count, ld.PENDING_ROW_COUNT_SQL),
    (ld.late_rows_report, ld.LATE_ROWS_REPORT_SQL),
    (ld.fact_has_rows, ld.FACT_HAS_ROWS_SQL),
    (ld.late_rows_replay, ld.LATE_ROWS_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


SALES_DDL = ("prod_id bigint, cust_id bigint, time_id timestamp_ntz, channel_id bigint, "
             "promo_id bigint, quantity_sold decimal(10,2), amount_sold decimal(10,2), "
             "batch_id bigint")


def _rows(batch, items):
    from decimal import Decimal
    return [(1, 1, t, ch, None, Decimal("1.00"), Decimal(amount), batch) for t, ch, amount in items]
