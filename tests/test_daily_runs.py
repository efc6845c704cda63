"""Daily runs on one stored warehouse: each day against SQL over what had landed by then."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from lakelark.plans import daily_runs as dr
from lakelark.sinks.lake import Lake
from tests.conftest import LAKE_TABLES, assert_same_bag, duck, rows_of


def copied(root: str, to, table: str, where: str) -> str:
    """A lake copy whose ``table`` holds just some rows."""
    for t in LAKE_TABLES:
        rows = f"read_parquet('{os.path.join(root, t)}.parquet')"
        duckdb.sql(f"COPY (SELECT * FROM {rows} WHERE {where if t == table else 'true'}) TO '{to}/{t}.parquet'")
    return str(to)


def test_reports_after_each_batch(spark, odd, tmp_path):
    root = copied(odd, tmp_path, "sh_sales", "batch_id in (0, 3, 4, 30)")
    df = dr.sales_daily_run(spark, root)
    cols, expected = duck(root, dr.SALES_DAILY_RUN_SQL)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)
