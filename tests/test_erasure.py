"""Erasing customers: parity with SQL, untouched days, and stops at any point."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakelark.plans import erasure
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from tests.conftest import assert_same_bag, duck, rows_of

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_matches_sql(spark, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    df = erasure.customer_erasure(spark, root)
    cols, expected = duck(root, erasure.CUSTOMER_ERASURE_SQL)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


@pytest.fixture
def lake(spark):
    """Customers 1 and 2 on all days but the last, which has 2 alone; 4 only on the second."""
    lake = Lake(spark, new_work_dir(spark, "test_lake"), new=True)
    for day, ids in zip(DAYS, [[1, 2, 2], [2, 4], [2, None]]):
        lake.write_snapshot(spark.createDataFrame([(i, f"n{i}") for i in ids], "cust_id long, name string"), "customers", day)
    return lake


def held(lake) -> list[tuple]:
    return sorted(((r.snapshot_date.day, r.cust_id) for r in lake.snapshots("customers").collect()), key=str)


def test_only_days_with_erased_customers_are_rewritten(spark, lake):
    files = lambda day: sorted(os.listdir(f"{lake.path('customers')}/snapshot_date={day}".removeprefix("file:")))
    before = [files(d) for d in DAYS]
    erasure.erase_deleted_customers(lake)
    assert held(lake) == [(1, 2), (1, 2), (2, 2), (3, 2), (3, None)]
    assert [files(d) == b for d, b in zip(DAYS, before)] == [False, False, True]
    after = [files(d) for d in DAYS]
    assert erasure.erase_deleted_customers(lake).count() == 5
    assert [files(d) for d in DAYS] == after


def test_a_day_without_other_customers_is_left_empty(spark, lake):
    lake.erase("customers", "cust_id", spark.createDataFrame([(2,), (4,)], "cust_id long"))
    assert held(lake) == [(1, 1), (3, None)]


@pytest.mark.parametrize("stop", ["_point", "finish_rewrites"])
def test_a_stopped_erasure_loses_no_other_customer(spark, lake, monkeypatch, stop):
    """The run ends before readers are pointed aside, or before the days' partitions are replaced."""
    calls, real = [], getattr(Lake, stop)

    def stopping(self, *args):
        calls.append(args)
        if stop == "_point" or len(calls) == 2:
            raise KeyboardInterrupt
        return real(self, *args)

    gone = spark.createDataFrame([(1,)], "cust_id long")
    with monkeypatch.context() as patch:
        patch.setattr(Lake, stop, stopping)
        with pytest.raises(KeyboardInterrupt):
            lake.erase("customers", "cust_id", gone)
    reopened = Lake(spark, lake.root)
    others = [(1, 2), (1, 2), (2, 2), (2, 4), (3, 2), (3, None)]
    assert [x for x in held(reopened) if x[1] != 1] == others
    reopened.erase("customers", "cust_id", gone)
    assert held(reopened) == others == held(Lake(spark, lake.root))


def test_a_new_extract_of_a_day_replaces_rows_that_lie_aside(spark, lake):
    lake._point("customers", {DAYS[0]: "_rewrites/aside"})
    rows = spark.createDataFrame([(9, "n9")], "cust_id long, name string")
    rows.limit(0).selectExpr("*", "date'2024-01-01' as snapshot_date").write.parquet(lake.path("_rewrites/aside"))
    assert not [x for x in held(lake) if x[0] == 1]
    lake.write_snapshot(rows, "customers", DAYS[0])
    assert [x for x in held(lake) if x[0] == 1] == [(1, 9)]
