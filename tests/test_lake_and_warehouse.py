"""Snapshot landing, latest-snapshot reads, keyed upserts and model selection."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lakelark.operators.history import upsert_snapshot
from lakelark.sinks.lake import Lake

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_snapshots_replace_their_day_only(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    def rows(ids):
        return spark.createDataFrame([(i,) for i in ids], "id bigint")

    assert lake.write_snapshot(rows([1, 2]), "t", D1) == 2
    lake.write_snapshot(rows([1, 2, 3]), "t", D2)
    lake.write_snapshot(rows([7]), "t", D2)
    assert lake.snapshots("t").count() == 3
    assert [r.id for r in lake.latest_snapshot("t").collect()] == [7]


def test_latest_snapshot_of_an_empty_lake_fails(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    with pytest.raises(FileNotFoundError):
        lake.latest_snapshot("products")


def test_upsert_rerun_changes_nothing_and_keeps_vanished(spark):
    ddl = "prod_id bigint, name string, price double"
    day1 = spark.createDataFrame([(1, "a", 1.0), (2, "b", None)], ddl)
    day2 = spark.createDataFrame([(1, "a", 2.0)], ddl)
    dim = upsert_snapshot(None, day1, D1, "prod_id")
    dim = upsert_snapshot(dim, day2, D2, "prod_id")
    once = sorted(tuple(r) for r in dim.select("prod_id", "v", "first_seen", "last_seen",
                                                F.size("seen")).collect())
    again = upsert_snapshot(dim, day2, D2, "prod_id")
    twice = sorted(tuple(r) for r in again.select("prod_id", "v", "first_seen", "last_seen",
                                                  F.size("seen")).collect())
    assert once == twice
    assert [(r[0], r[2], r[3], r[4]) for r in once] == [(1, D1, D2, 2), (2, D1, D1, 1)]
