"""Column functions on hand-built rows, including edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakelark.functions import (date_key, date_offset, date_parts, day_floor, discount_pct,
                                epoch_millis_to_date, growth_pct, months_between_ym,
                                snapshot_stamp)
from lakelark.functions.dates import utc_instant


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 12, 31),)], "d date")
    parts = date_parts(F.col("d"))
    rows = df.select(date_key(F.col("d")).alias("k"), *[c.alias(n) for n, c in parts.items()]) \
        .collect()
    assert [tuple(r) for r in rows] == [(20240229, 29, 2, 2024, 1), (20231231, 31, 12, 2023, 4)]


def test_epoch_millis(spark):
    df = spark.createDataFrame([(1704067200000,), (-1,), (None,)], "ms bigint")
    assert [r[0] for r in df.select(epoch_millis_to_date(F.col("ms"))).collect()] == [
        dt.date(2024, 1, 1), dt.date(1969, 12, 31), None]


def test_date_offset_and_floor(spark):
    df = spark.createDataFrame([(1,), (60,), (367,), (0,)], "cart bigint")
    got = [r[0] for r in df.select(date_offset(dt.date(2024, 1, 1), F.col("cart") - 1)).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2025, 1, 1),
                   dt.date(2023, 12, 31)]
    big = spark.createDataFrame([(10 ** 12,)], "cart bigint")
    with pytest.raises(PySparkException):
        big.select(date_offset(dt.date(2024, 1, 1), F.col("cart"))).collect()
    ts = spark.createDataFrame([(dt.datetime(2023, 12, 15, 13, 5),)], "t timestamp_ntz")
    assert ts.select(day_floor(F.col("t"))).first()[0] == dt.date(2023, 12, 15)


def test_money(spark):
    df = spark.createDataFrame([(9.0, 10.0), (0.0, 0.0), (5.0, None)], "d double, t double")
    assert [r[0] for r in df.select(discount_pct(F.col("d"), F.col("t"))).collect()] == [
        pytest.approx(10.0), None, None]
    g = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (5.0, None)], "c double, p double")
    assert [r[0] for r in g.select(growth_pct(F.col("c"), F.col("p"))).collect()] == [
        pytest.approx(10.0), None, None]


def test_stamp_months_and_instant(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 30), dt.date(2024, 2, 1))], "a date, b date")
    assert df.select(months_between_ym(F.col("a"), F.col("b"))).first()[0] == 3
    assert spark.range(1).select(snapshot_stamp(dt.datetime(2024, 3, 5, 23, 0))).first()[0] \
        == "20240305"
    ts = spark.createDataFrame([(dt.datetime(2021, 3, 28, 1, 30, 0, 123456),)], "t timestamp_ntz")
    micros = ts.select(F.unix_micros(utc_instant(F.col("t")))).first()[0]
    expected = dt.datetime(2021, 3, 28, 1, 30, 0, 123456, tzinfo=dt.timezone.utc)
    assert micros == int(expected.timestamp()) * 1_000_000 + 123456
