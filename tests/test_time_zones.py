"""Jobs give the same answers whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelark.functions.dates import ntz_literal, utc_instant
from lakelark.plans import sales_extract as ex
from tests.conftest import assert_same_bag, duck, rows_of


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_literals_and_instants(new_york):
    t = dt.datetime(2021, 3, 14, 2, 30)  # inside New York's spring-forward gap
    row = new_york.range(1).select(ntz_literal(t).alias("t")).first()
    assert row.t == t
    df = new_york.createDataFrame([(t,)], "t timestamp_ntz")
    micros = df.select(F.unix_micros(utc_instant(F.col("t")))).first()[0]
    assert micros == int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_incremental_extract(new_york, odd):
    df = ex.sales_incremental_extract(new_york, odd)
    _, expected = duck(odd, ex.SALES_INCREMENTAL_EXTRACT_SQL)
    assert_same_bag(rows_of(df), expected)
