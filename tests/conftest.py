"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

LAKE_TABLES = ["sh_channels", "sh_countries", "sh_times", "sh_products", "sh_customers",
               "sh_sales", "shop_pages"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from lakelark.session import build_session
    session = build_session("local[8]", "lakelark-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakelark-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB with each lake table registered as a view."""
    con = duckdb.connect()
    for t in LAKE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("dt", v)
    return ("s", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(spark_rows, duck_rows, ordered: bool = False):
    """Equal as bags (or lists), with decimals exact and doubles to 9 digits."""
    a = [tuple(None if x is None else _norm(x) for x in r) for r in spark_rows]
    b = [tuple(None if x is None else _norm(x) for x in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"rows differ:\n spark {x}\n duck  {y}"
