"""Streams that stop and restart: every landed row once, and each cart's last copy."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from lakelark.sources.lake import read_table
from lakelark.streaming import sales as streams
from tests.conftest import assert_same_bag, rows_of

PAGE_DDL = ("page_id bigint, fetch_id bigint, endpoint string, fetched_at timestamp_ntz, "
            "skip bigint, lim bigint, http_status bigint, body string")


def test_append_survives_a_stop(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = f"{work}/landing", f"{work}/target", f"{work}/checkpoint"
    sales = read_table(spark, odd, "sh_sales")
    for b in range(0, 31):
        sales.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{landing}/batch_id={b}")
    q = streams.start_append(spark, landing, target, ckpt, sales.schema, available_now=False,
                             max_files_per_trigger=1)
    deadline = time.time() + 120
    while time.time() < deadline and not (q.recentProgress and
                                          any(p["numInputRows"] for p in q.recentProgress)):
        time.sleep(0.2)
    q.stop()
    partial = streams.read_appended(spark, target).count()
    assert 0 < partial < sales.count()
    streams.start_append(spark, landing, target, ckpt, sales.schema).awaitTermination()
    got = streams.read_appended(spark, target).select(*sales.columns)
    assert_same_bag(rows_of(got), rows_of(sales))
