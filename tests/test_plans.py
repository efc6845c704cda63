"""Plan assertions: pruned scans, pushed filters, pruned partitions, broadcast
dimensions and no Python in the query plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from lakelark.plans import sales_analytics as an
from lakelark.plans import sales_quality as qu
from lakelark.plans import sales_reports as rp
from lakelark.plans import shop_extract as se
from lakelark.sinks.lake import Lake

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LAZY_JOBS = [rp.revenue_by_channel, rp.top_products, rp.revenue_by_year, rp.channel_rank,
             an.revenue_by_channel_year, an.monthly_category_revenue,
             an.customer_lifetime_value, an.top_products_per_category,
             an.daily_revenue_running_total, an.channel_year_over_year,
             an.sales_exact_duplicates, an.orphan_sales_rows, an.country_region_revenue,
             an.customer_cohort_retention, qu.check_relationships, se.shop_page_audit]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(rp.revenue_by_channel(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "amount_sold" in s]
    assert fact and all(set(re.findall(r"(\w+):", s)) <= {"time_id", "channel_id",
                                                          "amount_sold", "batch_id"}
                        for s in fact)
    assert "BroadcastHashJoin" in plan


def test_null_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(qu.check_not_null(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNull\(time_id\)\]", plan)


def test_latest_snapshot_prunes_partitions(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "prod_id bigint, prod_name string")
    for day in (dt.date(2023, 12, 29), dt.date(2023, 12, 30), dt.date(2023, 12, 31)):
        lake.write_snapshot(df, "products", day)
    latest = lake.latest_snapshot("products")
    plan = plan_of(latest)
    assert re.search(r"PartitionFilters: \[.*snapshot_date.*subquery", plan, re.I)
    assert {r.snapshot_date for r in latest.collect()} == {dt.date(2023, 12, 31)}
    assert latest.where(F.col("prod_id") == 1).count() == 1
