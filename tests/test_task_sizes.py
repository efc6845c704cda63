"""What one task holds and what goes through the driver stays small when the tables grow."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from lakelark.operators import graph
from lakelark.plans import sales_analytics
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.streaming import sales as streams

SALES_DDL = ("prod_id bigint, cust_id bigint, time_id timestamp_ntz, channel_id bigint, promo_id bigint, "
             "quantity_sold decimal(10,2), amount_sold decimal(10,2), batch_id bigint, snapshot_date date")
PAGE_DDL = ("page_id bigint, fetch_id bigint, endpoint string, fetched_at timestamp_ntz, "
            "skip bigint, lim bigint, http_status bigint, body string")


def sale(prod=1, cust=1, day=1, batch=0):
    time = day and dt.datetime(2024, 1, day)
    return (prod, cust, time, 1, None, Decimal("1.00"), Decimal("2.50"), batch, dt.date(2024, 1, 31))


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_hardly_repeat_are_dealt_out_before_they_are_grouped(spark):
    root = new_work_dir(spark, "test_sales")
    rows = [sale(), sale(), sale(prod=2, day=2), sale(prod=None, cust=None), sale(prod=3, cust=None, day=None), sale(cust=5, day=None)]
    spark.createDataFrame(rows, SALES_DDL).write.parquet(f"{root}/sh_sales.parquet")
    value = sales_analytics.customer_lifetime_value(spark, root)
    found = {r.cust_id: (r.sales_rows, r.total_sold, r.first_sale, r.last_sale, r.distinct_products, r.active_days)
             for r in value.collect()}
    day = lambda n: dt.datetime(2024, 1, n)
    assert found == {1: (3, Decimal("7.50"), day(1), day(2), 2, 2), None: (2, Decimal("5.00"), day(1), day(1), 1, 1),
                     5: (1, Decimal("2.50"), None, None, 1, 0)}
    copies = sales_analytics.sales_exact_duplicates(spark, root)
    assert [(r.prod_id, r.copies) for r in copies.collect()] == [(1, 2)]
    assert "Expand" not in plan(value)
    assert "REPARTITION_BY_NUM" in plan(value) and "REPARTITION_BY_NUM" in plan(copies)


def test_ranks_and_labels_do_not_pass_through_the_driver(spark, monkeypatch):
    plans, keep = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: (keep(df), plans.append(plan(df)))[0])
    inc = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 9)], "cart_id long, product_id long")
    ranks = {r.product_id: r.rank for r in graph.weighted_pagerank(inc).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and max(ranks, key=ranks.get) == 2
    parts = {r.product_id: (r.component_id, r.component_size) for r in graph.connected_components(inc).collect()}
    assert parts == {1: (1, 3), 2: (1, 3), 3: (1, 3), 9: (9, 1)}
    assert "SortMergeJoin" in "".join(plans) and "BroadcastHashJoin" not in "".join(plans)


def test_appended_batches_are_not_sorted(spark):
    """Files begin in the order in which their batches arrive, not in that of the batch ids."""
    work = new_work_dir(spark, "test_append")
    rows = spark.createDataFrame([sale(batch=2), sale(batch=1), sale(batch=2)], SALES_DDL).coalesce(1)
    rows.write.parquet(f"{work}/landing")
    streams.start_append(spark, f"{work}/landing", f"{work}/target", f"{work}/checkpoint", rows.schema).awaitTermination()
    log = Path(f"{work}/target/_spark_metadata/0".removeprefix("file:")).read_text().splitlines()[1:]
    assert [json.loads(line)["path"].split("batch_id=")[1][0] for line in log] == ["2", "1"]
    assert sorted(r.batch_id for r in streams.read_appended(spark, f"{work}/target").collect()) == [1, 2, 2]
