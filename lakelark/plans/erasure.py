"""Erasing customers from the landing lake when the source has deleted them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.plans.shop_extract import land_snapshots
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.sources.lake import latest_snapshot, read_table


def deleted_at_source(snapshots: DataFrame, key: str) -> DataFrame:
    """Keys that some snapshot holds but the newest one doesn't."""
    return snapshots.select(key).distinct().join(latest_snapshot(snapshots).select(key), key, "left_anti")


def erase_deleted_customers(lake: Lake, cust_ids: DataFrame | None = None) -> DataFrame:
    """Erase customers from every snapshot: those of ``cust_ids``, or all that the source has deleted."""
    if cust_ids is None:
        cust_ids = deleted_at_source(lake.snapshots("customers"), "cust_id")
    lake.erase("customers", "cust_id", cust_ids)
    return lake.snapshots("customers")


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The stored customer snapshots without the customers that the newest one no longer has."""
    rows = read_table(spark, root, "sh_customers")
    lake = Lake(spark, new_work_dir(spark, "customer_lake"), new=True)
    land_snapshots(rows, lake, "customers")
    return erase_deleted_customers(lake).select(*rows.columns)


CUSTOMER_ERASURE_SQL = """
SELECT * FROM sh_customers WHERE cust_id IS NULL OR cust_id IN (
  SELECT cust_id FROM sh_customers WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_customers))"""
