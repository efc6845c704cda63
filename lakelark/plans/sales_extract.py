"""Extraction of the relational sales source into the landing lake.

The source is read as DataFrames -- a partitioned JDBC read in production
(:mod:`lakelark.sources.jdbc`), lake tables here -- and landed as dated
dimension snapshots and numbered fact batches.  A fact extract records its
high-water mark only after its batch is written, and a retry reuses the same
batch id, so a failed write can neither skip rows nor land them twice.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.functions.dates import ntz_literal
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.sources.lake import latest_snapshot_rows, read_table
from lakelark.steps import try_all

SOURCE = "sales"
FACT_TABLE = "sales"
FACT_COLUMNS = ["prod_id", "cust_id", "time_id", "channel_id", "promo_id",
                "quantity_sold", "amount_sold"]
DIMENSION_TABLES = ["channels", "products", "customers", "times"]
DEFAULT_LANDING_DAY = _dt.date(2023, 12, 31)
DEFAULT_WATERMARK = _dt.datetime(2023, 12, 15)

SourceReader = Callable[[str], DataFrame]


def lake_source(spark: SparkSession, root: str) -> SourceReader:
    """The source's current tables, read from the lake copy of the source.

    Products and customers are the newest snapshot; channels, times and the
    sales fact are read whole.
    """
    def read(name: str) -> DataFrame:
        df = read_table(spark, root, f"sh_{name}")
        if name in ("products", "customers"):
            return latest_snapshot_rows(df)
        if name == "sales":
            return df.select(*FACT_COLUMNS)
        return df
    return read


def extract_dimensions(source: SourceReader, lake: Lake, day: _dt.date,
                       tables: list[str] = DIMENSION_TABLES) -> DataFrame:
    """Land each dimension, all rows and columns, as the snapshot of ``day``.

    Every table is tried; failures are raised together after the others
    finished.  Returns one row per table with the rows landed.
    """
    landed = try_all("dimension extract", {
        t: lambda t=t: lake.write_snapshot(source(t), t, day) for t in tables})
    return lake.spark.createDataFrame(
        [(t, day, n) for t, n in landed.items()], "table_name string, snapshot_date date, landed_rows bigint")


def next_batch_id(lake: Lake) -> int:
    """The batch id after the last recorded mark (a retry reuses the same id)."""
    _, last_batch = lake.read_watermark(SOURCE, FACT_TABLE)
    return 0 if last_batch is None else int(last_batch) + 1


def extract_fact(source: SourceReader, lake: Lake, landed_on: _dt.date,
                 watermark: _dt.datetime | None = None) -> int | None:
    """Land the fact rows newer than ``watermark`` (all rows without one).

    The filter is part of the source plan, so a JDBC source receives it as
    a pushed predicate.  Returns the landed batch id, or None when nothing
    qualified: then no batch is written and the mark is unchanged.
    """
    rows = source(FACT_TABLE)
    if watermark is not None:
        rows = rows.where(F.col("time_id") > ntz_literal(watermark))
    if rows.isEmpty():
        return None
    batch_id = next_batch_id(lake)
    metrics = lake.write_batch(rows, FACT_TABLE, batch_id, landed_on, time_col="time_id")
    new_mark = metrics.get("max_time")
    if new_mark is None:
        new_mark = watermark
    lake.record_watermark(SOURCE, FACT_TABLE, batch_id, new_mark, landed_on,
                          metrics.get("max_time"))
    return batch_id


def extract_incremental(source: SourceReader, lake: Lake, landed_on: _dt.date) -> int | None:
    """Land rows newer than the stored mark, or everything if there is none."""
    mark, _ = lake.read_watermark(SOURCE, FACT_TABLE)
    return extract_fact(source, lake, landed_on, mark)


def landed_batch(lake: Lake, batch_id: int | None) -> DataFrame:
    """The fact columns of one landed batch (empty when no batch was landed)."""
    if batch_id is None:
        return lake.spark.createDataFrame([], "prod_id bigint, cust_id bigint, "
                                          "time_id timestamp_ntz, channel_id bigint, "
                                          "promo_id bigint, quantity_sold decimal(10,2), "
                                          "amount_sold decimal(10,2)")
    return lake.batches(FACT_TABLE).where(F.col("batch_id") == batch_id).select(*FACT_COLUMNS)


def sales_dimension_extract(spark: SparkSession, root: str,
                            day: _dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Land dated snapshots of the four source dimensions; report rows per table."""
    lake = Lake(spark, new_work_dir(spark, "sales_lake"), new=True)
    return extract_dimensions(lake_source(spark, root), lake, day)


def sales_full_extract(spark: SparkSession, root: str,
                       day: _dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Land the whole source fact as one batch and record its high-water mark."""
    lake = Lake(spark, new_work_dir(spark, "sales_lake"), new=True)
    return landed_batch(lake, extract_fact(lake_source(spark, root), lake, day))


def sales_incremental_extract(spark: SparkSession, root: str,
                              watermark: _dt.datetime = DEFAULT_WATERMARK,
                              day: _dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Land the source rows newer than the stored mark ``watermark`` as a new batch."""
    lake = Lake(spark, new_work_dir(spark, "sales_lake"), new=True)
    lake.record_watermark(SOURCE, FACT_TABLE, 0, watermark)
    return landed_batch(lake, extract_incremental(lake_source(spark, root), lake, day))


def batch_high_water_marks(landed: DataFrame) -> DataFrame:
    """Per landed batch: its greatest time and the running mark after it."""
    per_batch = landed.groupBy("batch_id").agg(
        F.max("snapshot_date").alias("landed_on"), F.max("time_id").alias("batch_max"))
    # One row per batch, so a single ordered window is small.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        F.lit(SOURCE).alias("source"), F.lit(FACT_TABLE).alias("table_name"), "batch_id",
        "landed_on", "batch_max", F.max("batch_max").over(upto).alias("last_extracted"))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Record the high-water mark after each landed sales batch in the control table."""
    lake = Lake(spark, new_work_dir(spark, "sales_lake"), new=True)
    lake.append_watermarks(batch_high_water_marks(read_table(spark, root, "sh_sales")))
    return (lake.watermarks().where(F.col("source") == SOURCE)
            .select("source", "table_name", "batch_id", "landed_on", "batch_max",
                    "last_extracted"))


# DuckDB statements stating what each job returns, over the lake tables.
SALES_FULL_EXTRACT_SQL = """
SELECT prod_id, cust_id, time_id, channel_id, promo_id, quantity_sold, amount_sold
FROM sh_sales"""

SALES_INCREMENTAL_EXTRACT_SQL = """
SELECT prod_id, cust_id, time_id, channel_id, promo_id, quantity_sold, amount_sold
FROM sh_sales WHERE time_id > TIMESTAMP '2023-12-15 00:00:00'"""

SALES_DIMENSION_EXTRACT_SQL = """
SELECT 'channels' AS table_name, DATE '2023-12-31' AS snapshot_date,
       (SELECT count(*) FROM sh_channels) AS landed_rows
UNION ALL SELECT 'products', DATE '2023-12-31', (SELECT count(*) FROM sh_products
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products))
UNION ALL SELECT 'customers', DATE '2023-12-31', (SELECT count(*) FROM sh_customers
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_customers))
UNION ALL SELECT 'times', DATE '2023-12-31', (SELECT count(*) FROM sh_times)"""

HIGH_WATER_MARK_SQL = """
WITH b AS (
  SELECT batch_id, max(snapshot_date) AS landed_on, max(time_id) AS batch_max
  FROM sh_sales GROUP BY batch_id)
SELECT 'sales' AS source, 'sales' AS table_name, batch_id, landed_on, batch_max,
       max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                            AND CURRENT ROW) AS last_extracted
FROM b"""
