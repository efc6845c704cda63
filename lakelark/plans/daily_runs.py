"""The daily cycles of the sales source and the shop, each on one stored warehouse.

A sales day refreshes the dimensions, loads the batch that landed and reports on the stored
fact.  The reports merge the sums that every load left beside its rows, so a day's work
follows its batch, not the fact.  A shop day lands that day's pages, loads and transforms
them, and checks the stored models.

What a day reports is kept in the lake under that day, so repeating it changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.operators import checks
from lakelark.plans import sales_reports as reports
from lakelark.plans.sales_load import load_dimensions, load_fact, sales_fact
from lakelark.plans.sales_quality import sales_suite_checks
from lakelark.plans.shop_extract import SHOP_CARTS_EXTRACT_SQL, land_day, run_days
from lakelark.plans.shop_models import load_shop, run_transform, shop_checks
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.sinks.warehouse import Warehouse
from lakelark.sources.calendar import calendar_dimension
from lakelark.sources.lake import read_table
from lakelark.steps import try_all

SALES_DIMENSIONS = ["dim_channels", "dim_products", "dim_customers", "dim_times"]
SHOP_TARGET = "analytics"


# -- sales -------------------------------------------------------------------------
def stored_reports(wh: Warehouse) -> DataFrame:
    """Revenue by channel, top products, revenue by year and channel rank of the stored fact.

    One row per report and label; ``channel_rank`` is null in the other reports.
    """
    sums = sales_fact(wh).sums()
    of = lambda key: sums.where(F.col("sum_of") == key)
    by_channel = reports.revenue_by_channel_of(of("channel_id"), wh.table("main", "dim_channels"))

    def rows(name: str, df: DataFrame, label: Column, rank: Column = F.lit(None)) -> DataFrame:
        return df.select(F.lit(name).alias("report"), label.alias("label"), "total_sold",
                         rank.cast("bigint").alias("channel_rank"))

    year = F.lpad(F.col("calendar_year").cast("string"), 4, "0")
    return reduce(DataFrame.unionByName, [
        rows("revenue_by_channel", by_channel, F.col("channel_desc")),
        rows("top_products", reports.top_products_of(of("prod_id"), wh.table("main", "dim_products")), F.col("prod_name")),
        rows("revenue_by_year", reports.revenue_by_year_of(of("time_id"), wh.table("main", "dim_times")), year),
        rows("channel_rank", reports.channel_rank_of(by_channel), F.col("channel_desc"), F.col("channel_rank"))])


def check_sales(wh: Warehouse) -> DataFrame:
    """Failures of the declared checks on the stored sales dimensions and fact."""
    return checks.run_suite(sales_suite_checks({d: wh.table("main", d) for d in SALES_DIMENSIONS}, sales_fact(wh).read()))


def run_sales_batch(landed: DataFrame, batch_id: int, lake: Lake, wh: Warehouse, root: str) -> None:
    """Refresh the dimensions from ``root``, load one landed batch and keep the reports after it."""
    wh.create_schema("staging")
    wh.create_schema("main")
    try_all("sales load", {"dimensions": lambda: load_dimensions(wh.spark, root, wh),
                           "fact": lambda: load_fact(landed.where(F.col("batch_id") == batch_id), wh)})
    if not lake.has_table("reports") or lake.batches("reports").where(F.col("batch_id") == batch_id).isEmpty():
        lake.write_batch(stored_reports(wh), "reports", batch_id)


def sales_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The four sales reports after each landed batch, loaded in turn into one warehouse."""
    work = new_work_dir(spark, "sales_days")
    landed = read_table(spark, root, "sh_sales")
    lake = Lake(spark, f"{work}/lake", new=True)
    name = Warehouse(spark, work).name
    for (batch_id,) in landed.select("batch_id").distinct().orderBy("batch_id").collect():
        run_sales_batch(landed, batch_id, lake, Warehouse(spark, f"{work}/warehouse", name), root)
    return lake.batches("reports").select(F.col("batch_id").cast("bigint").alias("batch_id"), "report", "label",
                                          "total_sold", "channel_rank")


# -- shop ----------------------------------------------------------------------------
def check_shop(wh: Warehouse, target: str = SHOP_TARGET) -> DataFrame:
    """Failures of the declared checks on the stored shop models."""
    return checks.run_suite(shop_checks(wh, target, wh.spark))


def run_shop_day(pages: DataFrame, day: _dt.date, lake: Lake, wh: Warehouse) -> None:
    """Land, load, transform and check one run day, and keep its counts under the day."""
    land_day(pages, lake, day)
    lake.write_snapshot(calendar_dimension(wh.spark), "dates", day)
    loaded = load_shop(lake, wh).select(F.lit("load").alias("stage"), F.col("table_name").alias("item"),
                                        F.col("row_count").alias("n"))
    built = run_transform(lake, wh, SHOP_TARGET).select(F.lit("transform"), "model", "row_count")
    checked = check_shop(wh).select(F.lit("check"), F.concat_ws(".", "model", "column_name", "check_name"), "failures")
    lake.write_snapshot(loaded.union(built).union(checked), "runs", day)


def shop_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the shop's whole cycle for every run day, on one warehouse."""
    work = new_work_dir(spark, "shop_days")
    pages = read_table(spark, root, "shop_pages")
    lake = Lake(spark, f"{work}/lake", new=True)
    name = Warehouse(spark, work).name
    for day in run_days(pages):
        run_shop_day(pages, day, lake, Warehouse(spark, f"{work}/warehouse", name))
    return lake.snapshots("runs").select(F.col("snapshot_date").alias("run_day"), "stage", "item", "n")


# -- DuckDB statements stating what each run returns ------------------------------------
SALES_DAILY_RUN_SQL = """
WITH marks AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS pos,
         first_value(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS boot,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT batch_id, max(time_id) AS m FROM sh_sales GROUP BY 1)),
fact AS (SELECT s.* FROM sh_sales s JOIN marks USING (batch_id) WHERE pos = 1 OR (boot IS NOT NULL AND time_id > before)),
upto AS (SELECT b.batch_id AS upto, f.* FROM marks b JOIN fact f ON f.batch_id <= b.batch_id),
by_channel AS (SELECT upto, channel_desc, CAST(sum(amount_sold) AS DECIMAL(20,2)) AS total_sold
  FROM upto JOIN (SELECT DISTINCT * FROM sh_channels) USING (channel_id) GROUP BY 1, 2),
by_product AS (SELECT upto, prod_name, CAST(sum(amount_sold) AS DECIMAL(20,2)) AS total_sold FROM upto
  JOIN (SELECT DISTINCT * FROM sh_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products)) p
    USING (prod_id) GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY upto ORDER BY total_sold DESC, prod_name) <= 10)
SELECT upto AS batch_id, 'revenue_by_channel' AS report, channel_desc AS label, total_sold,
       CAST(NULL AS BIGINT) AS channel_rank FROM by_channel
UNION ALL SELECT upto, 'top_products', prod_name, total_sold, NULL FROM by_product
UNION ALL SELECT upto, 'revenue_by_year', CAST(calendar_year AS VARCHAR), CAST(sum(amount_sold) AS DECIMAL(20,2)), NULL
  FROM upto JOIN (SELECT DISTINCT * FROM sh_times) t USING (time_id) GROUP BY 1, 3
UNION ALL SELECT upto, 'channel_rank', channel_desc, total_sold,
  dense_rank() OVER (PARTITION BY upto ORDER BY total_sold DESC) FROM by_channel"""

#: Lines of the orders fact after each run day, the one figure that depends on earlier days.
ORDERS_AFTER_EACH_DAY_SQL = f"""
WITH lines AS ({SHOP_CARTS_EXTRACT_SQL}),
days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_day FROM shop_pages),
marks AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS pos,
                 max(m) OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM (SELECT snapshot_date, max(order_date) AS m FROM lines GROUP BY 1))
SELECT run_day, (SELECT count(*) FROM lines JOIN marks USING (snapshot_date)
                 WHERE snapshot_date <= run_day AND (pos = 1 OR order_date > before)) AS n FROM days"""
