"""Reports over the loaded sales fact: revenue by channel, year and product.

The loaded fact is what the incremental warehouse load keeps of the landed
batches (see :mod:`lakelark.operators.incremental`).  Every report first
aggregates the fact on its dimension key -- partial aggregation combines hot
keys map-side -- and only then joins the (now one-row-per-key) result to the
dimension, so the fact itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.functions.money import exact_sum
from lakelark.operators.incremental import loaded_rows
from lakelark.sources.lake import latest_dimension, read_table

FACT_COLUMNS = ["prod_id", "cust_id", "time_id", "channel_id", "promo_id",
                "quantity_sold", "amount_sold", "batch_id"]


def loaded_sales(spark: SparkSession, root: str) -> DataFrame:
    """The fact the batch-by-batch high-water-mark load builds from all landed batches."""
    return loaded_rows(read_table(spark, root, "sh_sales")).select(*FACT_COLUMNS)


def revenue_by_channel_of(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Exact amount sold per channel description; unknown channels drop out."""
    per_id = fact.groupBy("channel_id").agg(exact_sum("amount_sold").alias("sold"))
    return (per_id.join(channels.select("channel_id", "channel_desc"), "channel_id")
            .groupBy("channel_desc").agg(exact_sum("sold").alias("total_sold"))
            .orderBy(F.col("total_sold").desc_nulls_last(), "channel_desc"))


def top_products_of(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the greatest amount sold; namesakes merge."""
    per_id = fact.groupBy("prod_id").agg(exact_sum("amount_sold").alias("sold"))
    return (per_id.join(products.select("prod_id", "prod_name"), "prod_id")
            .groupBy("prod_name").agg(exact_sum("sold").alias("total_sold"))
            .orderBy(F.col("total_sold").desc_nulls_last(), F.col("prod_name").asc_nulls_last())
            .limit(k))


def revenue_by_year_of(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Exact amount sold per calendar year of the time dimension."""
    per_day = (fact.where(F.col("time_id").isNotNull())
               .groupBy("time_id").agg(exact_sum("amount_sold").alias("sold")))
    return (per_day.join(times.select("time_id", "calendar_year"), "time_id")
            .groupBy("calendar_year").agg(exact_sum("sold").alias("total_sold"))
            .orderBy("calendar_year"))


def channel_rank_of(by_channel: DataFrame) -> DataFrame:
    """Dense rank of channel totals, largest first; one row per description."""
    # The input holds one row per channel description, so one window is small.
    w = Window.orderBy(F.col("total_sold").desc())
    return (by_channel.withColumn("channel_rank", F.dense_rank().over(w).cast("bigint"))
            .orderBy("channel_rank", "channel_desc"))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Total amount sold per channel description in the loaded fact, largest first."""
    return revenue_by_channel_of(loaded_sales(spark, root), read_table(spark, root, "sh_channels"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling product names in the loaded fact, ties by name."""
    products = latest_dimension(read_table(spark, root, "sh_products"), ["prod_id", "prod_name"])
    return top_products_of(loaded_sales(spark, root), products)


def revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total amount sold per calendar year in the loaded fact."""
    return revenue_by_year_of(loaded_sales(spark, root), read_table(spark, root, "sh_times"))


def channel_rank(spark: SparkSession, root: str) -> DataFrame:
    """Channel descriptions dense-ranked by amount sold, ties sharing a rank."""
    return channel_rank_of(revenue_by_channel(spark, root))


# DuckDB: the rows the high-water-mark load keeps, as a reusable CTE.
LOADED_FACT_CTE = """
batch_stats AS (
  SELECT batch_id, max(time_id) AS batch_max FROM sh_sales GROUP BY batch_id),
batch_marks AS (
  SELECT batch_id,
         row_number() OVER (ORDER BY batch_id) AS pos,
         first_value(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND UNBOUNDED FOLLOWING) AS boot_max,
         max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                              AND 1 PRECEDING) AS prev_max
  FROM batch_stats),
fct_sales AS (
  SELECT s.prod_id, s.cust_id, s.time_id, s.channel_id, s.promo_id, s.quantity_sold,
         s.amount_sold, s.batch_id
  FROM sh_sales s JOIN batch_marks m USING (batch_id)
  WHERE m.pos = 1 OR (m.boot_max IS NOT NULL AND s.time_id > m.prev_max))"""

REVENUE_BY_CHANNEL_SQL = f"""
WITH {LOADED_FACT_CTE}
SELECT c.channel_desc, CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold
FROM fct_sales s JOIN sh_channels c ON s.channel_id = c.channel_id
GROUP BY c.channel_desc"""

TOP_PRODUCTS_SQL = f"""
WITH {LOADED_FACT_CTE},
dim_products AS (
  SELECT DISTINCT * EXCLUDE (snapshot_date) FROM sh_products
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products))
SELECT p.prod_name, CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold
FROM fct_sales s JOIN dim_products p ON s.prod_id = p.prod_id
GROUP BY p.prod_name
ORDER BY total_sold DESC, p.prod_name
LIMIT 10"""

REVENUE_BY_YEAR_SQL = f"""
WITH {LOADED_FACT_CTE}
SELECT t.calendar_year, CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold
FROM fct_sales s JOIN sh_times t ON s.time_id = t.time_id
GROUP BY t.calendar_year"""

CHANNEL_RANK_SQL = f"""
WITH {LOADED_FACT_CTE},
by_channel AS (
  SELECT c.channel_desc, CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold
  FROM fct_sales s JOIN sh_channels c ON s.channel_id = c.channel_id
  GROUP BY c.channel_desc)
SELECT channel_desc, total_sold,
       CAST(dense_rank() OVER (ORDER BY total_sold DESC) AS BIGINT) AS channel_rank
FROM by_channel"""
