"""Approximate statistics over all landed sales, with stated error bounds.

Sketch aggregates merge partial states, so a hot key (a channel or product
holding a large share of rows) is combined map-side like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.operators.joins import measured
from lakelark.session import checkpointed
from lakelark.sources.lake import read_table

# Relative standard deviation of the HyperLogLog++ distinct count: 1%, so a
# 5% bound is five standard deviations.
DISTINCT_RSD = 0.01
# Days whose estimate is below this are recounted exactly; an estimate within
# 5% of a count under 100 is far below it.
EXACT_RECOUNT_BELOW = 1000
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Products at or above this share are reported (the cut-off lies between the
# 0.5% that must be left out and the 1% that must be kept).
HEAVY_SHARE_CUTOFF = 0.0075


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day: exact rows and an estimate of distinct customers.

    The estimate is a HyperLogLog++ sketch per day; days whose estimate is
    small are recounted exactly, so counts under 100 are exact and the exact
    pass only ever touches small days.
    """
    sales = (read_table(spark, root, "sh_sales").where(F.col("time_id").isNotNull())
             .select(F.to_date("time_id").alias("sale_date"), "cust_id"))
    daily = sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.approx_count_distinct("cust_id", DISTINCT_RSD).alias("estimate"))
    daily = daily.transform(checkpointed)
    small_days = daily.where(F.col("estimate") < EXACT_RECOUNT_BELOW).select("sale_date")
    exact = (sales.join(measured(small_days), "sale_date", "left_semi")
             .groupBy("sale_date").agg(F.countDistinct("cust_id").alias("exact")))
    return (daily.join(exact, "sale_date", "left")
            .select("sale_date", "sales_rows",
                    F.coalesce(F.col("exact"), F.col("estimate")).cast("double")
                    .alias("approx_customers")))


def approx_amount_quantiles_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel id: rows and approximate 50th, 90th and 99th amount percentiles."""
    q = F.percentile_approx("amount_sold", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (read_table(spark, root, "sh_sales").groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("sales_rows"), q.alias("q"))
            .select("channel_id", "sales_rows",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least about one percent of all landed rows, with their share.

    Counting per product is a partially aggregated group-by: each task ships
    at most one count per product it saw, so the shuffle is bounded by the
    number of products, not rows, and the hot product costs nothing extra.
    """
    sales = read_table(spark, root, "sh_sales")
    total = sales.select(F.count(F.lit(1))).scalar()
    return (sales.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n"))
            .select("prod_id", (F.col("n") / total).alias("est_share"))
            .where(F.col("est_share") >= HEAVY_SHARE_CUTOFF))
