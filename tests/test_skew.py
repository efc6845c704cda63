"""Hot keys and shuffle joins: one customer, product and channel hold a third of
all sales, and dimensions are kept from being broadcast."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lakelark.plans import sales_analytics as an
from lakelark.plans import sales_quality as qu
from lakelark.plans import sales_reports as rp
from tests.conftest import LAKE_TABLES, assert_same_bag, duck, rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = tempfile.mkdtemp(prefix="skewed-")
    for t in LAKE_TABLES:
        if t == "sh_sales":
            continue
        source, target = os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, target)
        else:
            shutil.copy(source, target)
    sales = spark.read.parquet(os.path.join(src, "sh_sales.parquet"))
    # Every third row (by a hash of the row) moves to one hot customer, product and channel.
    hot = F.pmod(F.xxhash64(*sales.columns), F.lit(3)) == 0
    skew = sales.select(
        F.when(hot, F.lit(13)).otherwise(F.col("prod_id")).alias("prod_id"),
        F.when(hot, F.lit(7)).otherwise(F.col("cust_id")).alias("cust_id"),
        "time_id",
        F.when(hot, F.lit(3)).otherwise(F.col("channel_id")).alias("channel_id"),
        "promo_id", "quantity_sold", "amount_sold", "batch_id", "snapshot_date")
    skew.write.parquet(os.path.join(root, "sh_sales.parquet"))
    return root


CASES = [
    (rp.revenue_by_channel, rp.REVENUE_BY_CHANNEL_SQL),
    (rp.top_products, rp.TOP_PRODUCTS_SQL),
    (an.customer_lifetime_value, an.CUSTOMER_LIFETIME_VALUE_SQL),
    (an.country_region_revenue, an.COUNTRY_REGION_REVENUE_SQL),
    (an.top_products_per_category, an.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (an.orphan_sales_rows, an.ORPHAN_SALES_ROWS_SQL),
    (an.monthly_category_revenue, an.MONTHLY_CATEGORY_REVENUE_SQL),
    (an.customer_cohort_retention, an.CUSTOMER_COHORT_RETENTION_SQL),
    (qu.check_relationships, qu.CHECK_RELATIONSHIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("limit", [None, "-1"], ids=["broadcast", "shuffle"])
def test_hot_keys(spark, skewed, job, sql, limit):
    if limit is not None:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        df = job(spark, skewed)
        cols, expected = duck(skewed, sql)
        assert df.columns == cols
        assert_same_bag(rows_of(df), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
