"""Sales jobs against DuckDB statements of what they return, on two data sets.

``odd`` holds NULLs, repeated rows and repeated keys; sf0.01 is a regular scale.
"""

from __future__ import annotations

import pytest

from lakelark.plans import sales_analytics as an
from lakelark.plans import sales_extract as ex
from lakelark.plans import sales_quality as qu
from lakelark.plans import sales_reports as rp
from lakelark.plans import staging as st
from tests.conftest import assert_same_bag, duck, rows_of

CASES = [
    (st.stg_sales_channels, st.STG_SALES_CHANNELS_SQL),
    (st.stg_sales_customers, st.STG_SALES_CUSTOMERS_SQL),
    (st.stg_sales_products, st.STG_SALES_PRODUCTS_SQL),
    (st.stg_sales_times, st.STG_SALES_TIMES_SQL),
    (st.stg_sales_facts, st.STG_SALES_FACTS_SQL),
    (rp.revenue_by_channel, rp.REVENUE_BY_CHANNEL_SQL),
    (rp.top_products, rp.TOP_PRODUCTS_SQL),
    (rp.revenue_by_year, rp.REVENUE_BY_YEAR_SQL),
    (rp.channel_rank, rp.CHANNEL_RANK_SQL),
    (an.revenue_by_channel_year, an.REVENUE_BY_CHANNEL_YEAR_SQL),
    (an.monthly_category_revenue, an.MONTHLY_CATEGORY_REVENUE_SQL),
    (an.customer_lifetime_value, an.CUSTOMER_LIFETIME_VALUE_SQL),
    (an.top_products_per_category, an.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (an.daily_revenue_running_total, an.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    (an.channel_year_over_year, an.CHANNEL_YEAR_OVER_YEAR_SQL),
    (an.sales_exact_duplicates, an.SALES_EXACT_DUPLICATES_SQL),
    (an.orphan_sales_rows, an.ORPHAN_SALES_ROWS_SQL),
    (an.country_region_revenue, an.COUNTRY_REGION_REVENUE_SQL),
    (an.customer_cohort_retention, an.CUSTOMER_COHORT_RETENTION_SQL),
    (qu.check_not_null, qu.CHECK_NOT_NULL_SQL),
    (qu.check_unique, qu.CHECK_UNIQUE_SQL),
    (qu.check_relationships, qu.CHECK_RELATIONSHIPS_SQL),
    (qu.sales_batch_summary, qu.SALES_BATCH_SUMMARY_SQL),
    (ex.sales_full_extract, ex.SALES_FULL_EXTRACT_SQL),
    (ex.sales_incremental_extract, ex.SALES_INCREMENTAL_EXTRACT_SQL),
    (ex.sales_dimension_extract, ex.SALES_DIMENSION_EXTRACT_SQL),
    (ex.high_water_mark, ex.HIGH_WATER_MARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_sales_check_suite(spark, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    df = qu.sales_check_suite(spark, root)
    cols, expected = duck(root, qu.SALES_CHECK_SUITE_SQL)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)
