"""Staging views of the relational sales source.

Each view selects a fixed column list from the lake; the product and
customer views read only the latest snapshot.  Values pass through
unchanged (blanks, case and NULLs are kept) so quality checks downstream see
the source as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelark.sources.lake import latest_snapshot_rows, read_table

CHANNEL_COLUMNS = ["channel_id", "channel_desc", "channel_class"]
CUSTOMER_COLUMNS = ["cust_id", "cust_first_name", "cust_last_name", "cust_gender",
                    "cust_year_of_birth", "cust_marital_status", "cust_city",
                    "cust_state_province", "country_id", "cust_income_level",
                    "cust_credit_limit"]
PRODUCT_COLUMNS = ["prod_id", "prod_name", "prod_desc", "prod_subcategory", "prod_category",
                   "prod_category_desc", "prod_status", "prod_list_price", "prod_min_price"]
TIME_COLUMNS = ["time_id", "day_name", "day_number_in_week", "day_number_in_month",
                "calendar_week_number", "calendar_month_number", "calendar_month_desc",
                "calendar_month_name", "calendar_quarter_desc", "calendar_quarter_number",
                "calendar_year"]
SALES_COLUMNS = ["prod_id", "cust_id", "time_id", "channel_id", "quantity_sold", "amount_sold"]


def stg_sales_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel id, description and class."""
    return read_table(spark, root, "sh_channels").select(*CHANNEL_COLUMNS)


def stg_sales_customers(spark: SparkSession, root: str) -> DataFrame:
    """Identity, location and credit columns of the latest customer snapshot."""
    return latest_snapshot_rows(read_table(spark, root, "sh_customers")).select(*CUSTOMER_COLUMNS)


def stg_sales_products(spark: SparkSession, root: str) -> DataFrame:
    """Names, category, status and prices of the latest product snapshot."""
    return latest_snapshot_rows(read_table(spark, root, "sh_products")).select(*PRODUCT_COLUMNS)


def stg_sales_times(spark: SparkSession, root: str) -> DataFrame:
    """Day, week, month, quarter and year attributes of the time dimension."""
    return read_table(spark, root, "sh_times").select(*TIME_COLUMNS)


def stg_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed sale: four keys, quantity and amount."""
    return read_table(spark, root, "sh_sales").select(*SALES_COLUMNS)


# DuckDB statements stating what each staging view returns, over the lake tables.
STG_SALES_CHANNELS_SQL = "SELECT channel_id, channel_desc, channel_class FROM sh_channels"
STG_SALES_CUSTOMERS_SQL = f"""
SELECT {', '.join(CUSTOMER_COLUMNS)} FROM sh_customers
WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_customers)"""
STG_SALES_PRODUCTS_SQL = f"""
SELECT {', '.join(PRODUCT_COLUMNS)} FROM sh_products
WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products)"""
STG_SALES_TIMES_SQL = f"SELECT {', '.join(TIME_COLUMNS)} FROM sh_times"
STG_SALES_FACTS_SQL = f"SELECT {', '.join(SALES_COLUMNS)} FROM sh_sales"
