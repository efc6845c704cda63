"""Data-quality checks on the landed sales data and the loaded sales star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.functions.money import exact_sum
from lakelark.operators import checks
from lakelark.plans.sales_reports import LOADED_FACT_CTE, loaded_sales
from lakelark.sources.lake import latest_dimension, latest_snapshot_rows, read_table


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales rows with a NULL time: the not-null check's violations."""
    return checks.not_null_violations(read_table(spark, root, "sh_sales"), "time_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Product ids repeated in the latest product snapshot, with their row counts."""
    latest = latest_snapshot_rows(read_table(spark, root, "sh_products"))
    return checks.unique_violations(latest, "prod_id", "n")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales rows whose customer is missing from the latest customer snapshot."""
    customers = latest_snapshot_rows(read_table(spark, root, "sh_customers"))
    sales = read_table(spark, root, "sh_sales")
    return checks.relationship_violations(sales, "cust_id", customers, "cust_id").select(
        *sales.columns)


def sales_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four warehouse dimensions as the dimension load leaves them."""
    return {
        "dim_channels": read_table(spark, root, "sh_channels").dropDuplicates(),
        "dim_products": latest_dimension(read_table(spark, root, "sh_products")),
        "dim_customers": latest_dimension(read_table(spark, root, "sh_customers")),
        "dim_times": read_table(spark, root, "sh_times").dropDuplicates(),
    }


DIMENSION_KEYS = {"dim_channels": "channel_id", "dim_products": "prod_id",
                  "dim_customers": "cust_id", "dim_times": "time_id"}
FACT_REFERENCES = [("prod_id", "dim_products"), ("cust_id", "dim_customers"),
                   ("channel_id", "dim_channels"), ("time_id", "dim_times")]


def sales_suite_checks(dims: dict[str, DataFrame], fact: DataFrame) -> list[checks.Check]:
    """Not-null and unique on each dimension key, not-null on the fact time and
    referential checks from the four fact keys to their dimensions."""
    out: list[checks.Check] = []
    for name, key in DIMENSION_KEYS.items():
        out.append(checks.not_null(name, dims[name], key))
        out.append(checks.unique(name, dims[name], key))
    out.append(checks.not_null("fct_sales", fact, "time_id"))
    for column, dim in FACT_REFERENCES:
        out.append(checks.relationships("fct_sales", fact, column, dims[dim],
                                        DIMENSION_KEYS[dim]))
    return out


def sales_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of the sales star schema's checks after loading."""
    return checks.run_suite(sales_suite_checks(sales_dimensions(spark, root),
                                               loaded_sales(spark, root)))


# DuckDB statements stating what each check returns, over the lake tables.
CHECK_NOT_NULL_SQL = "SELECT * FROM sh_sales WHERE time_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT prod_id, count(*) AS n FROM sh_products
WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products) AND prod_id IS NOT NULL
GROUP BY prod_id HAVING count(*) > 1"""

CHECK_RELATIONSHIPS_SQL = """
SELECT s.* FROM sh_sales s
WHERE s.cust_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sh_customers c
  WHERE c.cust_id = s.cust_id
    AND c.snapshot_date = (SELECT max(snapshot_date) FROM sh_customers))"""


def _suite_sql() -> str:
    dims = {
        "dim_channels": "SELECT DISTINCT * FROM sh_channels",
        "dim_customers": "SELECT DISTINCT * EXCLUDE (snapshot_date) FROM sh_customers WHERE "
                         "snapshot_date = (SELECT max(snapshot_date) FROM sh_customers)",
        "dim_times": "SELECT DISTINCT * FROM sh_times",
    }
    ctes = ",\n".join(f"{n} AS ({q})" for n, q in dims.items())
    parts = []
    for name, key in DIMENSION_KEYS.items():
        parts.append(f"SELECT '{name}' AS model, '{key}' AS column_name, 'not_null' AS check_name, "
                     f"count(*) FILTER (WHERE {key} IS NULL) AS failures FROM {name}")
        parts.append(f"SELECT '{name}', '{key}', 'unique', (SELECT count(*) FROM (SELECT {key} "
                     f"FROM {name} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")
    parts.append("SELECT 'fct_sales', 'time_id', 'not_null', "
                 "count(*) FILTER (WHERE time_id IS NULL) FROM fct_sales")
    for column, dim in FACT_REFERENCES:
        key = DIMENSION_KEYS[dim]
        parts.append(f"SELECT 'fct_sales', '{column}', 'relationships', count(*) FROM fct_sales f "
                     f"WHERE f.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{column})")
    return f"WITH {LOADED_FACT_CTE},\n{ctes}\n" + "\nUNION ALL ".join(parts)


SALES_CHECK_SUITE_SQL = _suite_sql()


def sales_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed sales batch: landing day, rows, exact amount, distinct customers and
    products, first and last sale time and rows without a time -- a daily view of
    what each extract landed."""
    t = F.col("time_id")
    return (read_table(spark, root, "sh_sales").groupBy("batch_id")
            .agg(F.max("snapshot_date").alias("landed_on"),
                 F.count(F.lit(1)).alias("sales_rows"),
                 exact_sum("amount_sold").alias("total_sold"),
                 F.countDistinct("cust_id").alias("customers"),
                 F.countDistinct("prod_id").alias("products"),
                 F.min(t).alias("first_sale"), F.max(t).alias("last_sale"),
                 F.count(F.when(t.isNull(), 1)).alias("null_time_rows")))


SALES_BATCH_SUMMARY_SQL = """
SELECT batch_id, max(snapshot_date) AS landed_on, count(*) AS sales_rows,
       CAST(sum(amount_sold) AS DECIMAL(20,2)) AS total_sold,
       count(DISTINCT cust_id) AS customers, count(DISTINCT prod_id) AS products,
       min(time_id) AS first_sale, max(time_id) AS last_sale,
       count(*) FILTER (WHERE time_id IS NULL) AS null_time_rows
FROM sh_sales GROUP BY batch_id"""
