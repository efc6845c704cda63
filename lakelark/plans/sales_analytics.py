"""Analytics over every landed sales row (all batches, repeated rows counted).

Shape of every plan here: aggregate the fact first on the narrowest key that
still answers the question (partial aggregation combines a hot product or
customer map-side), then join the small aggregate to the dimensions, which
Spark broadcasts up to its own size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.functions.dates import months_between_ym
from lakelark.functions.money import exact_sum, growth_pct
from lakelark.operators.ranking import top_k_per_group
from lakelark.sources.lake import latest_dimension, read_table

SALES_KEY_COLUMNS = ["prod_id", "cust_id", "time_id", "channel_id", "promo_id",
                     "quantity_sold", "amount_sold", "batch_id", "snapshot_date"]


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sh_sales")


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` that hardly ever repeat, before they are grouped by them.

    Grouping them where they are read would hold nearly every row of a file's part in memory and
    combine none.  The stated number of partitions keeps Spark from merging them into larger ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def revenue_by_channel_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount sold and rows per channel description and calendar year."""
    per_key = (_sales(spark, root)
               .groupBy("channel_id", "time_id")
               .agg(exact_sum("amount_sold").alias("sold"), F.count(F.lit(1)).alias("n")))
    channels = read_table(spark, root, "sh_channels").select("channel_id", "channel_desc")
    times = read_table(spark, root, "sh_times").select("time_id", "calendar_year")
    joined = per_key.join(channels, "channel_id").join(times, "time_id")
    return (joined.groupBy("channel_desc", "calendar_year")
            .agg(exact_sum("sold").alias("total_sold"),
                 F.sum("n").cast("bigint").alias("sales_rows")))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Amount, quantity and rows per product category and calendar month."""
    times = read_table(spark, root, "sh_times").select("time_id", "calendar_month_desc")
    per_product_month = (_sales(spark, root).join(times, "time_id")
                         .groupBy("prod_id", "calendar_month_desc")
                         .agg(exact_sum("amount_sold").alias("sold"),
                              F.sum("quantity_sold").cast("decimal(20,2)").alias("qty"),
                              F.count(F.lit(1)).alias("n")))
    products = latest_dimension(read_table(spark, root, "sh_products"),
                                ["prod_id", "prod_category"])
    return (per_product_month.join(products, "prod_id")
            .groupBy("prod_category", "calendar_month_desc")
            .agg(exact_sum("sold").alias("total_sold"),
                 F.sum("qty").cast("decimal(20,2)").alias("total_quantity"),
                 F.sum("n").cast("bigint").alias("sales_rows")))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: rows, spend, first and last sale, distinct products and days."""
    sales = _sales(spark, root)
    totals = (sales.groupBy("cust_id")
              .agg(F.count(F.lit(1)).alias("sales_rows"),
                   exact_sum("amount_sold").alias("total_sold"),
                   F.min("time_id").alias("first_sale"),
                   F.max("time_id").alias("last_sale")))

    def distinct(key: str, name: str) -> DataFrame:
        pairs = _dealt(sales.select("cust_id", key), "cust_id", key).distinct()
        return pairs.groupBy("cust_id").agg(F.count(key).alias(name))

    # A row of totals and two of counts for each customer, a null id included.
    parts = (totals.unionByName(distinct("prod_id", "distinct_products"), allowMissingColumns=True)
             .unionByName(distinct("time_id", "active_days"), allowMissingColumns=True))
    return parts.groupBy("cust_id").agg(*[F.max(c).alias(c) for c in parts.columns if c != "cust_id"])


def top_products_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category, ties by product id."""
    per_product = _sales(spark, root).groupBy("prod_id").agg(
        exact_sum("amount_sold").alias("total_sold"))
    products = latest_dimension(read_table(spark, root, "sh_products"),
                                ["prod_id", "prod_name", "prod_category"])
    ranked = top_k_per_group(
        per_product.join(products, "prod_id"), ["prod_category"],
        [F.col("total_sold").desc(), F.col("prod_id").asc()], k,
        rank_col="prod_rank", salt_col=F.col("prod_id"))
    return ranked.select("prod_category", "prod_rank", "prod_id", "prod_name", "total_sold")


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily amount sold with a year-to-date running total."""
    daily = (_sales(spark, root).where(F.col("time_id").isNotNull())
             .groupBy(F.to_date("time_id").alias("sale_date"))
             .agg(exact_sum("amount_sold").alias("daily_total"),
                  F.count(F.lit(1)).alias("daily_rows")))
    # One row per day, partitioned by year: each window holds at most 366 rows.
    ytd = (Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ytd_total", F.sum("daily_total").over(ytd).cast("decimal(20,2)"))


def channel_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Per channel id and year: amount sold, the previous year's amount and growth."""
    yearly = (_sales(spark, root).where(F.col("time_id").isNotNull())
              .groupBy("channel_id", F.year("time_id").alias("sale_year"))
              .agg(exact_sum("amount_sold").alias("total_sold")))
    # A range frame of exactly one year back: NULL when that year is absent.
    prev_year = (Window.partitionBy("channel_id").orderBy("sale_year")
                 .rangeBetween(-1, -1))
    return (yearly
            .withColumn("prev_total", F.max("total_sold").over(prev_year).cast("decimal(20,2)"))
            .withColumn("growth_pct", growth_pct(F.col("total_sold"), F.col("prev_total"))))


def sales_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that occur more than once, identical in all nine columns."""
    return (_dealt(_sales(spark, root), *SALES_KEY_COLUMNS).groupBy(*SALES_KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension and batch, landed rows whose key has no dimension row.

    Each dimension is checked on a two-column pre-aggregate of the fact
    (batch, key) -> rows, so only distinct keys per batch meet the
    dimension keys.
    """
    sales = _sales(spark, root)
    dims = [
        ("product", "prod_id",
         latest_dimension(read_table(spark, root, "sh_products"), ["prod_id"])),
        ("customer", "cust_id",
         latest_dimension(read_table(spark, root, "sh_customers"), ["cust_id"])),
        ("channel", "channel_id", read_table(spark, root, "sh_channels").select("channel_id")),
        ("time", "time_id", read_table(spark, root, "sh_times").select("time_id")),
    ]
    parts = []
    for name, key, dim in dims:
        per_key = (sales.where(F.col(key).isNotNull())
                   .groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("n")))
        orphans = per_key.join(dim.distinct(), key, "left_anti")
        parts.append(orphans.groupBy("batch_id")
                     .agg(F.sum("n").cast("bigint").alias("orphan_rows"))
                     .select(F.lit(name).alias("dimension"), "batch_id", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Amount sold, buying customers and rows per customer region and country."""
    per_customer = _sales(spark, root).groupBy("cust_id").agg(
        exact_sum("amount_sold").alias("sold"), F.count(F.lit(1)).alias("n"))
    customers = latest_dimension(read_table(spark, root, "sh_customers"),
                                 ["cust_id", "country_id"])
    countries = read_table(spark, root, "sh_countries").select(
        "country_id", "country_region", "country_name")
    joined = per_customer.join(customers, "cust_id").join(countries, "country_id")
    return (joined.groupBy("country_region", "country_name")
            .agg(exact_sum("sold").alias("total_sold"),
                 F.countDistinct("cust_id").alias("customers"),
                 F.sum("n").cast("bigint").alias("sales_rows")))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first sale month and how many customers buy in each later month."""
    active = (_sales(spark, root).where(F.col("time_id").isNotNull())
              .select("cust_id", F.trunc(F.to_date("time_id"), "month").alias("month"))
              .distinct())
    # One row per (customer, active month): a customer's window holds at most
    # one row per month of history, however many sales they have.
    first = Window.partitionBy("cust_id")
    tagged = (active.withColumn("cohort", F.min("month").over(first))
              .withColumn("month_offset", months_between_ym(F.col("cohort"), F.col("month"))))
    sizes = (tagged.where(F.col("month_offset") == 0)
             .groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")))
    counts = tagged.groupBy("cohort", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (counts.join(sizes, "cohort")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
                    "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


# DuckDB statements stating what each job returns, over the lake tables.
LATEST_PRODUCTS_CTE = """
latest_products AS (
  SELECT DISTINCT * EXCLUDE (snapshot_date) FROM sh_products
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products))"""
LATEST_CUSTOMERS_CTE = """
latest_customers AS (
  SELECT DISTINCT * EXCLUDE (snapshot_date) FROM sh_customers
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_customers))"""

REVENUE_BY_CHANNEL_YEAR_SQL = """
SELECT c.channel_desc, t.calendar_year,
       CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold, count(*) AS sales_rows
FROM sh_sales s JOIN sh_channels c ON s.channel_id = c.channel_id
JOIN sh_times t ON s.time_id = t.time_id
GROUP BY c.channel_desc, t.calendar_year"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {LATEST_PRODUCTS_CTE}
SELECT p.prod_category, t.calendar_month_desc,
       CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold,
       CAST(sum(s.quantity_sold) AS DECIMAL(20,2)) AS total_quantity,
       count(*) AS sales_rows
FROM sh_sales s JOIN latest_products p ON s.prod_id = p.prod_id
JOIN sh_times t ON s.time_id = t.time_id
GROUP BY p.prod_category, t.calendar_month_desc"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT cust_id, count(*) AS sales_rows, CAST(sum(amount_sold) AS DECIMAL(20,2)) AS total_sold,
       min(time_id) AS first_sale, max(time_id) AS last_sale,
       count(DISTINCT prod_id) AS distinct_products, count(DISTINCT time_id) AS active_days
FROM sh_sales GROUP BY cust_id"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {LATEST_PRODUCTS_CTE},
per_product AS (
  SELECT p.prod_category, s.prod_id, p.prod_name,
         CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales s JOIN latest_products p ON s.prod_id = p.prod_id
  GROUP BY p.prod_category, s.prod_id, p.prod_name),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY prod_category
                                    ORDER BY total_sold DESC, prod_id) AS INTEGER) AS prod_rank
  FROM per_product)
SELECT prod_category, prod_rank, prod_id, prod_name, total_sold FROM ranked WHERE prod_rank <= 5"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH daily AS (
  SELECT CAST(time_id AS DATE) AS sale_date,
         CAST(sum(amount_sold) AS DECIMAL(20,2)) AS daily_total, count(*) AS daily_rows
  FROM sh_sales WHERE time_id IS NOT NULL GROUP BY 1)
SELECT sale_date, daily_total, daily_rows,
       CAST(sum(daily_total) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_total
FROM daily"""

CHANNEL_YEAR_OVER_YEAR_SQL = """
WITH yearly AS (
  SELECT channel_id, CAST(year(time_id) AS INTEGER) AS sale_year,
         CAST(sum(amount_sold) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales WHERE time_id IS NOT NULL GROUP BY 1, 2)
SELECT a.channel_id, a.sale_year, a.total_sold, b.total_sold AS prev_total,
       CASE WHEN b.total_sold IS NULL OR b.total_sold = 0 THEN NULL
            ELSE (CAST(a.total_sold AS DOUBLE) - CAST(b.total_sold AS DOUBLE))
                 / CAST(b.total_sold AS DOUBLE) * 100.0 END AS growth_pct
FROM yearly a LEFT JOIN yearly b
  ON a.channel_id IS NOT DISTINCT FROM b.channel_id AND b.sale_year = a.sale_year - 1"""

SALES_EXACT_DUPLICATES_SQL = """
SELECT prod_id, cust_id, time_id, channel_id, promo_id, quantity_sold, amount_sold,
       batch_id, snapshot_date, count(*) AS copies
FROM sh_sales GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_SALES_ROWS_SQL = f"""
WITH {LATEST_PRODUCTS_CTE}, {LATEST_CUSTOMERS_CTE},
flags AS (
  SELECT 'product' AS dimension, batch_id FROM sh_sales s
  WHERE prod_id IS NOT NULL AND prod_id NOT IN (SELECT prod_id FROM latest_products)
  UNION ALL
  SELECT 'customer', batch_id FROM sh_sales s
  WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM latest_customers)
  UNION ALL
  SELECT 'channel', batch_id FROM sh_sales s
  WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM sh_channels)
  UNION ALL
  SELECT 'time', batch_id FROM sh_sales s
  WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM sh_times))
SELECT dimension, batch_id, count(*) AS orphan_rows FROM flags GROUP BY ALL"""

COUNTRY_REGION_REVENUE_SQL = f"""
WITH {LATEST_CUSTOMERS_CTE}
SELECT k.country_region, k.country_name,
       CAST(sum(s.amount_sold) AS DECIMAL(20,2)) AS total_sold,
       count(DISTINCT s.cust_id) AS customers, count(*) AS sales_rows
FROM sh_sales s JOIN latest_customers c ON s.cust_id = c.cust_id
JOIN sh_countries k ON c.country_id = k.country_id
GROUP BY k.country_region, k.country_name"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT cust_id, date_trunc('month', time_id)::DATE AS month
  FROM sh_sales WHERE time_id IS NOT NULL),
tagged AS (
  SELECT cust_id, month, min(month) OVER (PARTITION BY cust_id) AS cohort FROM active),
offs AS (
  SELECT cust_id, cohort,
         CAST((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort)) AS INTEGER)
           AS month_offset
  FROM tagged),
sizes AS (SELECT cohort, count(DISTINCT cust_id) AS cohort_size FROM offs GROUP BY cohort)
SELECT strftime(o.cohort, '%Y-%m') AS cohort_month, o.month_offset, z.cohort_size,
       count(DISTINCT o.cust_id) AS active_customers,
       count(DISTINCT o.cust_id) / z.cohort_size AS retention
FROM offs o JOIN sizes z USING (cohort)
GROUP BY o.cohort, o.month_offset, z.cohort_size"""
