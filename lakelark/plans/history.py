"""History of the sales source's snapshot dimensions.

Each landed snapshot is merged into the stored state by one distributed join.  The state after
a day is kept as that day's snapshot in a lake, so a day that is merged again, or was
stopped midway, starts from the day before and gives the same result.  Versions that a day
closes never change again; they are stored once, under that day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.operators.history import scd2_rows, scd2_step, snapshot_changes, upsert_snapshot
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.sources.lake import read_table


def _days(snapshots: DataFrame) -> list[_dt.date]:
    """The distinct snapshot days in order (one value per landing day)."""
    return [r[0] for r in snapshots.select("snapshot_date").distinct()
            .orderBy("snapshot_date").collect()]


def _state_before(lake: Lake, table: str, day: _dt.date) -> DataFrame | None:
    """The stored state that ``day`` is merged into, or None for the first day.

    Days must come in order; only the newest one can be merged again.
    """
    if not lake.has_table(table):
        return None
    days = _days(lake.snapshots(table))
    if day < days[-1]:
        raise ValueError(f"{table} holds {days[-1]} already; {day} can't be merged any more")
    earlier = [d for d in days if d < day]
    return lake.snapshots(table).where(F.col("snapshot_date") == earlier[-1]).drop("snapshot_date") if earlier else None


def merge_customer_day(lake: Lake, snapshot: DataFrame, day: _dt.date) -> None:
    """Merge one day's customers (without its date) into the stored type-2 history."""
    closed, current = scd2_step(_state_before(lake, "open_versions", day), snapshot, day, "cust_id")
    if closed is not None:
        lake.write_snapshot(closed, "closed_versions", day)
    lake.write_snapshot(current, "open_versions", day)


def customer_history(lake: Lake) -> DataFrame:
    """All versions: those closed up to the newest merged day, and those open after it."""
    current = lake.latest_snapshot("open_versions")
    if lake.has_table("closed_versions"):
        newest = lake.snapshots("open_versions").select(F.max("snapshot_date")).scalar()
        current = lake.snapshots("closed_versions").where(F.col("snapshot_date") <= newest).unionByName(current)
    return scd2_rows(current, "cust_id")


def merge_product_day(lake: Lake, snapshot: DataFrame, day: _dt.date) -> None:
    """Merge one day's products (without its date) into the stored keyed dimension."""
    lake.write_snapshot(upsert_snapshot(_state_before(lake, "product_dimension", day), snapshot, day, "prod_id"),
                        "product_dimension", day)


def merged_products(lake: Lake) -> DataFrame:
    """Every product ever seen, with its newest values."""
    return lake.latest_snapshot("product_dimension").select(
        "prod_id", "v.*", "first_seen", "last_seen", F.size("seen").cast("bigint").alias("versions"),
        (F.col("last_seen") == F.col("snapshot_date")).alias("is_active"))


def product_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products added, removed or changed between consecutive product snapshots."""
    return snapshot_changes(read_table(spark, root, "sh_products"), "prod_id")


def _merged(spark: SparkSession, root: str, table: str, merge) -> Lake:
    snapshots = read_table(spark, root, table)
    lake = Lake(spark, new_work_dir(spark, "history_lake"), new=True)
    for day in _days(snapshots):
        merge(lake, snapshots.where(F.col("snapshot_date") == day).drop("snapshot_date"), day)
    return lake


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history: one row per version with its validity days."""
    return customer_history(_merged(spark, root, "sh_customers", merge_customer_day))


def product_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keyed product dimension after upserting every snapshot in day order."""
    return merged_products(_merged(spark, root, "sh_products", merge_product_day))


# DuckDB statements stating what each job returns, over the lake tables.
PRODUCT_SNAPSHOT_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sh_products),
days AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
         FROM (SELECT DISTINCT snapshot_date FROM r)),
cur AS (SELECT r.*, days.p FROM r JOIN days ON r.snapshot_date = days.d)
SELECT c.prod_id, c.snapshot_date, 'added' AS change FROM cur c
WHERE c.p IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM r WHERE r.prod_id = c.prod_id AND r.snapshot_date = c.p)
UNION ALL
SELECT o.prod_id, days.d, 'removed' FROM r o JOIN days ON o.snapshot_date = days.p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.prod_id = o.prod_id AND r.snapshot_date = days.d)
UNION ALL
SELECT c.prod_id, c.snapshot_date, 'changed' FROM cur c JOIN r o
  ON o.prod_id = c.prod_id AND o.snapshot_date = c.p
WHERE (c.prod_name, c.prod_desc, c.prod_subcategory, c.prod_category, c.prod_category_desc,
       c.prod_status, c.prod_list_price, c.prod_min_price, c.prod_eff_from, c.prod_eff_to)
      IS DISTINCT FROM
      (o.prod_name, o.prod_desc, o.prod_subcategory, o.prod_category, o.prod_category_desc,
       o.prod_status, o.prod_list_price, o.prod_min_price, o.prod_eff_from, o.prod_eff_to)"""

CUSTOMER_COLUMNS = ("cust_first_name, cust_last_name, cust_gender, cust_year_of_birth, "
                    "cust_marital_status, cust_street_address, cust_postal_code, cust_city, "
                    "cust_state_province, country_id, cust_main_phone_number, "
                    "cust_income_level, cust_credit_limit, cust_email")

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sh_customers),
days AS (SELECT snapshot_date AS d, row_number() OVER (ORDER BY snapshot_date) AS pos,
                lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
         FROM (SELECT DISTINCT snapshot_date FROM r)),
t AS (SELECT r.*, days.pos, days.nxt, row({CUSTOMER_COLUMNS}) AS v FROM r
      JOIN days ON r.snapshot_date = days.d),
s AS (SELECT *, CASE WHEN lag(pos) OVER w = pos - 1 AND lag(v) OVER w IS NOT DISTINCT FROM v
                     THEN 0 ELSE 1 END AS starts
      FROM t WINDOW w AS (PARTITION BY cust_id ORDER BY pos)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY cust_id ORDER BY pos) AS version FROM s)
SELECT v.cust_id, {', '.join('v.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))},
       v.valid_from, days.nxt AS valid_to, days.nxt IS NULL AS is_current
FROM (SELECT cust_id, {CUSTOMER_COLUMNS}, min(snapshot_date) AS valid_from, max(pos) AS last_pos
      FROM g GROUP BY cust_id, version, {CUSTOMER_COLUMNS}) v
JOIN days ON days.pos = v.last_pos"""

PRODUCT_COLUMNS = ("prod_name, prod_desc, prod_subcategory, prod_category, prod_category_desc, "
                   "prod_status, prod_list_price, prod_min_price, prod_eff_from, prod_eff_to")

PRODUCT_DIMENSION_MERGE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sh_products),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prod_id
                                                      ORDER BY snapshot_date DESC) AS rn FROM r)
           WHERE rn = 1),
agg AS (SELECT prod_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
               count(DISTINCT row({PRODUCT_COLUMNS})) AS versions FROM r GROUP BY prod_id)
SELECT l.prod_id, {', '.join('l.' + c.strip() for c in PRODUCT_COLUMNS.split(','))},
       a.first_seen, a.last_seen, a.versions,
       a.last_seen = (SELECT max(snapshot_date) FROM sh_products) AS is_active
FROM latest l JOIN agg a USING (prod_id)"""
