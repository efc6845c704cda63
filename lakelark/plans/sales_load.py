"""Loading the landed sales data into the warehouse.

Dimensions are replaced in full by their latest snapshot.  The fact grows by
high-water mark: the first batch bootstraps it, later batches append only
rows newer than the fact's greatest time (:mod:`lakelark.operators.incremental`).

The fact load is crash safe through its audit table
(:mod:`lakelark.sinks.fact_load`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelark.functions.money import exact_sum
from lakelark.operators.incremental import batch_marks, dropped_rows, with_marks
from lakelark.operators.joins import measured
from lakelark.session import new_work_dir
from lakelark.sinks.fact_load import IncrementalFact, audit_tables
from lakelark.sinks.warehouse import Warehouse
from lakelark.sources.lake import latest_snapshot_rows, read_table
from lakelark.steps import try_all

FACT = "fct_sales"
FACT_COLUMNS = ["prod_id", "cust_id", "time_id", "channel_id", "promo_id",
                "quantity_sold", "amount_sold", "batch_id"]
DIMENSIONS = {"channels": "sh_channels", "products": "sh_products",
              "customers": "sh_customers", "times": "sh_times"}


# -- dimensions ---------------------------------------------------------------
def staged_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest snapshot of a lake dimension (tables without snapshots as they stand)."""
    df = read_table(spark, root, DIMENSIONS[name])
    return latest_snapshot_rows(df) if "snapshot_date" in df.columns else df


def load_dimensions(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Stage the lake's latest dimension snapshots and replace the warehouse dimensions."""
    return load_dimensions_from(wh, {n: staged_dimension(spark, root, n) for n in DIMENSIONS})


def load_dimensions_from(wh: Warehouse, staged: dict[str, DataFrame]) -> DataFrame:
    """Stage each dimension, then replace ``main.dim_<name>`` with it.

    Exact duplicate rows are kept once; nothing else is merged.  Every table
    is tried, and the job fails afterwards if any of them failed.
    """
    wh.create_schema("staging")
    wh.create_schema("main")
    def load(name: str) -> int:
        wh.replace("staging", name, staged[name])
        return wh.replace("main", f"dim_{name}", wh.table("staging", name).dropDuplicates())

    counts = try_all("dimension load", {f"dim_{n}": lambda n=n: load(n) for n in staged})
    return wh.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# -- fact ---------------------------------------------------------------------
FACT_SCHEMA = T.StructType([
    T.StructField("prod_id", T.LongType()), T.StructField("cust_id", T.LongType()),
    T.StructField("time_id", T.TimestampNTZType()), T.StructField("channel_id", T.LongType()),
    T.StructField("promo_id", T.LongType()),
    T.StructField("quantity_sold", T.DecimalType(10, 2)),
    T.StructField("amount_sold", T.DecimalType(10, 2)),
    T.StructField("batch_id", T.LongType())])


def sales_fact(wh: Warehouse) -> IncrementalFact:
    """``main.fct_sales``, grown by ``batch_id`` on ``time_id``, with sums of each load."""
    return IncrementalFact(wh, FACT, FACT_COLUMNS, "batch_id", "time_id", FACT_SCHEMA, sums=sales_sums)


SUM_KEYS = ["prod_id", "channel_id", "time_id"]


def sales_sums(rows: DataFrame) -> DataFrame:
    """Amount sold for each product, each channel and each time; ``sum_of`` names the key of a row."""
    key = F.coalesce(*[F.when(F.grouping(k) == 0, k) for k in SUM_KEYS])
    return (rows.groupingSets([[F.col(k)] for k in SUM_KEYS], *SUM_KEYS)
            .agg(key.alias("sum_of"), exact_sum("amount_sold").alias("amount_sold")))


def load_fact(landed: DataFrame, wh: Warehouse, load_id: str | None = None) -> DataFrame:
    """Load every landed sales batch not yet loaded; returns this run's audit rows."""
    return sales_fact(wh).load(landed, load_id)


def loaded_fact(wh: Warehouse) -> DataFrame:
    """The warehouse sales fact, rows of finished loads only."""
    return sales_fact(wh).read()


def table_audit(wh: Warehouse) -> DataFrame:
    """Row counts of every warehouse table of ``main``, written to ``main.table_audit``."""
    return audit_tables(wh, sales_fact(wh))


# -- jobs over the lake tables --------------------------------------------------
def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "sales_warehouse"))


def sales_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the four warehouse dimensions with their latest snapshots; row counts."""
    return load_dimensions(spark, root, _warehouse(spark))


def sales_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse fact after loading every landed batch by high-water mark."""
    wh = _warehouse(spark)
    load_fact(read_table(spark, root, "sh_sales"), wh)
    return loaded_fact(wh)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the warehouse tables after the dimension and fact loads."""
    wh = _warehouse(spark)
    load_dimensions(spark, root, wh)
    load_fact(read_table(spark, root, "sh_sales"), wh)
    return table_audit(wh)


def pending_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Per appended batch: the fact's maximum before it, and rows appended, late or NULL."""
    return pending_counts(read_table(spark, root, "sh_sales"))


def pending_counts(landed: DataFrame) -> DataFrame:
    """Per non-bootstrap batch: rows the load appends, drops as late, or drops as NULL."""
    marks = measured(batch_marks(landed).where(F.col("mode") == "append"))
    t, tm = F.col("time_id"), F.col("target_max")
    return (with_marks(landed, marks)
            .groupBy("batch_id", "target_max")
            .agg(F.count(F.when(t > tm, 1)).alias("pending_rows"),
                 # Every dated row not appended is late; with no maximum yet
                 # (a bootstrap of NULL times) nothing can be appended.
                 F.count(F.when(t.isNotNull() & ~F.coalesce(t > tm, F.lit(False)), 1))
                 .alias("late_rows"),
                 F.count(F.when(t.isNull(), 1)).alias("null_time_rows")))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows the incremental load drops for good, with reason and lateness."""
    return dropped_rows(read_table(spark, root, "sh_sales")).select(
        *FACT_COLUMNS, "target_max", "reason", "days_late")


def late_rows_replay(spark: SparkSession, root: str) -> DataFrame:
    """The fact after all batches are loaded and the late rows that the load dropped are put back."""
    wh, landed = _warehouse(spark), read_table(spark, root, "sh_sales")
    load_fact(landed, wh)
    sales_fact(wh).replay_late(landed)
    return loaded_fact(wh)


def fact_has_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: whether the fact holds rows just before it, hence bootstrap or append."""
    return batch_marks(read_table(spark, root, "sh_sales")).select("batch_id", "has_rows", "mode")


# DuckDB statements stating what each job returns, over the lake tables.
BATCH_MARKS_CTE = """
batch_stats AS (
  SELECT batch_id, max(time_id) AS batch_max FROM sh_sales GROUP BY batch_id),
batch_marks AS (
  SELECT batch_id, pos, pos > 1 AS has_rows,
         CASE WHEN pos > 1 THEN 'append' ELSE 'bootstrap' END AS mode,
         CASE WHEN pos > 1 AND boot_max IS NOT NULL THEN prev_max END AS target_max
  FROM (SELECT batch_id, batch_max,
               row_number() OVER (ORDER BY batch_id) AS pos,
               first_value(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND UNBOUNDED FOLLOWING) AS boot_max,
               max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND 1 PRECEDING) AS prev_max
        FROM batch_stats))"""

SALES_FACT_LOAD_SQL = f"""
WITH {BATCH_MARKS_CTE}
SELECT s.prod_id, s.cust_id, s.time_id, s.channel_id, s.promo_id, s.quantity_sold,
       s.amount_sold, s.batch_id
FROM sh_sales s JOIN batch_marks m USING (batch_id)
WHERE m.mode = 'bootstrap' OR s.time_id > m.target_max"""

SALES_DIMENSION_LOAD_SQL = """
SELECT 'dim_channels' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM sh_channels))
  AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (snapshot_date)
  FROM sh_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_products)))
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (snapshot_date)
  FROM sh_customers WHERE snapshot_date = (SELECT max(snapshot_date) FROM sh_customers)))
UNION ALL SELECT 'dim_times', (SELECT count(*) FROM (SELECT DISTINCT * FROM sh_times))"""

LOAD_AUDIT_SQL = f"""
WITH {BATCH_MARKS_CTE}
SELECT 'main' AS schema_name, table_name, row_count FROM ({SALES_DIMENSION_LOAD_SQL}
UNION ALL SELECT 'fct_sales', (SELECT count(*) FROM sh_sales s JOIN batch_marks m USING (batch_id)
  WHERE m.mode = 'bootstrap' OR s.time_id > m.target_max))"""

LATE_ROWS_REPLAY_SQL = """
SELECT prod_id, cust_id, time_id, channel_id, promo_id, quantity_sold, amount_sold, batch_id FROM sh_sales
WHERE time_id IS NOT NULL OR batch_id = (SELECT min(batch_id) FROM sh_sales)"""

PENDING_ROW_COUNT_SQL = f"""
WITH {BATCH_MARKS_CTE}
SELECT s.batch_id, m.target_max,
       count(*) FILTER (WHERE s.time_id > m.target_max) AS pending_rows,
       count(*) FILTER (WHERE s.time_id IS NOT NULL
                        AND NOT coalesce(s.time_id > m.target_max, false)) AS late_rows,
       count(*) FILTER (WHERE s.time_id IS NULL) AS null_time_rows
FROM sh_sales s JOIN batch_marks m USING (batch_id)
WHERE m.mode = 'append'
GROUP BY s.batch_id, m.target_max"""

LATE_ROWS_REPORT_SQL = f"""
WITH {BATCH_MARKS_CTE}
SELECT s.prod_id, s.cust_id, s.time_id, s.channel_id, s.promo_id, s.quantity_sold,
       s.amount_sold, s.batch_id, m.target_max,
       CASE WHEN s.time_id IS NULL THEN 'null_time' ELSE 'late' END AS reason,
       CASE WHEN s.time_id IS NULL THEN NULL
            ELSE datesub('day', s.time_id, m.target_max) END AS days_late
FROM sh_sales s JOIN batch_marks m USING (batch_id)
WHERE m.mode = 'append' AND NOT coalesce(s.time_id > m.target_max, false)"""

FACT_HAS_ROWS_SQL = f"""
WITH {BATCH_MARKS_CTE}
SELECT batch_id, has_rows, mode FROM batch_marks"""
