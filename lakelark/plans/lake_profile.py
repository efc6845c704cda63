"""Profile of the lake tables: row counts with each column's name and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.sources.lake import read_table

LAKE_TABLES = ["sh_channels", "sh_countries", "sh_times", "sh_products", "sh_customers",
               "sh_sales", "shop_pages"]


def profile_tables(spark: SparkSession, root: str, tables: list[str] = LAKE_TABLES) -> DataFrame:
    """One row per (table, column): total rows, 1-based position, name and SQL type.

    Row counts come from one job (a union of per-table counts); names and
    types come from the tables' schemas.
    """
    frames = {t: read_table(spark, root, t) for t in tables}
    counts = None
    for t, df in frames.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    columns = spark.createDataFrame(
        [(t, i + 1, f.name, f.dataType.simpleString())
         for t, df in frames.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, ordinal int, column_name string, data_type string")
    return columns.join(F.broadcast(counts), "table_name").select(
        "table_name", "row_count", "ordinal", "column_name", "data_type")


def lake_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every lake table of the sales and shop sources."""
    return profile_tables(spark, root)


# DuckDB statement stating what the profile returns (type names mapped to Spark's).
LAKE_PROFILE_SQL = "WITH counts AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LAKE_TABLES) + """)
SELECT c.table_name, n.row_count, CAST(c.ordinal_position AS INTEGER) AS ordinal,
       c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(c.data_type) END AS data_type
FROM information_schema.columns c JOIN counts n ON c.table_name = n.table_name"""
