"""Reading lake tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lake table by name; columns and filters are pruned at the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the greatest snapshot day, as a lazy scalar subquery.

    The maximum is planned as a subquery of the same plan, so on a table
    partitioned by the snapshot day it prunes partitions at run time and on a
    flat file it reads the one date column.
    """
    newest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)


def latest_snapshot_rows(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """The latest snapshot without its date column, repeated copies kept."""
    return latest_snapshot(df, date_col).drop(date_col)


def latest_dimension(df: DataFrame, columns: list[str] | None = None,
                     date_col: str = "snapshot_date") -> DataFrame:
    """The latest snapshot with exact duplicate rows kept once.

    With ``columns``, only those columns are read and deduplicated.  For a
    snapshot whose rows sharing a key are copies of each other, this gives
    the same join partners as deduplicating whole rows, while the scan reads
    only the named columns.
    """
    rows = latest_snapshot_rows(df, date_col)
    return (rows.select(*columns) if columns else rows).dropDuplicates()
