"""Partitioned reads of a relational source over JDBC.

Dimensions are read whole; the fact is read in parallel ranges of a numeric
or time column, with the high-water-mark filter pushed into the source query.
Column names are lower-cased at this edge so the rest of the library sees
one spelling.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FETCH_SIZE = 50_000


def _lower(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None,
               fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """A source table; with a partition column and bounds it is read in parallel ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return _lower(reader.load())


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None):
    """The least and greatest value of ``column``, computed by the source."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = jdbc_table(spark, url, q, properties).first()
    return row["lo"], row["hi"]


def jdbc_source(spark: SparkSession, url: str, schema: str, properties: dict | None = None,
                fact: str = "sales", fact_partition_column: str = "time_id",
                num_partitions: int = 64) -> Callable[[str], DataFrame]:
    """A reader of the source's tables by name, for the extract jobs.

    The fact is split into ``num_partitions`` ranges of its time column;
    filters the caller adds (the high-water mark) reach the source query.
    """
    def read(name: str) -> DataFrame:
        table = f"{schema}.{name}"
        if name != fact:
            return jdbc_table(spark, url, table, properties)
        lo, hi = column_bounds(spark, url, table, fact_partition_column, properties)
        if lo is None:
            return jdbc_table(spark, url, table, properties)
        return jdbc_table(spark, url, table, properties, fact_partition_column, lo, hi,
                          num_partitions)
    return read
