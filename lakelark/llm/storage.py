"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a result once to shared storage and read it from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
