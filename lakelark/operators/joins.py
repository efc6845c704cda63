"""Joins with small sides whose size Spark can't foresee."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakelark.session import new_work_dir


def measured(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back, so that Spark joins it by its true size.

    For the result of an aggregation Spark assumes about the size of what was aggregated, and would
    shuffle a whole fact to join it with a few rows.
    """
    path = new_work_dir(df.sparkSession, "join-side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_without_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no row in ``parent``.

    Only the distinct keys of the child are held against the parent; the usually few keys
    without a parent are then joined back to the child rows.
    """
    keys = child.where(child[key].isNotNull()).select(key).distinct()
    parents = parent.select(parent[parent_key].alias(key)).distinct()
    return child.join(measured(keys.join(parents, key, "left_anti")), key, "left_semi")
