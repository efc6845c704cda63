"""Data-quality checks: each returns the violating rows; a check passes when empty.

A suite counts the violations of many checks in one Spark job (a union of
per-check aggregates), so every check is evaluated even when others fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelark.operators.joins import rows_without_parent


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Each non-NULL value of ``column`` that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` value of ``parent``."""
    return rows_without_parent(child, column, parent, field)


@dataclass(frozen=True)
class Check:
    """One declared check of a model column, with a one-row count of its failures."""

    model: str
    column: str
    check: str
    failures: DataFrame


def not_null(model: str, df: DataFrame, column: str) -> Check:
    return Check(model, column, "not_null", not_null_violations(df, column).agg(
        F.count(F.lit(1)).alias("failures")))


def unique(model: str, df: DataFrame, column: str) -> Check:
    return Check(model, column, "unique", unique_violations(df, column).agg(
        F.count(F.lit(1)).alias("failures")))


def relationships(model: str, df: DataFrame, column: str, parent: DataFrame, field: str) -> Check:
    """Child rows without a parent, counted from per-key row counts in one pass."""
    per_key = (df.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("n")))
    parents = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(column)).distinct()
    orphans = per_key.join(parents, column, "left_anti")
    return Check(model, column, "relationships", orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")))


def run_suite(checks: list[Check]) -> DataFrame:
    """One row per check: model, column_name, check_name and its failure count."""
    parts = [c.failures.select(F.lit(c.model).alias("model"),
                               F.lit(c.column).alias("column_name"),
                               F.lit(c.check).alias("check_name"), "failures")
             for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
