"""Money expressions: exact sums, discount shares and growth rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(c: Column | str) -> Column:
    """Sum of a DECIMAL(10,2) money column, kept exact as DECIMAL(20,2)."""
    return F.sum(c).cast("decimal(20,2)")


def discount_pct(discounted_total: Column, total: Column) -> Column:
    """Share of ``total`` removed by the discount, times 100; NULL for a zero total."""
    return (F.lit(1.0) - F.try_divide(discounted_total.cast("double"), total.cast("double"))) * 100.0


def growth_pct(current: Column, previous: Column) -> Column:
    """Percentage change from ``previous`` to ``current`` in double arithmetic.

    NULL when there is no previous value or it is zero.
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        (cur - prev) / prev * 100.0)
