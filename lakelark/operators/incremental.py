"""The high-water-mark load rule, computed for many batches in one pass.

A fact is loaded batch by batch in ascending batch order.  While it is
missing or empty a batch is loaded in full (the bootstrap); afterwards a
batch contributes only rows whose time is strictly greater than the fact's
greatest time just before it.  Equal, older and NULL-time rows are dropped.

Because every appended row lies above the current maximum, the maximum
before batch k is simply the running maximum of all earlier batch maxima --
unless the bootstrap left the fact with only NULL times, in which case the
maximum stays NULL and nothing is ever appended.  That closed form lets one
aggregation (one row per batch) plus a join decide every row of
every pending batch, instead of one job per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelark.functions.dates import ntz_literal, utc_instant
from lakelark.operators.joins import measured


def batch_marks(landed: DataFrame, prior_has_rows: bool = False, prior_max=None,
                batch_col: str = "batch_id", time_col: str = "time_id") -> DataFrame:
    """One row per batch: what the fact looks like just before it is loaded.

    Columns: batch id, ``batch_max`` (greatest non-NULL time of the batch),
    ``batch_rows``, ``landed_on`` (greatest snapshot day, if the input has
    one), ``has_rows`` (the fact holds rows before this batch), ``mode``
    ('bootstrap' or 'append') and ``target_max`` (the fact's greatest time
    before this batch; NULL at a bootstrap).  ``prior_has_rows`` and
    ``prior_max`` describe a fact that already exists.
    """
    aggs = [F.max(time_col).alias("batch_max"), F.count(F.lit(1)).alias("batch_rows")]
    if "snapshot_date" in landed.columns:
        aggs.append(F.max("snapshot_date").alias("landed_on"))
    per_batch = landed.groupBy(batch_col).agg(*aggs)

    # One row per batch: this window sees a handful of rows per day of loads.
    ordered = Window.orderBy(batch_col)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_max = F.max("batch_max").over(earlier)
    position = F.row_number().over(ordered)

    if prior_has_rows:
        base_is_null = F.lit(prior_max is None)
        has_rows = F.lit(True)
        time_type = landed.schema[time_col].dataType
        prior = (ntz_literal(prior_max) if isinstance(time_type, T.TimestampNTZType)
                 else F.lit(prior_max).cast(time_type))
        target = F.greatest(prior, prev_max)
    else:
        boot_max = F.first("batch_max", ignorenulls=False).over(everything)
        base_is_null = boot_max.isNull()
        has_rows = position > 1
        target = prev_max
    target_max = F.when(~has_rows | base_is_null, F.lit(None)).otherwise(target)
    return (per_batch
            .withColumn("has_rows", has_rows)
            .withColumn("mode", F.when(F.col("has_rows"), "append").otherwise("bootstrap"))
            .withColumn("target_max", target_max.cast(landed.schema[time_col].dataType)))


def keep_condition(time_col: str = "time_id") -> Column:
    """Rows the load keeps once joined with :func:`batch_marks`."""
    return (F.col("mode") == "bootstrap") | (F.col(time_col) > F.col("target_max"))


def with_marks(landed: DataFrame, marks: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Attach each row's batch decision; the marks table has one row per batch."""
    return landed.join(marks.select(batch_col, "mode", "target_max"), batch_col)


def loaded_rows(landed: DataFrame, prior_has_rows: bool = False, prior_max=None,
                batch_col: str = "batch_id", time_col: str = "time_id") -> DataFrame:
    """The rows of ``landed`` that the load appends, with their original columns."""
    marks = measured(batch_marks(landed, prior_has_rows, prior_max, batch_col, time_col))
    return (with_marks(landed, marks, batch_col)
            .where(keep_condition(time_col))
            .select(*landed.columns))


def dropped_rows(landed: DataFrame, batch_col: str = "batch_id",
                 time_col: str = "time_id") -> DataFrame:
    """Rows of non-bootstrap batches that the load drops for good, with the reason."""
    marks = measured(batch_marks(landed, batch_col=batch_col, time_col=time_col))
    t = F.col(time_col)
    return (with_marks(landed, marks, batch_col)
            .where((F.col("mode") == "append") & ~F.coalesce(t > F.col("target_max"), F.lit(False)))
            .withColumn("reason", F.when(t.isNull(), "null_time").otherwise("late"))
            .withColumn("days_late", F.when(
                t.isNull(), F.lit(None)).otherwise(
                F.floor((F.unix_seconds(utc_instant(F.col("target_max")))
                         - F.unix_seconds(utc_instant(t))) / 86_400)).cast("bigint")))
