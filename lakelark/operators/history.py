"""Snapshot history operators: diffs, type-2 history merges and keyed upserts.

All comparisons of "the other columns" use struct equality, under which NULL
fields compare equal, so a NULL that stays NULL is not a change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelark.operators.joins import measured


def snapshot_days(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Distinct snapshot days with their position and the next day (one row per day)."""
    w = Window.orderBy(date_col)
    return (snapshots.select(date_col).distinct()
            .withColumn("day_pos", F.row_number().over(w))
            .withColumn("next_day", F.lead(date_col).over(w)))


def value_struct(df: DataFrame, key: str, date_col: str = "snapshot_date") -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in (key, date_col)])


def snapshot_changes(snapshots: DataFrame, key: str,
                     date_col: str = "snapshot_date") -> DataFrame:
    """Keys added, removed or changed between consecutive snapshot days.

    One window per key, ordered by day position: a key absent on the previous
    day is 'added', a key absent on the next day is 'removed' there, and a key
    whose values differ from the previous day is 'changed'.  Each key's window
    holds at most one row per snapshot day.
    """
    rows = snapshots.dropDuplicates()
    days = measured(snapshot_days(rows, date_col))
    vals = value_struct(rows, key, date_col)
    tagged = rows.select(key, date_col, vals.alias("v")).join(days, date_col)
    w = Window.partitionBy(key).orderBy("day_pos")
    tagged = (tagged.withColumn("prev_pos", F.lag("day_pos").over(w))
              .withColumn("prev_v", F.lag("v").over(w))
              .withColumn("next_pos", F.lead("day_pos").over(w)))
    added = tagged.where((F.col("day_pos") > 1) &
                         (F.col("prev_pos").isNull() | (F.col("prev_pos") != F.col("day_pos") - 1)))
    changed = tagged.where((F.col("prev_pos") == F.col("day_pos") - 1) & (F.col("v") != F.col("prev_v")))
    removed = tagged.where(F.col("next_day").isNotNull() &
                           (F.col("next_pos").isNull() | (F.col("next_pos") != F.col("day_pos") + 1)))
    return (added.select(key, date_col, F.lit("added").alias("change"))
            .unionByName(changed.select(key, date_col, F.lit("changed").alias("change")))
            .unionByName(removed.select(key, F.col("next_day").alias(date_col),
                                        F.lit("removed").alias("change"))))


def scd2_step(current: DataFrame | None, snapshot: DataFrame, day: _dt.date,
              key: str) -> tuple[DataFrame | None, DataFrame]:
    """Merge one snapshot (without its date column) into the open versions.

    ``current`` holds the open versions (``valid_to`` NULL).  Returns the
    versions closed at ``day`` -- keys missing from the snapshot or whose
    values changed -- and the new open versions.  Closed versions never
    change again, so a history store only appends them; each day's work is
    proportional to the open versions, not to the whole history.
    """
    cols = [c for c in snapshot.columns if c != key]
    snap = snapshot.dropDuplicates().select(key, F.struct(*cols).alias("v"))
    if current is None:
        return None, snap.select(key, "v", F.lit(day).alias("valid_from"),
                                 F.lit(None).cast("date").alias("valid_to"))
    j = current.alias("h").join(snap.alias("s"), key, "full_outer")
    same = F.col("h.v") == F.col("s.v")
    closed = j.where(F.col("h.v").isNotNull() & (F.col("s.v").isNull() | ~same)).select(
        key, F.col("h.v").alias("v"), "h.valid_from", F.lit(day).alias("valid_to"))
    keep = j.where(F.col("h.v").isNotNull() & F.col("s.v").isNotNull() & same).select(
        key, F.col("h.v").alias("v"), "h.valid_from", "h.valid_to")
    opened = j.where(F.col("s.v").isNotNull() & (F.col("h.v").isNull() | ~same)).select(
        key, F.col("s.v").alias("v"), F.lit(day).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"))
    return closed, keep.unionByName(opened)


def scd2_rows(history: DataFrame, key: str) -> DataFrame:
    """Flatten a history to the key, its value columns and the validity columns."""
    return history.select(key, "v.*", "valid_from", "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def upsert_snapshot(dim: DataFrame | None, snapshot: DataFrame, day: _dt.date,
                    key: str) -> DataFrame:
    """Upsert one snapshot into a keyed dimension that never deletes.

    The state keeps each key's current values ``v``, the days it was first
    and last seen, and the set of distinct value sets it has had.  A day
    older than a key's last sighting does not overwrite its values, so a
    rerun of a day changes nothing.
    """
    cols = [c for c in snapshot.columns if c != key]
    snap = snapshot.dropDuplicates().select(key, F.struct(*cols).alias("v"))
    d = F.lit(day)
    if dim is None:
        return snap.select(key, "v", d.alias("first_seen"), d.alias("last_seen"),
                           F.array("v").alias("seen"))
    j = dim.alias("t").join(snap.alias("s"), key, "full_outer")
    newer = F.col("s.v").isNotNull() & (F.col("t.v").isNull() | (F.col("t.last_seen") <= d))
    return j.select(
        key,
        F.when(newer, F.col("s.v")).otherwise(F.col("t.v")).alias("v"),
        F.when(F.col("t.v").isNull(), d).when(F.col("s.v").isNull(), F.col("t.first_seen"))
         .otherwise(F.least(F.col("t.first_seen"), d)).alias("first_seen"),
        F.when(F.col("t.v").isNull(), d).when(F.col("s.v").isNull(), F.col("t.last_seen"))
         .otherwise(F.greatest(F.col("t.last_seen"), d)).alias("last_seen"),
        F.when(F.col("t.v").isNull(), F.array("s.v"))
         .when(F.col("s.v").isNull(), F.col("t.seen"))
         .otherwise(F.array_union("t.seen", F.array("s.v"))).alias("seen"))
