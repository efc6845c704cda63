"""The landing lake: dated snapshots, numbered fact batches and the watermark table.

Layout under a lake root::

    <root>/<table>/snapshot_date=YYYY-MM-DD/   dimension snapshots
    <root>/<table>/batch_id=N/                 fact batches
    <root>/_control/watermarks/                one row per recorded high-water mark
    <root>/_control/rewrites/                  where a snapshot lies while it is rewritten

Snapshots and batches are written with dynamic partition overwrite, so a
same-day rerun (or a retried batch) replaces exactly its own partition and
leaves the others alone.

Erasing rows rewrites stored snapshots.  The rows that stay are first written aside;
then one small file tells readers to take the affected days from there, all at once;
then the days' own partitions are replaced and readers go back to them.  Wherever that
stops, every other row can be read, and the next run carries on.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelark.session import has_files

WATERMARK_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("landed_on", T.DateType(), True),
    T.StructField("batch_max", T.TimestampNTZType(), True),
    T.StructField("last_extracted", T.TimestampNTZType(), True),
])

#: ``folder`` is null once the day's own partition holds its rows again.
REWRITE_SCHEMA = "table_name string, step long, snapshot_date date, folder string"


class Lake:
    """A lake rooted at ``root``; every path it writes is below that folder."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new`` marks a folder this run has just created, holding nothing yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.new = new
        # Tables this object has written; a lake opened over an existing
        # folder probes the folder for the others.
        self.landed: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- snapshots -------------------------------------------------------
    def write_snapshot(self, df: DataFrame, table: str, day: _dt.date) -> int:
        """Land ``df`` as the snapshot of ``table`` for ``day``; returns rows landed."""
        obs = Observation(f"snapshot_{table}")
        # The constant comes last, so that Spark sees it and does not sort the rows by it.
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
           .withColumn("snapshot_date", F.lit(day))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("snapshot_date").parquet(self.path(table)))
        if day in self._rewritten(table):
            self._point(table, {day: None})
        rows = int(obs.get.get("rows", 0))
        if rows:
            self.landed.add(table)
        return rows

    def has_table(self, table: str) -> bool:
        if self.new or table in self.landed:
            return table in self.landed
        return has_files(self.spark, self.path(table))

    def snapshots(self, table: str) -> DataFrame:
        """Every snapshot of ``table`` as one bag, with its ``snapshot_date``."""
        rows = self.spark.read.parquet(self.path(table))
        aside = self._rewritten(table)
        if not aside:
            return rows
        parts = [rows.where(~F.col("snapshot_date").isin(list(aside)))]
        parts += [self._aside(folder, days) for folder, days in _by_folder(aside).items()]
        return reduce(DataFrame.unionByName, parts)

    def latest_snapshot(self, table: str) -> DataFrame:
        """The newest snapshot by partition value; raises when there is none."""
        if not self.has_table(table):
            raise FileNotFoundError(f"no snapshot of {table} under {self.root}")
        df = self.snapshots(table)
        newest = df.select(F.max("snapshot_date")).scalar()
        return df.where(F.col("snapshot_date") == newest)

    # -- erasing -----------------------------------------------------------
    def _rewritten(self, table: str) -> dict[_dt.date, str]:
        """Days whose rows lie aside just now, with the folder (none, unless a rewrite stopped)."""
        if not self.has_table("_control/rewrites"):
            return {}
        steps = (self.spark.read.schema(REWRITE_SCHEMA).parquet(self.path("_control/rewrites"))
                 .where(F.col("table_name") == table))
        last = steps.groupBy("snapshot_date").agg(F.max_by("folder", "step").alias("folder"))
        return {r.snapshot_date: r.folder for r in last.where("folder is not null").collect()}

    def _point(self, table: str, folders: dict[_dt.date, str | None]) -> None:
        """Tell readers where to find some days, in one file and so in one step."""
        rows = [(table, time.time_ns(), day, folder) for day, folder in folders.items()]
        self.spark.createDataFrame(rows, REWRITE_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("_control/rewrites"))
        self.landed.add("_control/rewrites")

    def _aside(self, folder: str, days: list[_dt.date]) -> DataFrame:
        return self.spark.read.parquet(self.path(folder)).where(F.col("snapshot_date").isin(days))

    def erase(self, table: str, key: str, gone: DataFrame) -> list[_dt.date]:
        """Remove all rows whose ``key`` is in ``gone`` from every snapshot of ``table``.

        Only days that hold such rows are rewritten; they are returned.  A day left
        without rows stays as an empty snapshot.  Rows without a key stay.  Erasing again changes
        nothing, and finishes what an earlier, stopped run began.
        """
        self.finish_rewrites(table)
        rows, gone = self.snapshots(table), gone.select(key).distinct()
        days = [r[0] for r in rows.join(gone, key, "left_semi").select("snapshot_date").distinct().collect()]
        if days:
            folder = f"_rewrites/{table}-{uuid.uuid4().hex[:12]}"
            (rows.where(F.col("snapshot_date").isin(days)).join(gone, key, "left_anti").select(rows.columns)
             .write.parquet(self.path(folder)))
            self._point(table, {day: folder for day in days})
            self.finish_rewrites(table)
        return sorted(days)

    def finish_rewrites(self, table: str) -> None:
        """Put days that lie aside back into their own partitions, and empty the folder aside."""
        for folder, days in _by_folder(self._rewritten(table)).items():
            rows = self._aside(folder, days)
            for day in days:
                (rows.where(F.col("snapshot_date") == day).drop("snapshot_date")
                 .write.mode("overwrite").parquet(f"{self.path(table)}/snapshot_date={day}"))
            self._point(table, dict.fromkeys(days))
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.path(folder))

    # -- fact batches ----------------------------------------------------
    def write_batch(self, df: DataFrame, table: str, batch_id: int,
                    landed_on: _dt.date | None = None, time_col: str | None = None) -> dict:
        """Land ``df`` as batch ``batch_id`` of ``table``.

        Returns the row count and, with ``time_col``, the batch's greatest
        non-NULL time, both observed during the write (one pass).
        """
        obs = Observation(f"batch_{table}_{batch_id}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if time_col:
            metrics.append(F.max(time_col).alias("max_time"))
        # The constants come last, so that Spark sees them and does not sort the rows by them.
        out = df.observe(obs, *metrics).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if landed_on is not None:
            out = out.withColumn("snapshot_date", F.lit(landed_on))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(self.path(table)))
        self.landed.add(table)
        return dict(obs.get)

    def batches(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    # -- watermarks ------------------------------------------------------
    def record_watermark(self, source: str, table: str, batch_id: int,
                         last_extracted: _dt.datetime | None, landed_on: _dt.date | None = None,
                         batch_max: _dt.datetime | None = None) -> None:
        """Append one high-water mark; called only after its batch is written."""
        row = self.spark.createDataFrame(
            [(source, table, int(batch_id), landed_on, batch_max, last_extracted)],
            WATERMARK_SCHEMA)
        row.write.mode("append").parquet(self.path("_control/watermarks"))
        self.landed.add("_control/watermarks")

    def append_watermarks(self, marks: DataFrame) -> None:
        """Append many high-water marks computed by a Spark job."""
        marks.select(*[F.col(f.name).cast(f.dataType) for f in WATERMARK_SCHEMA.fields]) \
            .write.mode("append").parquet(self.path("_control/watermarks"))
        self.landed.add("_control/watermarks")

    def watermarks(self) -> DataFrame:
        if not self.has_table("_control/watermarks"):
            return self.spark.createDataFrame([], WATERMARK_SCHEMA)
        return self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.path("_control/watermarks"))

    def read_watermark(self, source: str, table: str):
        """The stored mark of (source, table) and its batch id, or (None, None)."""
        row = (self.watermarks()
               .where((F.col("source") == source) & (F.col("table_name") == table))
               .orderBy(F.col("batch_id").desc()).select("last_extracted", "batch_id")
               .limit(1).collect())
        return (row[0][0], row[0][1]) if row else (None, None)


def _by_folder(days: dict[_dt.date, str]) -> dict[str, list[_dt.date]]:
    folders: dict[str, list[_dt.date]] = {}
    for day, folder in days.items():
        folders.setdefault(folder, []).append(day)
    return folders
