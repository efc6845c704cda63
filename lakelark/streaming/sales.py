"""Streaming jobs over landed sales batches: exactly-once append and daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakelark.functions.dates import utc_instant
from lakelark.functions.money import exact_sum
from lakelark.streaming.starting import own_session, start_with, state_settings

# Late rows: a row older than the greatest time of earlier batches minus this
# delay is dropped.  Spark drops rows at or below its watermark, kept in
# milliseconds, so one millisecond more keeps rows exactly at the boundary.
LATE_DELAY = "3 days 1 millisecond"

#: Batches that a task appends to side by side.  Only a task that meets more of them in one
#: micro-batch has to sort its rows by batch.
OPEN_BATCHES = 4


def sales_stream(spark: SparkSession, landing_dir: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed sales batches as a stream (new files of the landing folder).

    ``max_files_per_trigger`` caps a micro-batch, e.g. for a long backfill.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_append(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                 schema, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every newly landed row to a Parquet table partitioned by batch.

    The file sink commits each micro-batch through its metadata log together
    with the checkpoint, so a restart neither loses nor repeats a batch.
    """
    session = own_session(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_BATCHES)})
    writer = (sales_stream(session, landing_dir, schema, max_files_per_trigger)
              .writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .partitionBy("batch_id").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target_dir)


def read_appended(spark: SparkSession, target_dir: str) -> DataFrame:
    """The appended table as its sink log vouches for it."""
    return spark.read.parquet(target_dir)


def start_daily_revenue(spark: SparkSession, landing_dir: str, updates_dir: str,
                        checkpoint_dir: str, schema, available_now: bool = True) -> StreamingQuery:
    """Per-day revenue of landed sales with an event-time watermark on ``time_id``.

    The state is keyed by the sale time (the watermarked column), so late rows
    are dropped row by row and state older than the watermark is evicted.
    Each micro-batch's updated keys are written under their epoch id
    (idempotent on retry); :func:`read_daily_revenue` keeps each key's newest
    value and rolls the keys up to days.
    """
    per_time = (sales_stream(spark, landing_dir, schema)
                .where(F.col("time_id").isNotNull())
                .withColumn("event_time", utc_instant(F.col("time_id")))
                .withWatermark("event_time", LATE_DELAY)
                .groupBy("event_time", "time_id")
                .agg(exact_sum("amount_sold").alias("total_sold"),
                     F.count(F.lit(1)).alias("sales_rows")))

    def write_updates(batch: DataFrame, epoch_id: int) -> None:
        (batch.drop("event_time").withColumn("epoch_id", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(updates_dir))

    writer = (per_time.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_updates))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with(spark, writer, state_settings(spark))


def read_daily_revenue(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Final per-day totals from the update log: each key's newest value, rolled up."""
    updates = spark.read.parquet(updates_dir)
    latest = (updates.groupBy("time_id")
              .agg(F.max_by(F.struct("total_sold", "sales_rows"), "epoch_id").alias("v")))
    return (latest.groupBy(F.to_date("time_id").alias("sale_date"))
            .agg(exact_sum("v.total_sold").alias("total_sold"),
                 F.sum("v.sales_rows").cast("bigint").alias("sales_rows")))
