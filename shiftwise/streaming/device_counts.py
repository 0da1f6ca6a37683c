"""Hourly punch counts per reader from the live feed.

Readers that were offline upload their punches late.  A punch counts when
it reaches the log no later than ``late_days`` after its own clock time;
later ones are too late to change a published hour and are dropped by an
explicit test on ``received_at``, so the result does not depend on how the
feed is cut into micro-batches.

The stream keys events by the punch's clock time (as a UTC instant of the
wall-clock value, so hour buckets are wall-clock hours whatever the session
time zone).  The watermark trails the latest clock time by ``late_days``;
because the log is read in arrival order and admitted rows are at most
``late_days`` late, no admitted punch is ever behind the watermark, while
state for hours older than it is purged.  Re-sent copies are dropped with
``dropDuplicatesWithinWatermark`` on the punch id.

Each micro-batch writes the hours it updated (update mode) under its batch
id; the current count of an hour is the one from its latest batch.  A
retried batch overwrites its own folder, and the checkpoint holds the
aggregation state, so a restart neither loses nor repeats counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions import epoch_us, from_epoch_us
from shiftwise.streaming.common import exists, punch_stream, run_available, write_batch

COUNT_COLUMNS = ["device_id", "hour", "punches"]


def admitted(raw: DataFrame, late_days: int = 14) -> DataFrame:
    """Punches that reached the log within ``late_days`` after their clock
    time (and not before it), with the event-time column ``_ev``."""
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    limit = late_days * 86_400 * 1_000_000
    return (raw.where(F.col("ts").isNotNull() & lag.between(0, limit))
            .withColumn("_ev", F.timestamp_micros(epoch_us("ts"))))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Counts per (device, wall-clock hour) of admitted, distinct punches."""
    g = events.groupBy("device_id", F.window("_ev", "1 hour").alias("_w")).agg(
        F.count("*").alias("punches"))
    return g.select("device_id", from_epoch_us(F.unix_micros("_w.start")).alias("hour"),
                    "punches")


def device_counts_batch(punches: DataFrame, late_days: int = 14) -> DataFrame:
    """The same counts over a static table, for checking and backfills."""
    p = admitted(punches, late_days).dropDuplicates(["punch_id"])
    return hourly_counts(p)


def stream_device_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         late_days: int = 14, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the count stream over everything available and returns the
    current count of every (device, hour)."""
    updates = os.path.join(out_dir, "updates")
    events = (admitted(punch_stream(spark, source, max_files_per_trigger), late_days)
              .withWatermark("_ev", f"{late_days} days")
              .dropDuplicatesWithinWatermark(["punch_id"]))
    counts = hourly_counts(events)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(handle)
                  .option("checkpointLocation", checkpoint))
    return current_counts(spark, updates)


def current_counts(spark: SparkSession, updates: str) -> DataFrame:
    """Latest count of every (device, hour) over the batches written so far."""
    if not exists(spark, updates):
        return spark.createDataFrame([], "device_id string, hour timestamp_ntz, punches bigint")
    u = spark.read.schema("device_id string, hour timestamp_ntz, punches bigint, batch_id long") \
        .parquet(updates)
    return (u.groupBy("device_id", "hour")
            .agg(F.max_by("punches", "batch_id").alias("punches"))
            .select(*COUNT_COLUMNS))
