"""Bursts of repeated swipes on a live feed.

A burst is a maximal run of punches of one employee and direction in which
each punch lies at most ``debounce_s`` seconds after the previous one.  The
result must not depend on arrival order, and late punches can join or
bridge bursts already reported, so the stream keeps the deduplicated feed
in a table bucketed by (employee, direction) and, per micro-batch,
recomputes the bursts of the buckets that received punches, replacing those
bucket partitions of the burst table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import clean_id, epoch_us
from shiftwise.streaming.common import exists, punch_stream, read_batches, run_available, write_batch

BURST_COLUMNS = ["employee_id", "direction", "first_ts", "last_ts", "punch_count"]


def feed_rows(raw: DataFrame, buckets: int) -> DataFrame:
    """Cleaned feed rows: badge trimmed and upper-cased, null badges or clock
    values dropped, null direction as 0, one row per punch id."""
    p = (raw.select("punch_id", clean_id("employee_id").alias("employee_id"), "ts",
                    F.coalesce(F.col("direction"), F.lit(0)).alias("direction"))
         .where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull())
         .dropDuplicates(["punch_id"]))
    return p.withColumn("bucket", F.pmod(F.xxhash64("employee_id", "direction"), F.lit(buckets))
                        .cast("int"))


def bursts(feed: DataFrame, params: Params = Params()) -> DataFrame:
    """Bursts of a set of punches (one row per punch id).

    Gaps are found with a window per (employee, direction, day), which
    bounds a window group by one day of one badge; a burst that continues
    from earlier days takes its start from the latest burst start of the
    previous days, found on per-day summaries.
    """
    gap = params.debounce_s * 1_000_000
    keys = ["employee_id", "direction"]
    p = feed.withColumn("_d", F.to_date("ts")).withColumn("_us", epoch_us("ts"))
    w = Window.partitionBy(*keys, "_d").orderBy("_us", "punch_id")
    p = p.withColumn("_prev", F.lag("_us").over(w))
    last = (p.groupBy(*keys, "_d").agg(F.max("_us").alias("_last"))
            .withColumn("_d", F.date_add("_d", 1)))
    p = p.join(last, [*keys, "_d"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_last"))
    p = p.withColumn("_start", F.when(prev.isNull() | (F.col("_us") - prev > gap), F.col("_us")))
    p = p.withColumn("_s", F.last("_start", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    days = p.groupBy(*keys, "_d").agg(F.max("_start").alias("_day_start"))
    wd = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carried", F.last("_day_start", ignorenulls=True).over(wd))
    p = p.join(days.select(*keys, "_d", "_carried"), [*keys, "_d"], "left")
    p = p.withColumn("_burst", F.coalesce("_s", "_carried"))
    return (p.groupBy(*keys, "_burst")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.countDistinct("punch_id").alias("punch_count"))
            .select(*BURST_COLUMNS))


def stream_debounce(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    params: Params = Params(), buckets: int = 64,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the burst stream over everything available; returns the bursts."""
    feed_path = os.path.join(out_dir, "feed")
    burst_path = os.path.join(out_dir, "bursts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = feed_rows(batch, buckets)
        prior = read_batches(spark, feed_path, new.schema, before=batch_id)
        if prior is not None:
            new = new.join(prior.select("bucket", "punch_id"), ["bucket", "punch_id"], "left_anti")
        write_batch(new, feed_path, batch_id, ["bucket"])
        feed = read_batches(spark, feed_path, new.schema)
        mine = (spark.read.schema(new.schema).parquet(os.path.join(feed_path, f"batch_id={batch_id}"))
                .select("bucket").distinct())
        affected = feed.join(mine, "bucket", "left_semi")
        out = bursts(affected, params).withColumn(
            "bucket", F.pmod(F.xxhash64("employee_id", "direction"), F.lit(buckets)).cast("int"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(burst_path))

    stream = punch_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    if not exists(spark, burst_path):
        return spark.createDataFrame([], "employee_id string, direction int, first_ts timestamp_ntz, "
                                         "last_ts timestamp_ntz, punch_count bigint")
    return spark.read.parquet(burst_path).select(*BURST_COLUMNS)
