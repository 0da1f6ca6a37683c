"""Daily attendance kept current from the live punch feed.

A punch can change its own day and, before dawn, the previous day's night
shift, so each micro-batch marks those two days of every new punch as
dirty, drops locked ones, and reruns the detector for the employees of those
days with the punches stored so far; the results merge into the stored roster
and attendance (``plans.runs``), which protect hand-fixed, frozen and
approved values.  Finality comes from locks, not from a watermark: a punch
arriving weeks late still reopens its day unless the day is locked.

New punches are stored per batch (partitioned by date) after dropping
copies already stored by earlier batches, so a retried batch replaces its
own folder and a restart from the checkpoint neither loses nor repeats a
punch.  The detector reads only the stored dates around the dirty days and
only the dirty employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import sinks
from shiftwise.config import Params
from shiftwise.functions import clean_id
from shiftwise.plans import runs
from shiftwise.sources import Tables
from shiftwise.sources.tables import SCHEMAS
from shiftwise.streaming.common import on_dates_of, punch_stream, read_batches, run_available, write_batch

DAY = ["employee_id", "work_date"]
FEED_SCHEMA = SCHEMAS["punches"] + ", work_date date"


def dirty_days(new_punches: DataFrame, locks: DataFrame) -> DataFrame:
    """The date of every new punch and the day before, less locked days."""
    d = new_punches.select("employee_id", F.explode(F.array(
        F.col("work_date"), F.date_sub("work_date", 1))).alias("work_date")).distinct()
    return d.join(locks.select(*DAY), DAY, "left_anti")


def stream_attendance(spark: SparkSession, source: str, location: str, store: str,
                      checkpoint: str, params: Params,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the attendance stream over everything available and returns the
    stored attendance.  ``location`` holds the other tables; ``store`` names
    where results are kept."""
    feed_path = sinks.table_dir(spark, runs.store_name(store, "feed"))
    feed_schema = spark.createDataFrame([], FEED_SCHEMA).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = (batch.withColumn("employee_id", clean_id("employee_id"))
               .where(F.col("employee_id").isNotNull() & runs.plausible(params))
               .dropDuplicates(["punch_id"]).withColumn("work_date", F.to_date("ts")))
        prior = read_batches(spark, feed_path, feed_schema, before=batch_id)
        if prior is not None:
            new = new.join(on_dates_of(prior, new).select("work_date", "punch_id"), ["work_date", "punch_id"],
                           "left_anti")
        write_batch(new.select(*feed_schema.fieldNames()), feed_path, batch_id, ["work_date"])
        mine = spark.read.schema(feed_schema).parquet(f"{feed_path}/batch_id={batch_id}")
        t = Tables(spark, location)
        days = sinks.write_snapshot(spark, dirty_days(mine, t.locks), runs.store_name(store, "dirty_days"))
        t.__dict__["punches"] = read_batches(spark, feed_path, feed_schema)
        runs.recompute_attendance(spark, t, params, store, days)

    stream = punch_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    att = runs.stored(spark, store, "attendance", runs.ATTENDANCE_SCHEMA)
    return att if att is not None else spark.createDataFrame([], runs.ATTENDANCE_SCHEMA)
