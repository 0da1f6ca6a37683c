"""Whole runs that read the tables, compute and write their results.

Results live as snapshots under the cluster's shared folder
(``spark.checkpoint.dir``), in a store named after the source location:

* ``detected_schedule``: the shifts a detector run decided, written first so
  that the assignment runs once and later steps read a short lineage;
* ``rosters``: the stored roster merged with the detected schedule;
* ``attendance``: stored attendance merged with the run's periods;
* ``late_early``, ``overtime``, ``night_hours``: the calculator's ledgers;
* ``queue``: every day ever queued for recomputing, with the time it was done;
* ``locks``: the locks with those that closing a pay period added.

A run only ever adds snapshots; the newest complete one is the table.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise import sinks
from shiftwise.config import Params
from shiftwise.operators import merge, scope
from shiftwise.plans import calculator, detector
from shiftwise.sources import Tables

DAY = ["employee_id", "work_date"]

ATTENDANCE_SCHEMA = ("employee_id string, work_date date, period int, shift_id int, "
                     "in_ts timestamp_ntz, out_ts timestamp_ntz, manual_edit int, "
                     "worked_hours double, hours_approved boolean")
LATE_EARLY_SCHEMA = ("employee_id string, work_date date, kind int, from_ts timestamp_ntz, "
                     "to_ts timestamp_ntz, amount int, deduct boolean, status int")
OVERTIME_SCHEMA = ("employee_id string, work_date date, category int, kind int, range_no int, "
                   "from_min int, to_min int, hours double, approved boolean, status int")
FACT_COLUMNS = ["employee_id", "work_date", "ledger", "category", "kind", "amount", "unit"]


def store_name(location: str, table: str) -> str:
    key = hashlib.sha1(os.path.abspath(location).encode()).hexdigest()[:12]
    return f"store-{key}/{table}"


def stored(spark: SparkSession, location: str, table: str, schema) -> DataFrame | None:
    path = sinks.latest_snapshot(spark, store_name(location, table))
    return spark.read.schema(schema).parquet(path) if path else None


def save(spark: SparkSession, location: str, table: str, df: DataFrame) -> DataFrame:
    return sinks.write_snapshot(spark, df, store_name(location, table))


def queue_log(spark: SparkSession, t: Tables, location: str) -> DataFrame:
    """The recompute queue that all jobs share: the rows of the source table, new ones
    included, and those that jobs added, with ``done_at`` once they are recomputed."""
    source = t.pending.withColumn("done_at", F.lit(None).cast("timestamp_ntz"))
    log = stored(spark, location, "queue", source.schema)
    if log is None:
        return source
    seen = log.select(*[F.col(c).alias(f"_{c}") for c in t.pending.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in t.pending.columns])
    return log.unionByName(source.join(seen, same, "left_anti"))


def enqueue(spark: SparkSession, t: Tables, location: str, rows: DataFrame) -> None:
    """Adds rows (employee_id, work_date, queued_at, reason) to the shared queue."""
    save(spark, location, "queue", queue_log(spark, t, location).unionByName(
        rows.select(*t.pending.columns).withColumn("done_at", F.lit(None).cast("timestamp_ntz"))))


def runs_of_days(days: DataFrame, around: DataFrame) -> DataFrame:
    """All dates of the unbroken runs of ``around`` and ``days`` that hold one of ``days``.

    A day's shift depends on the days beside it, so such runs are decided together."""
    asked = days.select(*DAY).distinct().withColumn("asked", F.lit(True))
    dates = around.select(*DAY).join(asked.select("employee_id").distinct(), "employee_id", "left_semi").distinct()
    dates = dates.join(asked, DAY, "full_outer")
    order = Window.partitionBy("employee_id").orderBy("work_date")
    dates = dates.withColumn("run", F.date_sub("work_date", F.row_number().over(order).cast("int")))
    return (dates.withColumn("hit", F.max("asked").over(Window.partitionBy("employee_id", "run"))).where("hit")
            .select(*DAY))


def current_locks(spark: SparkSession, t: Tables, location: str) -> DataFrame:
    """Locks of the source table and those that closing a period added."""
    now = stored(spark, location, "locks", t.locks.schema)
    return t.locks if now is None else now.unionByName(t.locks.join(now.select(*DAY), DAY, "left_anti"))


def plausible(p: Params) -> Column:
    """Punches whose clock can be right: not before ``valid_since``, nor over a day after their arrival."""
    ts = F.col("ts")
    return (ts >= F.lit(p.valid_since).cast("timestamp_ntz")) & (
        F.col("received_at").isNull() | (F.to_date(ts) <= F.date_add(F.to_date("received_at"), 1)))


def whole_window(spark: SparkSession, t: Tables, p: Params, location: str) -> Params:
    """``p`` with the window of all days that the tables and the stored attendance hold.

    Clock faults don't stretch it."""
    dates = [t.punches.where(plausible(p)).select(F.to_date("ts").alias("work_date")), t.rosters.select("work_date")]
    # The day before a queued one is recomputed too.
    dates += [t.pending.select("work_date"), t.pending.select(F.date_sub("work_date", 1).alias("work_date"))]
    attendance = stored(spark, location, "attendance", ATTENDANCE_SCHEMA)
    if attendance is not None:
        dates.append(attendance.select("work_date"))
    ends = [d.agg(F.min("work_date").alias("lo"), F.max("work_date").alias("hi")) for d in dates]
    lo, hi = reduce(DataFrame.unionByName, ends).agg(F.min("lo"), F.max("hi")).first()
    return p if lo is None else p.with_(window_start=lo, window_end=hi)


def detector_run(spark: SparkSession, t: Tables, p: Params, location: str,
                 days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Runs the detector over ``days`` (default: all days of the window) and merges
    its results; returns (merged attendance, processed days).  Each of ``days`` counts
    as processed even if nothing is left of it, so its stored periods go."""
    staff = None if days is None else days.select("employee_id").distinct()
    # The minute rows feed both the assignment and the attendance; the run
    # writes eagerly, so they are kept for its duration and then released.
    minutes = detector.prepared_minutes(t, p, staff).persist(StorageLevel.MEMORY_AND_DISK)
    fixed = save(spark, location, "known_periods", detector.known_periods(t, p, minutes, days))
    schedule, todo = detector.detect_schedule(t, p, minutes, fixed, days)
    schedule = save(spark, location, "detected_schedule", schedule)
    processed = todo if days is None else todo.unionByName(days.select(*DAY).join(t.locks.select(*DAY), DAY, "left_anti"))
    processed = save(spark, location, "processed_days", processed.distinct())

    roster_now = stored(spark, location, "rosters", "employee_id string, work_date date, "
                        "shift_id int, day_type int, date_status int, approved boolean, "
                        "day_type_approved boolean")
    roster = merge.merge_schedule(roster_now if roster_now is not None else t.rosters,
                                  schedule, t.locks)
    roster = save(spark, location, "rosters", roster)

    periods = detector.day_attendance(t, schedule, fixed)
    computed = periods.select(*DAY, "period", "shift_id", "in_ts", "out_ts",
                              F.lit(0).alias("manual_edit"), "worked_hours",
                              F.lit(False).alias("hours_approved"))
    att_now = stored(spark, location, "attendance", ATTENDANCE_SCHEMA)
    if att_now is None:
        att_now = spark.createDataFrame([], ATTENDANCE_SCHEMA)
    merged = merge.merge_attendance(att_now, computed, roster, t.locks, processed)
    merged = save(spark, location, "attendance", merged)
    minutes.unpersist()
    return merged, processed


def calculator_run(spark: SparkSession, t: Tables, p: Params, location: str,
                   attendance: DataFrame, processed: DataFrame | None = None) -> DataFrame:
    """Computes pay facts of ``attendance``, replaces the unconfirmed ledger
    rows of its days (and of other ``processed`` days, which have none now)
    and returns all facts of the run in one long table."""
    facts = calculator.calculate(t, p, attendance)
    if processed is not None:
        facts.processed = facts.processed.unionByName(processed.select(*DAY)).distinct()
    for table, schema, rows in (("late_early", LATE_EARLY_SCHEMA, facts.late_early),
                                ("overtime", OVERTIME_SCHEMA, facts.overtime)):
        now = stored(spark, location, table, schema)
        if now is None:
            now = spark.createDataFrame([], schema)
        save(spark, location, table, merge.replace_ledger(now, rows.select(*now.columns),
                                                           facts.processed))
    nights = facts.night_hours.withColumn("status", F.lit(1))
    now = stored(spark, location, "night_hours", nights.schema)
    nights = save(spark, location, "night_hours", merge.replace_ledger(
        nights.limit(0) if now is None else now, nights, facts.processed)).join(facts.processed, DAY, "left_semi")
    le = facts.late_early.select(*DAY, F.lit("late_early").alias("ledger"),
                                 F.lit(None).cast("int").alias("category"), "kind",
                                 F.col("amount").cast("double").alias("amount"),
                                 F.lit("minutes").alias("unit"))
    ot = facts.overtime.select(*DAY, F.lit("overtime").alias("ledger"), "category", "kind",
                               F.col("hours").alias("amount"), F.lit("hours").alias("unit"))
    nh = nights.select(*DAY, F.lit("night").alias("ledger"), F.lit(None).cast("int").alias("category"),
                       F.col("night_kind").alias("kind"), F.col("hours").alias("amount"),
                       F.lit("hours").alias("unit"))
    return le.unionByName(ot).unionByName(nh).select(*FACT_COLUMNS)


def latest_attendance(spark: SparkSession, t: Tables, p: Params, location: str) -> DataFrame:
    """The stored attendance of a location, produced by a detector run first
    when none is stored yet."""
    att = stored(spark, location, "attendance", ATTENDANCE_SCHEMA)
    if att is None:
        att, _ = detector_run(spark, t, p, location)
    return att


def recompute_attendance(spark: SparkSession, t: Tables, p: Params, location: str,
                         days: DataFrame) -> tuple[DataFrame, DataFrame, Params] | None:
    """Decides ``days`` and the unbroken runs of days around them anew.

    Only punches near those runs are read.  Returns the merged attendance, the
    processed days and the run's window; None without days."""
    # Frozen days keep out of the stored attendance, but bound the days beside them.
    around = t.rosters.where("approved or date_status = 3").select(*DAY)
    attendance = stored(spark, location, "attendance", ATTENDANCE_SCHEMA)
    if attendance is not None:
        around = around.unionByName(attendance.select(*DAY))
    days = save(spark, location, "recomputed_days", runs_of_days(days, around))
    lo, hi = days.agg(F.min("work_date"), F.max("work_date")).first()
    if lo is None:
        return None
    p = p.with_(window_start=lo, window_end=hi)
    return *detector_run(spark, t, p, location, days), p


def incremental_run(spark: SparkSession, t: Tables, p: Params, location: str) -> DataFrame:
    """Recomputes the queued days and the day before each (not before hire,
    not locked), merges attendance and ledgers, and marks the queue's rows as
    done.  Returns the merged attendance rows of the queued days.

    An empty store is filled by a full run first, so what it holds is always
    complete, and the result equals a full run's."""
    latest_attendance(spark, t, p, location)
    log = queue_log(spark, t, location)
    days = save(spark, location, "queued_days", scope.exclude_locked_days(
        scope.expand_pending_days(log.where("done_at is null"), t.employees), t.locks))
    done = recompute_attendance(spark, t, p, location, days)
    if done is None:
        attendance = latest_attendance(spark, t, p, location)
    else:
        attendance, processed, window = done
        calculator_run(spark, t, window, location, attendance.join(processed, DAY, "left_semi"), processed)
    listed = t.employees.select("employee_id").distinct().withColumn("_listed", F.lit(True))
    now = F.lit(datetime.now()).cast("timestamp_ntz")
    save(spark, location, "queue", log.join(listed, "employee_id", "left").withColumn(
        "done_at", F.coalesce("done_at", F.when(F.col("_listed"), now))).select(*log.columns))
    return attendance.join(days, DAY, "left_semi")
