"""Whole runs: incremental results equal full ones, and nothing depends on the order of runs."""

import os
import shutil

from pyspark.sql import functions as F

from shiftwise import jobs
from shiftwise.operators import scope
from shiftwise.plans import detector, runs
from tests.conftest import data_dir


def copy_tables(source, target, *but):
    """The tables in a folder that may be written to, whatever the rights of the source."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name not in but:
            shutil.copyfile(f"{source}/{name}", f"{target}/{name}")


def rows(df):
    return sorted(map(str, df.collect()))


def stored(spark, location, table, schema):
    return rows(runs.stored(spark, location, table, schema))


def test_incremental_run_changes_nothing_without_new_input(spark, tmp_path):
    location = str(tmp_path / "tables")
    copy_tables(data_dir("sf0.001"), location)
    tables = (("attendance", runs.ATTENDANCE_SCHEMA), ("late_early", runs.LATE_EARLY_SCHEMA),
              ("overtime", runs.OVERTIME_SCHEMA))
    first = rows(jobs.incremental_recompute(spark, location))  # fills the empty store first
    assert first
    facts = rows(jobs.calculate_pay_facts(spark, location))
    before = [stored(spark, location, *t) for t in tables]
    assert jobs.incremental_recompute(spark, location).count() == 0  # the queue is empty now
    assert [stored(spark, location, *t) for t in tables] == before
    assert before[0] == rows(jobs.detect_shifts(spark, location))
    assert rows(jobs.calculate_pay_facts(spark, location)) == facts

    # leave and hours are never both paid for a workday
    leave = spark.read.parquet(f"{location}/leave_records.parquet").where("leave_part = 3")
    workdays = jobs.classify_days(spark, location).where("day_type = 0")
    day = ["employee_id", "work_date"]
    assert (runs.stored(spark, location, "attendance", runs.ATTENDANCE_SCHEMA).where("worked_hours > 0")
            .join(leave, day, "left_semi").join(workdays, day, "left_semi").isEmpty())

    # a queued day that has lost its punches loses its attendance
    day = runs.stored(spark, location, "attendance", runs.ATTENDANCE_SCHEMA).where("in_ts is not null").first()
    locks = spark.read.parquet(f"{location}/locks.parquet")
    assert locks.where((F.col("employee_id") == day["employee_id"]) & (F.col("work_date") == day["work_date"])).isEmpty()
    r = jobs.Run(spark, location)
    r.t.__dict__["punches"] = r.t.punches.where(F.upper(F.trim("employee_id")) != day["employee_id"])
    r.t.__dict__["rosters"] = r.t.rosters.where(F.col("employee_id") != day["employee_id"])
    runs.enqueue(spark, r.t, location, spark.createDataFrame(
        [(day["employee_id"], day["work_date"], None, "test")], r.t.pending.schema))
    runs.incremental_run(spark, r.t, r.p, location)
    left = runs.stored(spark, location, "attendance", runs.ATTENDANCE_SCHEMA).where(
        (F.col("employee_id") == day["employee_id"]) & (F.col("work_date") == day["work_date"]))
    assert left.isEmpty()


def test_runs_cover_all_days_of_the_tables(spark, tmp_path):
    """Punches and queued days months after the others are computed too."""
    location = str(tmp_path / "tables")
    copy_tables(data_dir("sf0.001"), location, "punches.parquet", "pending.parquet")
    punches, queue = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("punches", "pending"))
    later = F.expr("interval 140 days")
    moved = punches.withColumns({"ts": F.col("ts") + later, "received_at": F.col("received_at") + later})
    fault = punches.limit(1).withColumn("ts", F.lit("2090-01-01 08:00:00").cast(punches.schema["ts"].dataType))
    punches.unionByName(moved).unionByName(fault).write.parquet(f"{location}/punches.parquet")
    queue.withColumn("work_date", F.date_add("work_date", 140)).write.parquet(f"{location}/pending.parquet")

    late = F.col("work_date") > "2025-07-01"
    assert not jobs.incremental_recompute(spark, location).where(late & F.col("in_ts").isNotNull()).isEmpty()
    t = jobs.Run(spark, location).t
    assert runs.queue_log(spark, t, location).where("done_at is null").join(t.employees, "employee_id", "left_semi").isEmpty()
    assert not jobs.calculate_pay_facts(spark, location).where(late).isEmpty()
    p = runs.whole_window(spark, jobs.Run(spark, location).t, jobs.DEFAULT_RUN, location)
    assert p.window_end.year == 2025


def test_late_punches_are_recomputed_once(spark, tmp_path):
    """Queued by one job, recomputed by the next, and gone for both."""
    location = str(tmp_path / "tables")
    copy_tables(data_dir("sf0.001"), location)
    jobs.incremental_recompute(spark, location)
    late = jobs.queue_late_punches(spark, location)
    assert late.count() and jobs.queue_late_punches(spark, location).count() == 0
    t = jobs.Run(spark, location).t
    waiting = runs.queue_log(spark, t, location).where("done_at is null and reason = 'late punch'")
    assert rows(waiting.select("employee_id", "work_date")) == rows(late.select("employee_id", "work_date"))
    days = scope.exclude_locked_days(scope.expand_pending_days(late, t.employees), t.locks)
    expected = runs.stored(spark, location, "attendance", runs.ATTENDANCE_SCHEMA).join(days, ["employee_id", "work_date"], "left_semi")
    expected = rows(expected)
    assert rows(jobs.incremental_recompute(spark, location)) == expected != []
    assert jobs.incremental_recompute(spark, location).count() == 0
    assert jobs.queue_late_punches(spark, location).count() == 0


def test_one_queued_day_reads_and_changes_only_what_it_needs(spark, tmp_path):
    location = str(tmp_path / "tables")
    copy_tables(data_dir("sf0.001"), location)
    whole = rows(jobs.detect_shifts(spark, location))
    jobs.incremental_recompute(spark, location)
    r = jobs.Run(spark, location)
    day = runs.stored(spark, location, "attendance", runs.ATTENDANCE_SCHEMA).where("in_ts is not null").orderBy("work_date").first()
    queued = spark.createDataFrame([(day["employee_id"], day["work_date"])], "employee_id string, work_date date")
    attendance, processed, window = runs.recompute_attendance(spark, r.t, r.p, location, queued)
    assert rows(attendance) == whole
    assert processed.select("employee_id").distinct().count() == 1 and processed.where(F.col("work_date") == day["work_date"]).count() == 1
    assert (window.window_end - window.window_start).days < 45
    plan = detector.prepared_minutes(r.t, window)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
