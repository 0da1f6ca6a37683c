"""Reports for payroll, supervisors and reader operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import clean_id, epoch_us, from_epoch_us, trunc_hour, week_start
from shiftwise.operators.calendar import distinct_leave
from shiftwise.operators.scope import by_day


def _sum0(c, t="double"):
    return F.coalesce(F.col(c), F.lit(0)).cast(t)


def monthly_timesheet(published: DataFrame, late_early: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per employee and month: days worked, payable hours, late and early
    minutes and overtime hours."""
    month = F.trunc("work_date", "month").alias("month")
    keys = ["employee_id", "month"]
    a = published.groupBy("employee_id", month).agg(
        F.count("worked_hours").alias("days_worked"), F.sum("worked_hours").alias("worked_hours"))
    b = late_early.groupBy("employee_id", month).agg(
        F.sum("late_min").alias("late_min"), F.sum("early_min").alias("early_min"))
    c = pieces.groupBy("employee_id", month).agg(F.sum("hours").alias("overtime_hours"))
    j = a.join(b, keys, "full").join(c, keys, "full")
    return j.select("employee_id", "month", _sum0("days_worked", "bigint").alias("days_worked"),
                    _sum0("worked_hours").alias("worked_hours"),
                    _sum0("late_min", "bigint").alias("late_min"),
                    _sum0("early_min", "bigint").alias("early_min"),
                    _sum0("overtime_hours").alias("overtime_hours"))


def weekly_hours(published: DataFrame, pieces: DataFrame, params: Params) -> DataFrame:
    """Weekly payable and overtime hours, flagging weeks over the limit."""
    wk = week_start("work_date").alias("week_start")
    keys = ["employee_id", "week_start"]
    a = (published.where(F.col("worked_hours").isNotNull()).groupBy("employee_id", wk)
         .agg(F.sum("worked_hours").alias("worked_hours")))
    b = pieces.groupBy("employee_id", wk).agg(F.sum("hours").alias("overtime_hours"))
    j = a.join(b, keys, "full")
    w, o = _sum0("worked_hours"), _sum0("overtime_hours")
    return j.select("employee_id", "week_start", w.alias("worked_hours"),
                    o.alias("overtime_hours"), (w + o > params.weekly_limit_h).alias("over_limit"))


def roster_adherence(rosters: DataFrame, clean: DataFrame) -> DataFrame:
    """Planned workdays and punched days side by side."""
    keys = ["employee_id", "work_date"]
    r = (rosters.dropDuplicates(keys)
         .select(*keys, "shift_id",
                 (F.col("day_type").isNull() | (F.col("day_type") == 0)).alias("planned")))
    punched = (clean.select("employee_id", F.to_date("ts").alias("work_date")).distinct()
               .withColumn("punched", F.lit(True)))
    j = r.join(punched, keys, "full")
    planned = F.coalesce(F.col("planned"), F.lit(False))
    punched_c = F.coalesce(F.col("punched"), F.lit(False))
    return (j.where(planned | punched_c)
            .select(*keys, planned.alias("planned"), punched_c.alias("punched"), "shift_id"))


def missing_punch_report(periods: DataFrame, locks: DataFrame) -> DataFrame:
    """Known-shift days missing their in, their out or both, unless locked."""
    i, o = F.col("in_ts"), F.col("out_ts")
    missing = (F.when(i.isNull() & o.isNull(), "both").when(i.isNull(), "in")
               .when(o.isNull(), "out"))
    return (periods.join(locks.select("employee_id", "work_date"), ["employee_id", "work_date"],
                         "left_anti")
            .select("employee_id", "work_date", "shift_id", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def late_arrival_top_k(late_early: DataFrame, employees: DataFrame, params: Params) -> DataFrame:
    """Top employees by late minutes in each department.

    The rank filter becomes a per-partition top-k before the shuffle
    (window group limit), so a very large department does not move all its
    rows to one task.
    """
    tot = (late_early.groupBy("employee_id").agg(F.sum("late_min").cast("bigint").alias("late_min"))
           .where(F.col("late_min") > 0)
           .join(employees.select("employee_id", "department_id"), "employee_id"))
    w = Window.partitionBy("department_id").orderBy(F.col("late_min").desc(), F.col("employee_id"))
    return (tot.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= params.top_k)
            .select("department_id", F.col("rank").cast("int"), "employee_id", "late_min"))


def one_per_punch(punches: DataFrame) -> DataFrame:
    """The log with re-sent copies (same punch_id) dropped."""
    return punches.dropDuplicates(["punch_id"])


def device_hourly_traffic(punches: DataFrame) -> DataFrame:
    """Punches and distinct badges per reader per hour."""
    p = one_per_punch(punches)
    return (p.groupBy("device_id", trunc_hour("ts").alias("hour"))
            .agg(F.count("*").alias("punches"),
                 F.countDistinct(clean_id("employee_id")).alias("employees")))


def approx_device_daily_badges(punches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct badges per reader per day; partial
    sketches merge map-side, so a busy reader costs one sketch per task."""
    p = punches.withColumn("_e", clean_id("employee_id")).where(F.col("_e").isNotNull())
    return (p.groupBy("device_id", F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("_e", rsd).cast("bigint").alias("badges")))


def punch_arrival_lag(punches: DataFrame) -> DataFrame:
    """How late punches reach the log, by source and arrival day.  The lag is
    whole seconds from ts to received_at, truncated toward zero."""
    p = one_per_punch(punches)
    lag = ((epoch_us("received_at") - epoch_us("ts")) / 1_000_000).cast("long")
    p = p.select("source", F.to_date("received_at").alias("day"), lag.alias("_lag"))
    return p.groupBy("source", "day").agg(
        F.count("*").alias("punches"),
        F.count(F.when(F.col("_lag") > 3600, 1)).alias("late_over_1h"),
        F.count(F.when(F.col("_lag") > 86400, 1)).alias("late_over_1d"),
        F.max("_lag").alias("max_lag_s"))


def absence_rate_by_department(day_types: DataFrame, status: DataFrame, employees: DataFrame,
                               clean: DataFrame, leave: DataFrame) -> DataFrame:
    """Share of tracked workdays with neither a punch nor leave."""
    keys = ["employee_id", "work_date"]
    staff = employees.select("employee_id", "department_id", "terminate_date")
    wd = (day_types.where(F.col("day_type") == 0)
          .join(by_day(status.where("tracked").select(*keys)), keys, "left_semi")
          .join(staff, "employee_id")
          .where(F.col("terminate_date").isNull() | (F.col("work_date") < F.col("terminate_date"))))
    punched = clean.select("employee_id", F.to_date("ts").alias("work_date")).distinct() \
        .withColumn("_p", F.lit(True))
    on_leave = leave.select(*keys).distinct().withColumn("_l", F.lit(True))
    j = wd.join(by_day(punched), keys, "left").join(by_day(on_leave), keys, "left")
    absent = F.col("_p").isNull() & F.col("_l").isNull()
    g = j.groupBy("department_id", F.trunc("work_date", "month").alias("month")).agg(
        F.count("*").alias("workdays"), F.count(F.when(absent, 1)).alias("absent_days"))
    return g.withColumn("rate", (F.col("absent_days") / F.col("workdays")).cast("double"))


def leave_usage_by_code(leave: DataFrame) -> DataFrame:
    """Hours, employees and employee-days of leave per code and month."""
    lv = distinct_leave(leave).withColumn("hours", F.coalesce(F.col("hours"), F.lit(0.0)))
    return lv.groupBy("leave_code", F.trunc("work_date", "month").alias("month")).agg(
        F.sum("hours").alias("hours"), F.countDistinct("employee_id").alias("employees"),
        F.countDistinct("employee_id", "work_date").alias("days"))


def on_site_headcount(periods: DataFrame, employees: DataFrame, slot_min: int = 15) -> DataFrame:
    """Distinct employees present per site and clock slot (in <= slot < out)."""
    q = slot_min * 60_000_000
    p = (periods.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull())
         .join(employees.select("employee_id", "site_code"), "employee_id"))
    us_in, us_out = epoch_us("in_ts"), epoch_us("out_ts")
    first = us_in + F.pmod(F.lit(q) - F.pmod(us_in, F.lit(q)), F.lit(q))
    last = us_out - 1
    seq = F.when(first <= last, F.sequence(first, last, F.lit(q))).otherwise(F.array().cast("array<bigint>"))
    x = p.select("site_code", "employee_id", F.explode(seq).alias("_s"))
    return (x.groupBy("site_code", "_s").agg(F.countDistinct("employee_id").alias("present"))
            .select("site_code", from_epoch_us("_s").alias("slot_start"), "present"))
