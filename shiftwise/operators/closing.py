"""Closing a pay period: what may be locked, and what changed behind a lock."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import epoch_us
from shiftwise.operators.punches import known_punches
from shiftwise.operators.scope import by_day

DAY = ["employee_id", "work_date"]
REASONS = ["queued", "one_sided", "absent", "leave_conflict"]


def period_days(day_types: DataFrame, status: DataFrame, employees: DataFrame, exempt: DataFrame, leave: DataFrame,
                attendance: DataFrame, queued: DataFrame, locks: DataFrame) -> DataFrame:
    """Unlocked days of employed staff, with the reasons for which each must stay open.

    ``exempt`` staff don't punch, so one-sided days and absences are no matter of theirs.
    """
    came, left = F.col("in_ts").isNotNull(), F.col("out_ts").isNotNull()
    marks = [
        attendance.groupBy(*DAY).agg(F.max(came != left).alias("half"), F.max(came | left).alias("present"),
                                     F.max(F.coalesce(F.col("manual_edit") == 3, F.lit(False))).alias("by_hand")),
        leave.groupBy(*DAY).agg(F.lit(True).alias("on_leave"), F.max(F.col("leave_part") == 3).alias("full_leave")),
        status.select(*DAY, "tracked"),
        queued.select(*DAY).distinct().withColumn("queued", F.lit(True)),
    ]
    staff = employees.select("employee_id", "department_id", "terminate_date").join(
        exempt.select("employee_id").distinct().withColumn("exempt", F.lit(True)), "employee_id", "left")
    d = day_types.join(by_day(locks.select(*DAY)), DAY, "left_anti").join(staff, "employee_id")
    d = d.where(F.col("terminate_date").isNull() | (F.col("work_date") < F.col("terminate_date")))
    d = reduce(lambda rows, m: rows.join(by_day(m), DAY, "left"), marks, d)

    def yes(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False))

    work = F.col("day_type") == 0
    return d.select(
        *DAY, "department_id", yes("queued").alias("queued"), (yes("half") & ~yes("exempt")).alias("one_sided"),
        (work & yes("tracked") & ~yes("on_leave") & ~yes("present") & ~yes("by_hand") & ~yes("exempt")).alias("absent"),
        (work & yes("full_leave") & yes("present")).alias("leave_conflict"))


def is_open() -> Column:
    return reduce(lambda a, b: a | b, [F.col(r) for r in REASONS])


def with_settled_days(locks: DataFrame, days: DataFrame, locked_at, locked_by: str) -> DataFrame:
    """The locks and one for each of ``days`` (``period_days``) that has no reason to stay open."""
    new = days.where(~is_open()).select(*DAY, F.lit(locked_at).cast("timestamp_ntz").alias("locked_at"),
                                        F.lit(locked_by).alias("locked_by"))
    return locks.unionByName(new)


def changes_after_lock(locks: DataFrame, punches: DataFrame, devices: DataFrame, employees: DataFrame, leave: DataFrame,
                       rosters: DataFrame, attendance: DataFrame) -> DataFrame:
    """Locked days whose punches, leave, roster or attendance are younger than the lock."""
    meal = F.broadcast(devices.where("is_meal").select("device_id"))
    arrived = (known_punches(punches, employees).where(F.col("ts").isNotNull()).join(meal, "device_id", "left_anti")
               .groupBy("punch_id").agg(F.min(F.struct("received_at", "employee_id", F.to_date("ts").alias("work_date"))).alias("p"))
               .select("p.*"))
    changes = [arrived.select(*DAY, F.col("received_at").alias("at"), F.lit("punch").alias("what")),
               leave.distinct().select(*DAY, F.col("entered_at").alias("at"), F.lit("leave").alias("what")),
               *[t.select(*DAY, F.col("updated_at").alias("at"), F.lit(what).alias("what"))
                 for t, what in ((rosters, "roster"), (attendance, "attendance"))]]
    later = (reduce(DataFrame.unionByName, changes).join(locks.select(*DAY, "locked_at"), DAY)
             .where(F.col("at") > F.col("locked_at")))
    what = F.col("what")
    return later.groupBy(*DAY, "locked_at").agg(
        F.count(F.when(what == "punch", 1)).alias("late_punches"), F.count(F.when(what == "leave", 1)).alias("late_leave"),
        F.max(what == "roster").alias("roster_changed"), F.max(what == "attendance").alias("attendance_changed"),
        F.max("at").alias("last_change_at"))


def audit_stored_attendance(attendance: DataFrame, clean: DataFrame) -> DataFrame:
    """The punch nearest to every stored arrival and departure, the earlier of two.

    Stored times and punches of an employee are read in order of time, by month; the
    last punch before a month and the first one after it are found from one row a month.
    """
    edit = F.coalesce("manual_edit", F.lit(0))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_ts").alias("stored_ts"),
                               edit.isin(number, 3).alias("hand_fixed")) for side, number in (("in", 1), ("out", 2))])
    stored = (attendance.dropDuplicates([*DAY, "period"]).select(*DAY, "period", F.inline(sides))
              .where("stored_ts is not null").withColumn("ts", F.col("stored_ts")))
    punches = clean.select("employee_id", "ts").distinct().withColumn("punch_ts", F.col("ts"))
    rows = stored.unionByName(punches, allowMissingColumns=True).withColumn("month", F.trunc("ts", "month"))
    by_month = Window.partitionBy("employee_id").orderBy("month")
    months = rows.groupBy("employee_id", "month").agg(F.min("punch_ts").alias("_first"), F.max("punch_ts").alias("_last"))
    months = months.select(
        "employee_id", "month",
        F.max("_last").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(by_month.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    # A punch at the very time of a stored one counts as before it.
    order = Window.partitionBy("employee_id", "month").orderBy("ts", F.col("stored_ts").isNotNull())
    rows = (rows.withColumn("_b", F.last("punch_ts", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_a", F.first("punch_ts", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
            .where("stored_ts is not null").join(months, ["employee_id", "month"]))
    at = epoch_us("stored_ts")
    before, after = F.coalesce("_b", "_before"), F.coalesce("_a", "_after")
    nearer_after = before.isNull() | (epoch_us(after) - at < at - epoch_us(before))
    rows = rows.withColumn("punch_ts", F.when(after.isNotNull() & nearer_after, after).otherwise(before))
    apart = epoch_us("punch_ts") - at
    return rows.select(*DAY, "period", "side", "stored_ts", "hand_fixed", "punch_ts",
                       (F.signum(apart) * F.floor(F.abs(apart) / 1_000_000)).cast("bigint").alias("off_s"))
