"""Worked time of attendance periods on the minute axis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import add_seconds, at_minute, minute_of_axis
from shiftwise.operators.calendar import distinct_leave
from shiftwise.operators.shifts import shift_axis


def in_minute(ts: str = "in_ts") -> Column:
    """Arrival on the axis: seconds dropped."""
    return minute_of_axis(ts, "work_date")


def out_minute(ts: str = "out_ts") -> Column:
    """Departure on the axis: rounded up from 30 seconds."""
    return minute_of_axis(ts, "work_date") + F.when(F.second(ts) >= 30, 1).otherwise(0)


def with_shift(periods: DataFrame, shifts: DataFrame) -> DataFrame:
    """Joins the period's shift row (by ``shift_id``) with its axis edges;
    ``bs``/``be`` fall back to ``we`` when the shift has no break."""
    ax = F.broadcast(shift_axis(shifts).drop("shift_code").withColumnRenamed("bs", "_bs")
                     .withColumnRenamed("be", "_be"))
    j = periods.join(ax, "shift_id")
    return (j.withColumn("bs", F.coalesce("_bs", "we")).withColumn("be", F.coalesce("_be", "we"))
            .drop("_bs", "_be"))


def worked_expr(in_m: Column, out_m: Column, ws: Column, we: Column, bs: Column,
                be: Column) -> tuple[Column, Column]:
    """(worked, std) of one period.

    Both times are clamped to the shift; an out inside the break [bs, be)
    becomes bs and an in inside [bs, be] becomes be; the break is deducted
    when the period spans it.  Null when either time is missing.
    """
    i = F.least(F.greatest(in_m, ws), we)
    o = F.least(F.greatest(out_m, ws), we)
    o = F.when((o >= bs) & (o < be), bs).otherwise(o)
    i = F.when((i >= bs) & (i <= be), be).otherwise(i)
    worked = o - i - F.when((i < bs) & (o > be), be - bs).otherwise(0)
    worked = F.when(in_m.isNull() | out_m.isNull(), F.lit(None)).otherwise(worked)
    span = we - ws - (be - bs)
    std = F.when(span > 0, span).otherwise(F.lit(480))
    return worked.cast("int"), std.cast("int")


def worked_minutes(periods: DataFrame, shifts: DataFrame) -> DataFrame:
    """Minutes worked inside the shift, less the break, and the standard."""
    j = with_shift(periods, shifts)
    worked, std = worked_expr(in_minute(), out_minute(), F.col("ws"), F.col("we"),
                              F.col("bs"), F.col("be"))
    return j.select("employee_id", "work_date", "shift_id", worked.alias("worked"),
                    std.alias("std"), "ws", "we")


def half_hours(minutes: Column) -> Column:
    """Minutes floored to half hours, in hours; null unless positive."""
    return F.when(minutes > 0, (F.floor(minutes / 30) * 0.5)).cast("double")


def publish_hours(worked: DataFrame, locks: DataFrame) -> DataFrame:
    """Payable hours per day (floored to 0.5 h), with the night flag (end
    past midnight) and free-shift flag (over 810 minutes long).  Locked days
    are not published."""
    return (worked.join(locks.select("employee_id", "work_date"), ["employee_id", "work_date"],
                        "left_anti")
            .select("employee_id", "work_date", half_hours(F.col("worked")).alias("worked_hours"),
                    (F.col("we") > 1440).alias("is_night"),
                    ((F.col("we") - F.col("ws")) > 810).alias("is_free")))


def apply_grace(periods: DataFrame, shifts: DataFrame, grace: DataFrame) -> DataFrame:
    """Snaps an in within the late grace back to the start (the break's end
    for an in past it) and an out within the early grace up to the end (the
    break's start for an out before the break's end)."""
    j = with_shift(periods, shifts).join(
        grace.select("employee_id", "detector_late_grace", "detector_early_grace"),
        "employee_id", "left")
    gl = F.coalesce(F.col("detector_late_grace"), F.lit(0))
    ge = F.coalesce(F.col("detector_early_grace"), F.lit(0))
    i, o = in_minute(), out_minute()
    ref_in = F.when((i + gl > F.col("be")) & (i > F.col("be")), F.col("be")).otherwise(F.col("ws"))
    ref_out = F.when(o + ge <= F.col("be"), F.col("bs")).otherwise(F.col("we"))
    new_in = F.when((i > ref_in) & (i <= ref_in + gl), ref_in).otherwise(i)
    new_out = F.when((o >= ref_out - ge) & (o < ref_out), ref_out).otherwise(o)
    return j.select("employee_id", "work_date", new_in.cast("int").alias("in_min"),
                    new_out.cast("int").alias("out_min"))


def maternity_credit(worked: DataFrame, windows: DataFrame, params: Params) -> DataFrame:
    """Adds the maternity allowance on days inside a maternity window: a day
    of at least ``maternity_credit_atleast`` minutes gains up to M minutes,
    never past the standard."""
    m = params.maternity_min
    j = worked.join(windows.select("employee_id", "window_start", "window_end"), "employee_id")
    j = j.where(F.col("work_date").between(F.col("window_start"), F.col("window_end")))
    w, std = F.col("worked"), F.col("std")
    credited = (F.when(w.isNull(), None)
                .when((w >= params.maternity_credit_atleast) & (std > w), w + F.least(F.lit(m), std - w))
                .otherwise(w))
    return j.select("employee_id", "work_date", "worked", credited.cast("int").alias("credited"))


def leave_flags(leave: DataFrame) -> DataFrame:
    """Per employee-day: any leave, full-day leave, total, start-side and
    end-side hours (copies once, null hours as 0)."""
    lv = distinct_leave(leave).withColumn("hours", F.coalesce(F.col("hours"), F.lit(0.0)))
    return lv.groupBy("employee_id", "work_date").agg(
        F.lit(True).alias("has_leave"),
        F.max(F.col("leave_part") == 3).alias("full_leave"),
        F.sum("hours").alias("leave_hours"),
        F.sum(F.when(F.col("leave_part").isin(1, 4), F.col("hours")).otherwise(0.0)).alias("start_hours"),
        F.sum(F.when(F.col("leave_part").isin(2, 5), F.col("hours")).otherwise(0.0)).alias("end_hours"))


# Full-day leave on a workday with punches: 0 clears the times and keeps the
# leave; 1 drops the leave when the day is complete; 2 clears the times when
# under POLICY2_MIN_WORKED minutes were worked; 3 drops the leave when more than
# POLICY3_MIN_WORKED were worked; 4 keeps both.
LEAVE_POLICIES = (0, 1, 2, 3, 4)
POLICY2_MIN_WORKED = 120
POLICY3_MIN_WORKED = 240


def resolve_leave_conflicts(periods: DataFrame, day_types: DataFrame, leave: DataFrame,
                            policy: int = 0, shifts: DataFrame | None = None) -> DataFrame:
    """Reconciles full-day leave with punches on the same workday.

    ``policy`` is one of ``LEAVE_POLICIES`` (0 by default).  Policies 2 and 3
    judge the minutes worked inside the shift, so they need ``shifts``.
    Returns the day's in and out and ``leave_kept``.
    """
    if policy not in LEAVE_POLICIES:
        raise ValueError(f"unknown full-day leave policy {policy}")
    j = (periods.join(day_types, ["employee_id", "work_date"], "left")
         .join(leave_flags(leave), ["employee_id", "work_date"], "left"))
    conflict = (F.col("day_type") == 0) & F.coalesce(F.col("full_leave"), F.lit(False))
    has_leave = F.coalesce(F.col("has_leave"), F.lit(False))
    complete = F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()
    if policy in (2, 3):
        if shifts is None:
            raise ValueError("leave policies 2 and 3 need the shift table")
        w = worked_minutes(periods, shifts).select("employee_id", "work_date", "shift_id",
                                                   F.col("worked").alias("_worked"))
        j = j.join(w, ["employee_id", "work_date", "shift_id"], "left")
    worked = F.coalesce(F.col("_worked"), F.lit(0)) if policy in (2, 3) else F.lit(0)
    clear = {0: conflict, 1: F.lit(False), 2: conflict & (worked < POLICY2_MIN_WORKED),
             3: F.lit(False), 4: F.lit(False)}[policy]
    drop_leave = {0: F.lit(False), 1: conflict & complete, 2: F.lit(False),
                  3: conflict & (worked > POLICY3_MIN_WORKED), 4: F.lit(False)}[policy]
    clear = F.coalesce(clear, F.lit(False))
    drop_leave = F.coalesce(drop_leave, F.lit(False))
    return j.select("employee_id", "work_date",
                    F.when(clear, None).otherwise(F.col("in_ts")).cast("timestamp_ntz").alias("in_ts"),
                    F.when(clear, None).otherwise(F.col("out_ts")).cast("timestamp_ntz").alias("out_ts"),
                    (has_leave & ~drop_leave).alias("leave_kept"))


def fill_exempt_attendance(periods: DataFrame, shifts: DataFrame, scope: DataFrame,
                           day_types: DataFrame, leave: DataFrame) -> DataFrame:
    """Shift times for punch-exempt staff on workdays.

    Under 8 h of leave a missing or late in becomes the start (moved on by
    start-side leave) and a missing or early out the end (moved back by
    end-side leave).  With 8 h or more, times equal to the shift's edges
    are cleared.
    """
    exempt = scope.where(F.col("punch_exempt")).select("employee_id")
    workdays = day_types.where(F.col("day_type") == 0).select("employee_id", "work_date")
    j = (with_shift(periods.join(exempt, "employee_id", "left_semi")
                    .join(workdays, ["employee_id", "work_date"], "left_semi"), shifts)
         .join(leave_flags(leave), ["employee_id", "work_date"], "left"))
    ws_ts, we_ts = at_minute("work_date", "ws"), at_minute("work_date", "we")
    lv = F.coalesce(F.col("leave_hours"), F.lit(0.0))
    start_s = (F.coalesce(F.col("start_hours"), F.lit(0.0)) * 3600).cast("long")
    end_s = (F.coalesce(F.col("end_hours"), F.lit(0.0)) * 3600).cast("long")
    i, o = F.col("in_ts"), F.col("out_ts")
    in_fill = F.when(i.isNull() | (i > ws_ts), add_seconds(ws_ts, start_s)).otherwise(i)
    out_fill = F.when(o.isNull() | (o < we_ts), add_seconds(we_ts, -end_s)).otherwise(o)
    in_clear = F.when((i == ws_ts) | (i == we_ts), None).otherwise(i)
    out_clear = F.when((o == ws_ts) | (o == we_ts), None).otherwise(o)
    return j.select("employee_id", "work_date",
                    F.when(lv < 8, in_fill).otherwise(in_clear).cast("timestamp_ntz").alias("in_ts"),
                    F.when(lv < 8, out_fill).otherwise(out_clear).cast("timestamp_ntz").alias("out_ts"))


def scale_to_paid_hours(worked: DataFrame, shifts: DataFrame, leave: DataFrame) -> DataFrame:
    """Worked minutes on the scale of the shift row's paid hours.

    Paid absence leave lowers what is due that day; time beyond it doesn't
    count.  What the row pays, less all absence leave, is earned in
    proportion.  Half days thus have a standard of their own.
    """
    day = ["employee_id", "work_date"]
    minutes = F.coalesce("hours", F.lit(0.0)) * 60
    off = (distinct_leave(leave).where(F.col("category") == 1).groupBy(*day)
           .agg(F.sum(minutes).alias("leave"), F.sum(F.when(F.col("paid_rate") > 0, minutes)).alias("paid_leave")))
    pay = F.broadcast(shifts.select("shift_id", (F.coalesce("paid_hours", F.lit(0.0)) * 60).alias("paid")))
    d = worked.join(pay, "shift_id").join(off, day, "left")
    due = F.col("std") - F.coalesce("paid_leave", F.lit(0.0))
    d = d.withColumn("due", F.when(due > 0, due).otherwise(F.lit(480.0)))
    capped = F.when(F.col("worked").isNotNull(), F.least(F.col("worked").cast("double"), F.col("due")))
    scaled = capped * (F.col("paid") - F.coalesce("leave", F.lit(0.0))) / F.col("due")
    return d.select(*day, F.col("due").cast("int").alias("due_min"),
                    F.when((capped > 0) & (F.col("due") != F.col("paid")), scaled).otherwise(capped)
                    .cast("int").alias("paid_min"))


# ---------------------------------------------------------------------------
# Period adjustments

MATERNITY_FORGIVEN_LATE = 30   # option 1 forgives lateness up to this many minutes
EXCUSED_LEAVE_CODE = "FWC"     # leave that excuses a missing punch (work away from site)


def maternity_shift_times(periods: DataFrame, shifts: DataFrame, windows: DataFrame,
                          option: int, params: Params) -> DataFrame:
    """Moves the times of complete first periods inside a maternity window.

    Option 1: lateness up to 30 minutes is forgiven (the in becomes the
    start), otherwise the in moves M earlier.  Option 2: an early out moves
    M later.  Option 3: whichever side is worse moves, the out on a tie.
    Option 0 changes nothing.
    """
    m = params.maternity_min
    j = (with_shift(periods.where((F.col("period") == 0) & F.col("in_ts").isNotNull()
                                  & F.col("out_ts").isNotNull()), shifts)
         .join(windows.select("employee_id", "window_start", "window_end"), "employee_id")
         .where(F.col("work_date").between(F.col("window_start"), F.col("window_end"))))
    late = F.greatest(in_minute() - F.col("ws"), F.lit(0))
    early = F.greatest(F.col("we") - out_minute(), F.lit(0))
    ws_ts = at_minute("work_date", "ws")
    fix_in = F.when(late <= MATERNITY_FORGIVEN_LATE, ws_ts).otherwise(
        F.timestamp_add("MINUTE", F.lit(-m), F.col("in_ts")))
    fix_out = F.timestamp_add("MINUTE", F.lit(m), F.col("out_ts"))
    move_in = {0: F.lit(False), 1: late > 0, 2: F.lit(False), 3: (late > 0) & (late > early)}[option]
    move_out = {0: F.lit(False), 1: F.lit(False), 2: early > 0, 3: (early > 0) & (early >= late)}[option]
    return j.select("employee_id", "work_date", "shift_id", "period",
                    F.when(move_in, fix_in).otherwise(F.col("in_ts")).alias("in_ts"),
                    F.when(move_out, fix_out).otherwise(F.col("out_ts")).alias("out_ts"))


def fill_excused_punches(periods: DataFrame, shifts: DataFrame, leave: DataFrame) -> DataFrame:
    """Work-away leave fills a missing in (leave parts 1, 3, 4) or out
    (parts 2, 3, 5) with the shift's start or end."""
    fwc = (distinct_leave(leave).where(F.col("leave_code") == EXCUSED_LEAVE_CODE)
           .groupBy("employee_id", "work_date")
           .agg(F.max(F.col("leave_part").isin(1, 3, 4)).alias("_fill_in"),
                F.max(F.col("leave_part").isin(2, 3, 5)).alias("_fill_out")))
    j = with_shift(periods, shifts).join(fwc, ["employee_id", "work_date"], "left")
    fill_in = F.coalesce(F.col("_fill_in"), F.lit(False)) & F.col("in_ts").isNull()
    fill_out = F.coalesce(F.col("_fill_out"), F.lit(False)) & F.col("out_ts").isNull()
    return j.select("employee_id", "work_date", "shift_id", "period",
                    F.when(fill_in, at_minute("work_date", "ws")).otherwise(F.col("in_ts")).alias("in_ts"),
                    F.when(fill_out, at_minute("work_date", "we")).otherwise(F.col("out_ts")).alias("out_ts"),
                    (fill_in | fill_out).alias("filled"))


def cap_by_leave(worked: DataFrame, leave: DataFrame) -> DataFrame:
    """On days with hand-entered leave that counts as absence (category 1,
    not generated), each period's worked minutes are capped at the standard
    less the leave minutes."""
    lv = (distinct_leave(leave).where((F.col("category") == 1) & ~F.col("is_generated"))
          .groupBy("employee_id", "work_date")
          .agg(F.round(F.sum(F.coalesce(F.col("hours"), F.lit(0.0))) * 60).cast("int").alias("_lv")))
    j = worked.join(lv, ["employee_id", "work_date"], "left")
    cap = F.greatest(F.col("std") - F.col("_lv"), F.lit(0))
    capped = F.when(F.col("_lv").isNotNull(), F.least(F.col("worked"), cap)).otherwise(F.col("worked"))
    return j.withColumn("worked", capped.cast("int")).select(*worked.columns)


def remove_overlaps(periods: DataFrame) -> DataFrame:
    """Drops a period that starts at or before the previous period's out on
    the same day."""
    from pyspark.sql import Window

    w = Window.partitionBy("employee_id", "work_date").orderBy("period")
    prev_out = F.max("out_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (periods.withColumn("_prev", prev_out)
            .where(F.col("_prev").isNull() | F.col("in_ts").isNull() | (F.col("in_ts") > F.col("_prev")))
            .drop("_prev"))
