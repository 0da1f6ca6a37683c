"""Late arrival and early departure on known-shift workdays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import at_minute, seconds_of_axis
from shiftwise.operators.calendar import daily_leave
from shiftwise.operators.shifts import shift_axis
from shiftwise.operators.worked import with_shift


def late_early_detail(periods: DataFrame, shifts: DataFrame, day_types: DataFrame,
                      leave: DataFrame, grace: DataFrame) -> DataFrame:
    """Late and early minutes with the shift edges and punch times kept.

    Workdays without any leave.  Seconds late (in after the start) and early
    (out before the end) are rounded up to minutes; a value within the
    calculator grace is forgiven, one above it counts in full.
    """
    workdays = day_types.where(F.col("day_type") == 0).select("employee_id", "work_date")
    on_leave = leave.select("employee_id", "work_date")
    j = (with_shift(periods.join(workdays, ["employee_id", "work_date"], "left_semi")
                    .join(on_leave, ["employee_id", "work_date"], "left_anti"), shifts)
         .join(grace.select("employee_id", "calculator_grace"), "employee_id", "left"))
    late_s = seconds_of_axis("in_ts", "work_date") - F.col("ws") * 60
    early_s = F.col("we") * 60 - seconds_of_axis("out_ts", "work_date")
    g = F.coalesce(F.col("calculator_grace"), F.lit(0))

    def minutes(s):
        s = F.when(s > 0, s).otherwise(F.lit(0))
        up = F.ceil(s / 60).cast("int")
        return F.coalesce(F.when(up <= g, F.lit(0)).otherwise(up), F.lit(0))

    return j.select("employee_id", "work_date", minutes(late_s).alias("late_min"),
                    minutes(early_s).alias("early_min"), "in_ts", "out_ts",
                    at_minute("work_date", "ws").alias("ws_ts"),
                    at_minute("work_date", "we").alias("we_ts"))


def late_early_minutes(detail: DataFrame) -> DataFrame:
    return detail.select("employee_id", "work_date", "late_min", "early_min")


def late_early_events(detail: DataFrame, published: DataFrame) -> DataFrame:
    """Ledger rows: kind 1 from the start to the late in, kind 2 from the early
    out to the end; days paid exactly 8 hours are left out."""
    eight = published.where(F.col("worked_hours") == 8.0).select("employee_id", "work_date")
    d = detail.join(eight, ["employee_id", "work_date"], "left_anti")
    rows = F.array(
        F.struct(F.lit(1).alias("kind"), F.col("ws_ts").alias("from_ts"),
                 F.col("in_ts").alias("to_ts"), F.col("late_min").alias("amount")),
        F.struct(F.lit(2).alias("kind"), F.col("out_ts").alias("from_ts"),
                 F.col("we_ts").alias("to_ts"), F.col("early_min").alias("amount")))
    return (d.select("employee_id", "work_date", F.inline(rows))
            .where(F.col("amount") > 0)
            .select("employee_id", "work_date", "kind", "from_ts", "to_ts", "amount",
                    F.lit(True).alias("deduct"), F.lit(1).alias("status")))


def maternity_late_offset(minutes: DataFrame, windows: DataFrame, params: Params) -> DataFrame:
    """Spends the daily maternity allowance M on lateness, then early leave,
    when lateness is at least 20 or early leave at most 30."""
    m = params.maternity_min
    j = (minutes.join(windows.select("employee_id", "window_start", "window_end"), "employee_id")
         .where(F.col("work_date").between(F.col("window_start"), F.col("window_end"))))
    late, early = F.col("late_min"), F.col("early_min")
    spend = (late >= 20) | (early <= 30)
    new_late = F.greatest(F.lit(0), late - m)
    new_early = F.greatest(F.lit(0), early - F.greatest(F.lit(0), m - late))
    return j.select("employee_id", "work_date",
                    F.when(spend, new_late).otherwise(late).cast("int").alias("late_min"),
                    F.when(spend, new_early).otherwise(early).cast("int").alias("early_min"))


LEAVE_STEP_MIN = 20   # lateness or a gap shorter than this is not set against leave


def offset_partial_leave(periods: DataFrame, shifts: DataFrame, day_types: DataFrame, leave: DataFrame,
                         grace: DataFrame) -> DataFrame:
    """Late and early minutes of workdays with leave, after the leave.

    Leave at the start of the day moves the arrival earlier, leave at its end
    the departure later; a side on time passes its leave to the other.  Times
    inside the break count as its edge, before and after, and leave that
    spans the break skips it.
    """
    day = ["employee_id", "work_date"]
    ax = shift_axis(shifts).select("shift_id", "ws", "we", "bs", "be")
    sided = daily_leave(leave).select(*day, "start_hours", "end_hours")
    d = (periods.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull())
         .join(day_types.where(F.col("day_type") == 0).select(*day), day, "left_semi")
         .join(sided, day).join(F.broadcast(ax), "shift_id")
         .join(grace.select("employee_id", "calculator_grace"), "employee_id", "left"))
    d = d.select(*day, F.coalesce("calculator_grace", F.lit(0)).alias("g"),
                 *[(F.col(c) * 60).alias(c) for c in ("ws", "we", "bs", "be")],
                 *[F.round(F.col(c) * 3600).cast("long").alias(n) for c, n in (("start_hours", "l1"), ("end_hours", "l2"))],
                 seconds_of_axis("in_ts", "work_date").alias("i"), seconds_of_axis("out_ts", "work_date").alias("o"))
    i, o, ws, we, bs, be, l1, l2 = map(F.col, ("i", "o", "ws", "we", "bs", "be", "l1", "l2"))
    late, early = i - ws >= LEAVE_STEP_MIN * 60, we - o > LEAVE_STEP_MIN * 60
    zero = F.lit(0)
    steps = [  # without a break every comparison with it is null, and the time stays
        (F.when(i.between(bs, be), F.when(l1 > 0, bs).otherwise(be)).otherwise(i),
         F.when(o.between(bs, be), be).otherwise(o)),
        (F.when((i > be) & (i - l1 < be), i - (be - bs)).otherwise(i),
         F.when((o < bs) & (o + l2 > bs), o + (be - bs)).otherwise(o)),
        (i - F.when(late, l1).otherwise(zero) - F.when(early, zero).otherwise(l2),
         o + F.when(late, zero).otherwise(l1) + F.when(early, l2).otherwise(zero)),
        (F.when(i.between(bs, be), be).otherwise(i),
         F.when(o.between(bs, be), F.when(l1 > 0, be).otherwise(bs)).otherwise(o)),
    ]
    for new_in, new_out in steps:
        d = d.select(*day, "g", "ws", "we", "bs", "be", "l1", "l2", new_in.alias("i"), new_out.alias("o"))

    def minutes(seconds):
        up = F.ceil(F.greatest(seconds, zero) / 60).cast("int")
        return F.when(up <= F.col("g"), zero).otherwise(up)

    return d.select(*day, minutes(i - ws).alias("late_min"), minutes(we - o).alias("early_min"))


def allocate_leave_to_periods(attendance: DataFrame, known: DataFrame, leave: DataFrame) -> DataFrame:
    """Partial leave drawn against the gaps of days with several periods.

    ``attendance`` has the stored periods, ``known`` the days' shifts.  A
    period has a gap before the break's start and one after the shift's start
    or the break's end.  Gaps draw on the day's start-side leave first, then
    on its end-side leave, period by period, each gap once; a day never draws
    more than its leave.
    """
    day = ["employee_id", "work_date"]
    rows = attendance.dropDuplicates([*day, "period"]).join(
        known.where(F.col("bs").isNotNull() & F.col("be").isNotNull()).select(*day, "ws", "bs", "be"), day)
    came, left = seconds_of_axis("in_ts", "work_date"), seconds_of_axis("out_ts", "work_date")
    start = F.when(came > F.col("bs") * 60, F.col("be")).otherwise(F.col("ws")) * 60
    item = F.struct("period", F.floor((F.col("bs") * 60 - left) / 60).cast("int").alias("out"),
                    F.floor((came - start) / 60).cast("int").alias("in"))
    g = rows.groupBy(*day).agg(F.array_sort(F.collect_list(item)).alias("periods")).where(
        F.exists("periods", lambda p: p["period"] > 0))
    g = g.join(daily_leave(leave).select(*day, "start_hours", "end_hours"), day, "left")

    def balance(c):
        return F.round(F.coalesce(F.col(c), F.lit(0.0)) * 60).cast("int")

    def draw(gap, left_over, drawn):
        """What a gap takes of one balance, if it has not drawn yet."""
        return F.when((gap >= LEAVE_STEP_MIN) & (drawn == 0), F.least(gap, left_over)).otherwise(F.lit(0))

    def step(acc, p):
        out1 = draw(p["out"], acc["s"], F.lit(0))
        in1 = draw(p["in"], acc["s"] - out1, F.lit(0))
        out2 = draw(p["out"], acc["e"], out1)
        in2 = draw(p["in"], acc["e"] - out2, in1)
        row = F.struct(p["period"].alias("period"), (out1 + out2).alias("out_excused"), (in1 + in2).alias("in_excused"))
        return F.struct((acc["s"] - out1 - in1).alias("s"), (acc["e"] - out2 - in2).alias("e"),
                        F.concat(acc["rows"], F.array(row)).alias("rows"))

    none = F.array().cast("array<struct<period:int,out_excused:int,in_excused:int>>")
    first = F.struct(balance("start_hours").alias("s"), balance("end_hours").alias("e"), none.alias("rows"))
    return g.select(*day, F.inline(F.aggregate("periods", first, step, lambda acc: acc["rows"])))
