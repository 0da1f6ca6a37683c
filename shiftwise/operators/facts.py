"""Base facts of the pay calculation, and the overtime that they allow.

``attendance_facts`` puts every stored attendance period on the minute axis with
the shift edges it is judged by.  ``clamp_to_overtime_windows`` cuts periods to the
hours in which a shift allows overtime, ``window_segments`` takes the overtime from
them, and ``deduct_breaks`` takes unpaid breaks from its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import minute_of_axis
from shiftwise.operators.calendar import NON_ABSENCE_CODES, distinct_leave
from shiftwise.operators.shifts import shift_axis

DAY = ["employee_id", "work_date"]
SNAP_MIN = 30   # time beyond the shift that is shorter than this doesn't count


def attendance_facts(attendance: DataFrame, rosters: DataFrame, shifts: DataFrame, day_types: DataFrame, leave: DataFrame,
                     maternity: DataFrame) -> DataFrame:
    """Stored periods of scheduled days, with day type, absence leave and maternity flag.

    On days split around the break, the first period is judged by the shift's first
    half and the second by its second half.
    """
    rows = (attendance.dropDuplicates([*DAY, "period"]).where("in_ts is not null or out_ts is not null")
            .join(rosters.dropDuplicates(DAY).select(*DAY, "shift_id"), DAY)
            .select(*DAY, "period", "shift_id", minute_of_axis("in_ts", "work_date").alias("in_min"),
                    minute_of_axis("out_ts", "work_date").alias("out_min")))
    day = Window.partitionBy(*DAY)
    rows = rows.withColumn("_first", F.min("in_min").over(day)).withColumn("_last", F.max("out_min").over(day))
    rows = rows.join(F.broadcast(shift_axis(shifts).select("shift_id", "ws", "we", "bs", "be")), "shift_id", "left")
    split = (F.col("bs") >= F.col("ws")) & (F.col("be") >= F.col("bs")) & (F.col("be") <= F.col("we"))
    second = split & (F.col("period") == 1) & (F.col("in_min") > F.col("_first"))
    first = split & (F.col("period") == 0) & (F.col("in_min") == F.col("_first")) & (F.col("out_min") < F.col("_last"))
    absence = (distinct_leave(leave).where((F.col("category") == 1) & ~F.col("leave_code").isin(*NON_ABSENCE_CODES))
               .groupBy(*DAY).agg(F.max("leave_part").alias("_part"), F.sum(F.coalesce("hours", F.lit(0.0))).alias("_hours")))
    windows = maternity.select("employee_id", "window_start", "window_end")
    inside = F.coalesce(F.col("work_date").between(F.col("window_start"), F.col("window_end")), F.lit(False))
    return (rows.join(day_types.select(*DAY, "day_type"), DAY, "left").join(absence, DAY, "left")
            .join(windows, "employee_id", "left")
            .select(*DAY, "period", "shift_id", "day_type", "in_min", "out_min",
                    F.when(second, F.col("be")).otherwise(F.col("ws")).cast("int").alias("start_min"),
                    F.when(first, F.col("bs")).otherwise(F.col("we")).cast("int").alias("end_min"),
                    F.coalesce("_part", F.lit(0)).alias("leave_part"), F.coalesce("_hours", F.lit(0.0)).alias("leave_hours"),
                    inside.alias("maternity")))


def overtime_windows(shifts: DataFrame) -> DataFrame:
    """Each shift row's break and overtime windows on its axis."""
    def after(edge: str) -> Column:
        return F.when(F.col(edge) < F.col("start_min"), F.col(edge) + 1440).otherwise(F.col(edge))

    return shift_axis(shifts).select(
        "shift_id", "we", "bs", "be", "band_adjust_min", (F.col("end_min") <= F.col("start_min")).alias("overnight"),
        F.col("ot_before_start_min").alias("before_from"), F.col("ot_before_end_min").alias("before_to"),
        after("ot_after_start_min").alias("after_from"), after("ot_after_end_min").alias("after_to"))


def clamp_to_overtime_windows(facts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Complete periods cut to the overtime windows of their shift, with ``shift_id``.

    On workdays the shift ends where overtime begins.  Times a little outside the
    shift count as its edges, and days with too little beyond them are dropped;
    in a maternity window late departures stay as they are and no day is dropped.
    """
    d = facts.dropna(subset=["day_type", "in_min", "out_min", "start_min", "end_min"]).join(
        F.broadcast(overtime_windows(shifts)), "shift_id")
    work, free = F.col("day_type") == 0, F.col("day_type") != 0
    i, o, ws, we = (F.col(c) for c in ("in_min", "out_min", "start_min", "end_min"))
    earlier_end = F.col("after_from").isNotNull() & (~F.col("overnight") | (F.col("after_from") < we))
    d = d.withColumns({"start_min": F.when(work, F.greatest(ws, "before_to")).otherwise(ws),
                       "end_min": F.when(work & earlier_end, F.col("after_from")).otherwise(we)})
    d = d.withColumns({"in_min": F.greatest(i, "before_from"), "out_min": F.least(o, "after_to")})
    d = d.withColumns({"in_min": F.when((ws - i).between(1, SNAP_MIN - 1), ws).otherwise(i),
                       "out_min": F.when(~F.col("maternity") & (o - we).between(1, SNAP_MIN - 1), we).otherwise(o)})
    d = d.withColumns({"in_min": F.when(free & i.between(F.col("bs"), F.col("be")), F.col("be")).otherwise(i),
                       "out_min": F.when(free & o.between(F.col("bs"), F.col("be")), F.col("bs")).otherwise(o)})
    little = (o - i < SNAP_MIN) | ((ws - i < SNAP_MIN) & (o - we < SNAP_MIN))
    return (d.where(~(work & ~F.col("maternity") & little))
            .select(*DAY, "period", "day_type", "in_min", "out_min", "start_min", "end_min", "shift_id"))


def window_segments(clamped: DataFrame, eligible: DataFrame, shifts: DataFrame, params: Params = Params()) -> DataFrame:
    """Overtime before (1) and after the shift (2), and inside it on rest days (3), of eligible staff."""
    p = params
    d = (clamped.join(eligible.where("eligible").select("employee_id"), "employee_id", "left_semi")
         .join(F.broadcast(shift_axis(shifts).select("shift_id", "bs")), "shift_id"))
    i, o, ws, we = (F.col(c) for c in ("in_min", "out_min", "start_min", "end_min"))

    def segment(category: int, start: Column, end: Column, counts: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), start.alias("from_min"), end.alias("to_min"), counts.alias("_ok"))

    before_to, after_from = F.least(ws, o), F.greatest(i, we)
    segments = F.array(
        segment(1, i, before_to, (before_to - i >= p.ot_min_before) & (i <= F.coalesce("bs", we))),
        segment(2, after_from, o, o - after_from >= p.ot_min_after - p.ot_after_slack),
        segment(3, F.greatest(i, ws), F.least(o, we), F.col("day_type").isin(1, 2) & (o - i >= p.ot_min_rest)))
    return d.select(*DAY, "period", "day_type", "shift_id", F.inline(segments)).where("_ok").drop("_ok")


def deduct_breaks(segments: DataFrame, bands: DataFrame, shifts: DataFrame, deductions: DataFrame,
                  params: Params = Params()) -> DataFrame:
    """Pieces of the segments by rate band, with their length before and after unpaid breaks.

    ``deductions`` (shift_id, from_min, to_min, minutes) are taken from pieces that
    contain them, several of a shift together.  Then go the shift's own break and, on
    rest days, the pause before overtime begins, each only if that much is left.
    """
    d = (segments.join(F.broadcast(overtime_windows(shifts)), "shift_id")
         .join(F.broadcast(bands.select("day_type", "kind", "range_no", F.col("from_min").alias("_bf"), F.col("to_min").alias("_bt"))),
               "day_type")
         .join(F.broadcast(deductions.groupBy("shift_id").agg(F.collect_list(F.struct("from_min", "to_min", "minutes")).alias("_cuts"))),
               "shift_id", "left"))
    move = F.coalesce("band_adjust_min", F.lit(0))
    d = (d.withColumn("from_min", F.greatest("from_min", F.col("_bf") + move))
         .withColumn("to_min", F.least("to_min", F.col("_bt") + move)).where("to_min > from_min"))
    lo, hi, left = F.col("from_min"), F.col("to_min"), F.col("net_min")
    contained = F.filter("_cuts", lambda c: (c["from_min"] >= lo) & (c["to_min"] <= hi))
    cut = F.coalesce(F.aggregate(contained, F.lit(0), lambda total, c: total + c["minutes"]), F.lit(0))
    d = d.withColumn("gross_min", hi - lo).withColumn("net_min", hi - lo - cut)
    rest, pause = F.col("be") - F.col("bs"), F.col("after_from") - F.col("we")
    in_rest = (F.col("bs") > lo) & (F.col("be") < hi)
    in_pause = ((F.col("day_type") != 0) & (F.col("range_no") == 1) & (pause > 0)
                & (F.col("after_from") > lo) & (F.col("after_from") < hi))
    for inside, minutes in ((in_rest, rest), (in_pause, pause)):
        d = d.withColumn("net_min", F.when(inside & (left >= minutes), left - minutes).otherwise(left))
    return (d.withColumn("net_min", F.greatest(left, F.lit(0)))
            .select(*DAY, "period", "category", "kind", "range_no", *[F.col(c).cast("int").alias(c) for c in (
                "from_min", "to_min", "gross_min", "net_min")],
                    (F.floor(F.col("net_min") / params.ot_round_min) * params.ot_round_min / 60.0).cast("double").alias("hours")))


# Duty allowances: a table of rules, the first that fits counts.  Null matches everything.
ALLOWANCE_SCHEMA = ("rule_no int, employee_type_id int, shift_code string, early_over_min int, late_over_min int, "
                    "hours double, kind int")
ALLOWANCE_CATEGORY = 0


def duty_allowance(facts: DataFrame, employees: DataFrame, shifts: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows of fixed hours for days on which staff arrived early and left late for duty.

    Days whose row of that kind ``ledger`` already keeps get none, so a second run adds nothing.
    """
    columns = [c.split()[0] for c in ALLOWANCE_SCHEMA.split(", ")]
    listed = rules.agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_rules"))  # one row
    d = (facts.groupBy(*DAY, "shift_id").agg(F.min(F.col("in_min") - F.col("start_min")).alias("_in"),
                                             F.max(F.col("out_min") - F.col("end_min")).alias("_out"))
         .join(employees.select("employee_id", "employee_type_id"), "employee_id")
         .join(F.broadcast(shift_axis(shifts).select("shift_id", "shift_code")), "shift_id").crossJoin(F.broadcast(listed)))

    def fits(r: Column) -> Column:
        return (F.coalesce(r["employee_type_id"] == F.col("employee_type_id"), r["employee_type_id"].isNull())
                & F.coalesce(r["shift_code"] == F.col("shift_code"), r["shift_code"].isNull())
                & (-F.col("_in") > r["early_over_min"]) & (F.col("_out") > r["late_over_min"]))

    rows = d.withColumn("_r", F.get(F.filter("_rules", fits), 0)).where("_r is not null").select(
        *DAY, F.lit(ALLOWANCE_CATEGORY).alias("category"), F.col("_r.kind").alias("kind"), F.col("_r.hours").alias("hours"),
        F.lit(False).alias("approved"), F.lit(1).alias("status"))
    return rows.join(ledger.select(*DAY, "category", "kind"), [*DAY, "category", "kind"], "left_anti")
