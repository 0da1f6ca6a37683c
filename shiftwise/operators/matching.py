"""Matching punches to shifts.

Two paths share one input shape, ``punch_minutes`` (one row per employee,
work date and axis minute):

* known-shift days (``pin_known_shifts``) take their in and out by tiers
  around the rostered shift's start and end;
* other days get one candidate per allowed shift, each with the punches that
  shift would use, for scoring.

Every tier is a conditional ``min``/``max`` over the minute rows of a day,
so one join and one aggregation replace a join per tier.  "Latest before a
bound" tiers that also need a lower bound relative to the chosen arrival use
the fact that the latest punch overall is the only one that can qualify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import at_minute, clean_code, minute_of_axis
from shiftwise.operators.scope import org_flags
from shiftwise.operators.shifts import shift_array, shift_axis, shift_definitions


def _earliest(cond: Column, ts: str = "first_ts") -> Column:
    return F.min(F.when(cond, F.col(ts)))


def _latest(cond: Column, ts: str = "last_ts") -> Column:
    return F.max(F.when(cond, F.col(ts)))


def _latest_until(bound: Column, lower: Column | None = None, first: str = "first_ts",
                  last: str = "last_ts") -> Column:
    """Latest punch at or before a whole-minute bound (timestamps).  In the
    bound's own minute only a punch exactly on it qualifies, which is that
    minute's first punch."""
    ok_last = F.col(last) <= bound
    ok_first = F.col(first) <= bound
    if lower is not None:
        ok_last = ok_last & (F.col(last) >= lower)
        ok_first = ok_first & (F.col(first) >= lower)
    return F.max(F.when(ok_last, F.col(last)).when(ok_first, F.col(first)))


def _earliest_from(lower: Column, upper: Column, first: str = "first_ts") -> Column:
    """Earliest punch in [lower, upper] for whole-minute bounds."""
    return F.min(F.when((F.col(first) >= lower) & (F.col(first) <= upper), F.col(first)))


# ---------------------------------------------------------------------------
# Candidate path


def candidate_days(clean: DataFrame) -> DataFrame:
    """Distinct employee-days with at least one clean punch."""
    return clean.select("employee_id", F.to_date("ts").alias("work_date")).distinct()


def candidate_shifts(clean: DataFrame, normalized: DataFrame) -> DataFrame:
    """One row per employee-day with punches and allowed shift, score 0.

    With no shift-group assignments every normalised shift is allowed.  The
    shift rows are a fixed rule table, expanded as a literal array.
    """
    arr = shift_array(shift_definitions(normalized))
    return (candidate_days(clean)
            .select("employee_id", "work_date", F.explode(arr).alias("s"))
            .select("employee_id", "work_date", "s.shift_code", "s.is_office",
                    F.lit(0).alias("score")))


def match_candidate_punches(minutes: DataFrame, normalized: DataFrame,
                            params: Params = Params()) -> DataFrame:
    """For every candidate shift of a day, the in and out it would use.

    ``minutes`` is ``punch_minutes`` over clean punches with the debounce
    flag; days are those with a clean punch on the date, matching reads the
    kept punches.  The search window is [ws - 300, ws + 1080], ending by
    ws + 840 for night shifts.  In: earliest within 60 of ws, else earliest
    within 330 in the window.  Out: latest within 60 of we (up to we + 120
    when that is before we), else latest within 320 of we in the window and
    at least 20 minutes after the in.  Shifts look their punches up in the
    day's own short list, so candidates are never moved between tasks.
    """
    p = params
    kept = F.when(F.col("first_kept").isNotNull(), F.struct("m", "first_kept", "last_kept"))
    days = (minutes.groupBy("employee_id", "work_date").agg(F.max("own").alias("_own"), F.collect_list(kept).alias("_ps"))
            .where("_own"))
    g = days.select("employee_id", "work_date", "_ps", F.explode(shift_array(shift_definitions(normalized))).alias("s"))
    ws, we = F.col("s.ws"), F.col("s.we")
    win_hi = ws + F.when(F.col("s.is_night"), min(p.search_after_min, p.night_search_after_min)).otherwise(p.search_after_min)

    def punches(low: Column, high: Column) -> Column:
        return F.filter("_ps", lambda q: (q["m"] >= low) & (q["m"] <= high))

    def around(edge: Column, reach: int) -> Column:
        """Punches this close to a shift's edge, in the search window."""
        return punches(F.greatest(edge - reach, ws - p.search_before_min), F.least(edge + reach, win_hi))

    def near(edge: Column) -> Column:
        return punches(edge - p.cand_near_min, edge + p.cand_near_min)

    first = F.coalesce(F.array_min(near(ws)), F.array_min(around(ws, p.cand_far_in_min)))
    last = F.array_max(near(we))
    extended = F.array_max(punches(we - p.cand_near_min, we + p.cand_out_extend_min))
    g = g.select("*", first.alias("_in"), F.when(last["m"] < we, extended).otherwise(last).alias("_near"))
    far = F.array_max(around(we, p.cand_far_out_min))
    g = g.withColumn("_out", F.coalesce("_near", F.when(F.col("_in").isNotNull(), far)))
    out = F.when(F.col("_near").isNotNull() | (F.col("_out.m") >= F.col("_in.m") + p.cand_out_after_in_min), F.col("_out"))
    return g.select("employee_id", "work_date", "s.shift_code", "s.is_office",
                    F.col("_in.first_kept").alias("in_ts"), out["last_kept"].alias("out_ts"),
                    F.col("_in.m").alias("in_m"), out["m"].alias("out_m"), "s.ws", "s.we")


# ---------------------------------------------------------------------------
# Known-shift path


def pin_known_shifts(rosters: DataFrame, shifts: DataFrame, employees: DataFrame,
                     org_units: DataFrame, leave: DataFrame) -> DataFrame:
    """Days whose shift is fixed by an approved roster row.

    Skipped for staff on the double-shift regime and for days with full-day
    leave (the default leave policy clears their times anyway).
    """
    r = rosters.dropDuplicates(["employee_id", "work_date"]).where(F.col("approved"))
    sh = F.broadcast(shifts.select("shift_id", clean_code("shift_code").alias("shift_code")))
    doubles = (org_flags(employees.select("employee_id", "division_id", "department_id",
                                          "section_id", "punch_exempt"), org_units)
               .where(F.col("double_shift")).select("employee_id"))
    full_leave = leave.where(F.col("leave_part") == 3).select("employee_id", "work_date")
    return (r.join(sh, "shift_id")
            .join(doubles, "employee_id", "left_anti")
            .join(full_leave, ["employee_id", "work_date"], "left_anti")
            .select("employee_id", "work_date", "shift_id", "shift_code", "date_status",
                    (F.col("date_status") == 3).alias("frozen")))


def known_days(pinned: DataFrame, shifts: DataFrame) -> DataFrame:
    """Pinned days with their shift's edges on the axis and as timestamps.

    They are dealt by employee, as punches are, so that punches needn't move to them."""
    ax = F.broadcast(shift_axis(shifts).drop("shift_code"))
    d = pinned.join(ax, "shift_id").repartition("employee_id")
    return (d.withColumn("ws_ts", at_minute("work_date", "ws"))
            .withColumn("we_ts", at_minute("work_date", "we")))


def _day_minutes(days: DataFrame, minutes: DataFrame) -> DataFrame:
    return days.join(minutes.drop("own"), ["employee_id", "work_date"], "left")


def match_known_in(days: DataFrame, minutes: DataFrame, params: Params = Params()) -> DataFrame:
    """Arrival of each known-shift day, over debounced punches.

    Tier 1: earliest within 60 minutes of the start; tier 2: latest 1 to 330
    before; tier 3: earliest 0 to 330 after.  The first tier with a punch
    wins.
    """
    p = params
    j = _day_minutes(days, minutes)
    d = F.col("m") - F.col("ws")
    has = F.col("first_kept").isNotNull()
    g = j.groupBy("employee_id", "work_date").agg(
        _earliest(has & (F.abs(d) <= p.known_in_tier1_min), "first_kept").alias("_t1"),
        _latest(has & (-d).between(1, p.known_in_far_min), "last_kept").alias("_t2"),
        _earliest(has & d.between(0, p.known_in_far_min), "first_kept").alias("_t3"))
    tier = (F.when(F.col("_t1").isNotNull(), 1).when(F.col("_t2").isNotNull(), 2)
            .when(F.col("_t3").isNotNull(), 3))
    return g.select("employee_id", "work_date", F.coalesce("_t1", "_t2", "_t3").alias("in_ts"),
                    tier.cast("int").alias("tier"))


def first_in_last_out(days: DataFrame, minutes: DataFrame, params: Params = Params()) -> DataFrame:
    """Single-period attendance of known-shift days over clean punches.

    In: earliest punch from ws - 6 h to we.  Out: latest punch up to
    we + 6 h at least the minimum span after the in; without an in, the
    latest from ws to we + 6 h.
    """
    p = params
    reach = p.filo_reach_min
    j = _day_minutes(days, minutes)
    lo = F.timestamp_add("MINUTE", F.lit(-reach), F.col("ws_ts"))
    hi = F.timestamp_add("MINUTE", F.lit(reach), F.col("we_ts"))
    g = j.groupBy("employee_id", "work_date", "shift_id").agg(
        _earliest_from(lo, F.col("we_ts")).alias("in_ts"),
        _latest_until(hi).alias("_last"),
        _latest_until(hi, F.col("ws_ts")).alias("_alone"))
    span = minute_of_axis("_last", "work_date") - minute_of_axis("in_ts", "work_date")
    out = (F.when(F.col("in_ts").isNull(), F.col("_alone"))
           .when(span >= p.min_span_min, F.col("_last")))
    return g.select("employee_id", "work_date", "shift_id", F.lit(0).alias("period"),
                    "in_ts", out.alias("out_ts"))


def drop_short_spans(known_in: DataFrame, days: DataFrame, minutes: DataFrame,
                     params: Params = Params()) -> DataFrame:
    """Known-shift days with the out taken as the latest clean punch after the
    in up to we + 6 h; a span under the minimum loses its out (``short``)."""
    p = params
    d = days.join(known_in.select("employee_id", "work_date", "in_ts"),
                  ["employee_id", "work_date"])
    hi = F.timestamp_add("MINUTE", F.lit(p.filo_reach_min), F.col("we_ts"))
    g = (_day_minutes(d, minutes)
         .groupBy("employee_id", "work_date", "in_ts")
         .agg(_latest_until(hi).alias("_last")))
    out = F.when(F.col("_last") > F.col("in_ts"), F.col("_last"))
    span = minute_of_axis(out, "work_date") - minute_of_axis("in_ts", "work_date")
    short = F.coalesce(span < p.min_span_min, F.lit(False))
    return g.select("employee_id", "work_date", "in_ts",
                    F.when(short, None).otherwise(out).cast("timestamp_ntz").alias("out_ts"),
                    short.alias("short"))


def in_middle_out(days: DataFrame, minutes: DataFrame, params: Params = Params()) -> DataFrame:
    """In, middle and out over debounced punches.

    In: earliest from ws - 5 h to we; out: latest up to ws + 18 h at least
    the minimum span after the in.  Middle: the first punch strictly between
    them inside the break, else the first strictly between; dropped when
    under the minimum span from either.  Debounced punches are at least two
    minutes apart, so a day holds a bounded list of them.
    """
    p = params
    j = _day_minutes(days, minutes)
    lo = F.timestamp_add("MINUTE", F.lit(-p.search_before_min), F.col("ws_ts"))
    hi = F.timestamp_add("MINUTE", F.lit(p.search_after_min), F.col("ws_ts"))
    in_reach = (F.col("first_kept") >= lo) & (F.col("first_kept") <= hi)
    g = j.groupBy("employee_id", "work_date", "ws_ts", "we_ts", "bs", "be").agg(
        _earliest_from(lo, F.col("we_ts"), "first_kept").alias("in_ts"),
        _latest_until(hi, None, "first_kept", "last_kept").alias("_last"),
        F.collect_list(F.when(in_reach, F.col("first_kept"))).alias("_ps"))
    span = minute_of_axis("_last", "work_date") - minute_of_axis("in_ts", "work_date")
    g = g.withColumn("out_ts", F.when(span >= p.min_span_min, F.col("_last")))
    bs_ts = at_minute("work_date", "bs")
    be_ts = at_minute("work_date", "be")
    between = F.filter("_ps", lambda t: (t > F.col("in_ts")) & (t < F.col("out_ts")))
    in_break = F.filter(between, lambda t: (t >= bs_ts) & (t <= be_ts))
    mid = F.coalesce(F.array_min(in_break), F.array_min(between))
    far = ((minute_of_axis(mid, "work_date") - minute_of_axis("in_ts", "work_date") >= p.min_span_min)
           & (minute_of_axis("out_ts", "work_date") - minute_of_axis(mid, "work_date")
              >= p.min_span_min))
    return g.select("employee_id", "work_date", "in_ts",
                    F.when(far, mid).alias("middle_ts"), "out_ts")


GUARD_OUT_REACH_MIN = 60   # a guard's missing out is the first punch this close to the end


def match_guard_duty(days: DataFrame, periods: DataFrame, minutes: DataFrame,
                     guards: DataFrame) -> DataFrame:
    """Attendance of staff on 24-hour guard duty.

    ``days`` are known-shift days (``known_days``), ``periods`` their single
    periods and ``guards`` the employee ids on the regime.  A missing out
    becomes the earliest punch within an hour of the shift's end.  An
    incomplete day right after a complete one is cleared.  Where a day's out
    is the next day's in, the days form a chain sharing punches; counting
    from the first day of each chain, every second day is cleared.  Order is
    per employee and date.
    """
    g = periods.join(guards.select("employee_id"), "employee_id", "left_semi")
    near_end = (days.join(guards.select("employee_id"), "employee_id", "left_semi")
                .join(minutes.drop("own"), ["employee_id", "work_date"])
                .where(F.abs(F.col("m") - F.col("we")) <= GUARD_OUT_REACH_MIN)
                .groupBy("employee_id", "work_date").agg(F.min("first_ts").alias("_near")))
    g = g.join(near_end, ["employee_id", "work_date"], "left")
    g = g.withColumn("out_ts", F.coalesce("out_ts", F.when(
        F.col("in_ts").isNull() | (F.col("_near") > F.col("in_ts")), F.col("_near")))).drop("_near")
    w = Window.partitionBy("employee_id").orderBy("work_date")
    complete = F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()
    next_day = F.datediff("work_date", F.lag("work_date").over(w)) == 1
    g = g.withColumn("_complete", complete).withColumn("_next", F.coalesce(next_day, F.lit(False)))
    after_complete = F.col("_next") & F.coalesce(F.lag("_complete").over(w), F.lit(False))
    g = g.withColumn("_clear1", ~F.col("_complete") & after_complete)
    linked = F.col("_next") & F.coalesce(F.lag("out_ts").over(w) == F.col("in_ts"), F.lit(False))
    g = g.withColumn("_chain", F.sum(F.when(linked, 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    pos = F.row_number().over(Window.partitionBy("employee_id", "_chain").orderBy("work_date"))
    g = g.withColumn("_clear2", pos % 2 == 0)
    clear = F.col("_clear1") | F.col("_clear2")
    return g.select("employee_id", "work_date", "shift_id", "period",
                    F.when(clear, None).otherwise(F.col("in_ts")).cast("timestamp_ntz").alias("in_ts"),
                    F.when(clear, None).otherwise(F.col("out_ts")).cast("timestamp_ntz").alias("out_ts"),
                    clear.alias("cleared"))


DOUBLE_NEAR_MIN = 60     # an in or out this close to its shift edge
DOUBLE_WIDE_MIN = 240    # an in's last resort: this close to the shift start


def match_double_shifts(minutes: DataFrame, pairs: DataFrame, normalized: DataFrame,
                        staff: DataFrame) -> DataFrame:
    """Two shifts in one day for staff on the double-shift regime.

    ``pairs`` are the allowed (style, first, second) shift pairs
    (``shifts.double_shift_pairs``), ``staff`` the employees on the regime.
    Directions and neighbours are ignored.  Each in is the latest punch in
    the hour before its start, else the earliest in the hour after, else
    the earliest within four hours; the second shift only uses punches after
    the first out.  The second out, and the first out of style 1, is the
    earliest punch in the hour after the end, else the latest in the hour
    before; other first outs are the earliest within an hour of the end.
    A pair needs all four punches; the day keeps the pair with the longest
    rest between the shifts (then the lower style).
    """
    edges = normalized.select("shift_code", "is_office", "ws", "we")
    first = edges.select(F.col("shift_code").alias("first_code"), F.col("is_office").alias("first_is_office"),
                         F.col("ws").alias("ws1"), F.col("we").alias("we1"))
    second = edges.select(F.col("shift_code").alias("second_code"),
                          F.col("is_office").alias("second_is_office"),
                          F.col("ws").alias("ws2"), F.col("we").alias("we2"))
    p = (pairs.join(F.broadcast(first), ["first_code", "first_is_office"])
         .join(F.broadcast(second), ["second_code", "second_is_office"]))
    rows = p.collect()
    arr = F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in
                               ("style", "first_code", "second_code", "ws1", "we1", "ws2", "we2")])
                    for r in rows]) if rows else F.array().cast(
        "array<struct<style:int,first_code:string,second_code:string,ws1:int,we1:int,ws2:int,we2:int>>")
    kept = F.when(F.col("first_kept").isNotNull(), F.struct(F.col("m").cast("int").alias("m"),
                                                             F.col("first_kept").alias("t")))
    days = (minutes.join(staff.select("employee_id"), "employee_id", "left_semi")
            .groupBy("employee_id", "work_date")
            .agg(F.max("own").alias("_own"), F.array_sort(F.collect_list(kept)).alias("ps"))
            .where("_own").drop("_own"))
    x = days.select("employee_id", "work_date", "ps", F.explode(arr).alias("pr"))

    def earliest(lo, hi, after=None):
        return F.array_min(F.filter("ps", lambda q: q["m"].between(lo, hi)
                                    & (F.lit(True) if after is None else q["t"] > after)))

    def latest(lo, hi, after=None):
        return F.array_max(F.filter("ps", lambda q: q["m"].between(lo, hi)
                                    & (F.lit(True) if after is None else q["t"] > after)))

    def arrival(ws, after=None):
        n, w = DOUBLE_NEAR_MIN, DOUBLE_WIDE_MIN
        return F.coalesce(latest(ws - n, ws - 1, after), earliest(ws, ws + n, after),
                          earliest(ws - w, ws + w, after))

    def departure(we, after):
        n = DOUBLE_NEAR_MIN
        return F.coalesce(earliest(we, we + n, after), latest(we - n, we - 1, after))

    pr = F.col("pr")
    x = x.withColumn("_i1", arrival(pr["ws1"]))
    x = x.withColumn("_o1", F.when(pr["style"] == 1, departure(pr["we1"], F.col("_i1.t")))
                     .otherwise(earliest(pr["we1"] - DOUBLE_NEAR_MIN, pr["we1"] + DOUBLE_NEAR_MIN,
                                         F.col("_i1.t"))))
    x = x.withColumn("_i2", arrival(pr["ws2"], F.col("_o1.t")))
    x = x.withColumn("_o2", departure(pr["we2"], F.col("_i2.t")))
    x = x.where(F.col("_i1").isNotNull() & F.col("_o1").isNotNull() & F.col("_i2").isNotNull()
                & F.col("_o2").isNotNull())
    x = x.withColumn("rest_min", F.col("_i2.m") - F.col("_o1.m"))
    best = F.max_by(F.struct(pr["style"].alias("style"), pr["first_code"].alias("first_code"),
                             pr["second_code"].alias("second_code"), F.col("_i1.t").alias("in_ts"),
                             F.col("_o1.t").alias("first_out_ts"), F.col("_i2.t").alias("second_in_ts"),
                             F.col("_o2.t").alias("out_ts"), F.col("rest_min").alias("rest_min")),
                    F.struct(F.col("rest_min"), -pr["style"]))
    return (x.groupBy("employee_id", "work_date").agg(best.alias("_b"))
            .select("employee_id", "work_date", "_b.*"))
