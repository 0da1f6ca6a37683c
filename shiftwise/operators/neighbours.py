"""Keeping adjacent days apart, and stored corrections in place.

A punch near midnight can close one day or open the next.  These operators
bound each day by what is settled on the days beside it, so that no punch is
paid twice, and let times that a supervisor fixed by hand stand.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import add_minutes, at_minute, epoch_us, from_epoch_us, minute_of_axis, trunc_hour
from shiftwise.operators.matching import _day_minutes, _earliest_from, _latest_until, candidate_shifts

DAY = ["employee_id", "work_date"]

OPEN_BEFORE_MIN = 600         # reach before the start when yesterday sets no bound
OPEN_AFTER_PINNED_MIN = 960   # reach after the end when tomorrow sets none
OPEN_AFTER_CANDIDATE_MIN = 720

NEAR_OUT_MIN, LATE_OUT_MIN, FAR_OUT_MIN = 60, 120, 330
LAST_OUT_AFTER_START_MIN = 1080
CLEAR_OF_LAST_OUT_H, OUT_AFTER_END_H = 3, 6


def stored_days(attendance: DataFrame, open_days: DataFrame) -> DataFrame:
    """Settled in and out of each stored day: fixed by hand, or not among
    ``open_days`` (the days to be recomputed)."""
    days = attendance.groupBy(*DAY).agg(
        F.min("in_ts").alias("in"), F.max("out_ts").alias("out"),
        F.max(F.coalesce(F.col("manual_edit") == 3, F.lit(False))).alias("by_hand"))
    todo = open_days.select(*DAY).distinct().withColumn("todo", F.lit(True))
    return (days.join(todo, DAY, "left").where(F.col("by_hand") | F.col("todo").isNull())
            .select(*DAY, F.col("in").alias("settled_in"), F.col("out").alias("settled_out")))


def neighbour_bounds(known: DataFrame, clean: DataFrame, normalized: DataFrame, rosters: DataFrame,
                     attendance: DataFrame, open_days: DataFrame) -> DataFrame:
    """Times between which each day's punches must lie.

    Days with a known shift have one row, other punched days one per
    candidate shift.  A settled neighbour bounds a day by its own punches, a
    known one by its shift; otherwise a fixed reach applies.
    """
    pinned = known.select(
        *DAY, "shift_code", "is_office", F.lit(True).alias("pinned"), "ws_ts", "we_ts")
    edges = F.broadcast(normalized.select("shift_code", "is_office", "ws", "we"))
    others = (candidate_shifts(clean, normalized).join(known.select(*DAY), DAY, "left_anti")
              .join(edges, ["shift_code", "is_office"])
              .select(*DAY, "shift_code", "is_office", F.lit(False).alias("pinned"),
                      at_minute("work_date", "ws").alias("ws_ts"), at_minute("work_date", "we").alias("we_ts")))
    none = F.lit(None).cast("timestamp_ntz")
    beside = (stored_days(attendance, open_days)
              .select(*DAY, "settled_in", "settled_out", none.alias("start"), none.alias("end"), F.lit(False).alias("frozen"))
              .unionByName(known.select(*DAY, none.alias("settled_in"), none.alias("settled_out"),
                                        F.col("ws_ts").alias("start"), F.col("we_ts").alias("end"), F.lit(False).alias("frozen")))
              .unionByName(rosters.where(F.col("date_status") == 3).select(
                  *DAY, none.alias("settled_in"), none.alias("settled_out"), none.alias("start"), none.alias("end"),
                  F.lit(True).alias("frozen")))
              .groupBy(*DAY).agg(*[F.max(c).alias(c) for c in ("settled_in", "settled_out", "start", "end", "frozen")]))
    before = beside.select("employee_id", F.date_add("work_date", 1).alias("work_date"), F.col("settled_out").alias("_out"),
                           F.col("end").alias("_end"), F.col("frozen").alias("_lower"))
    after = beside.select("employee_id", F.date_sub("work_date", 1).alias("work_date"), F.col("settled_in").alias("_in"),
                          F.col("start").alias("_start"), F.col("frozen").alias("_upper"))
    days = pinned.unionByName(others).join(before, DAY, "left").join(after, DAY, "left")
    reach = F.when(F.col("pinned"), add_minutes("we_ts", OPEN_AFTER_PINNED_MIN)) \
        .otherwise(add_minutes("we_ts", OPEN_AFTER_CANDIDATE_MIN))
    return days.select(
        *DAY, "shift_code", "is_office", "pinned",
        F.coalesce("_out", F.when(F.col("pinned"), F.col("_end")), add_minutes("ws_ts", -OPEN_BEFORE_MIN)).alias("lower_ts"),
        F.coalesce("_in", F.when(F.col("pinned"), F.col("_start")), reach).alias("upper_ts"),
        F.coalesce("_lower", F.lit(False)).alias("lower_frozen"), F.coalesce("_upper", F.lit(False)).alias("upper_frozen"))


def match_known_out(known: DataFrame, known_in: DataFrame, bounds: DataFrame, minutes: DataFrame) -> DataFrame:
    """Departure of each known-shift day over debounced punches, by tiers.

    Tier 1: latest within an hour of the end, or up to two hours after it if
    that one is early; tier 2, with an arrival: latest within 330 minutes;
    tier 3: latest before start + 18 h, unless it is in the last hours before
    that on another date than the end; tier 4: latest up to six clock hours
    after the end.  Punches lie after the arrival and within the day's bounds.
    """
    d = (known.join(known_in.select(*DAY, "in_ts"), DAY)
         .join(bounds.where("pinned").select(*DAY, "lower_ts", "upper_ts"), DAY))
    p, gap = F.col("first_kept"), F.col("m") - F.col("we")
    ok = (p > F.coalesce("in_ts", "ws_ts")) & (p > F.col("lower_ts")) & (p < F.col("upper_ts"))
    last = add_minutes("ws_ts", LAST_OUT_AFTER_START_MIN)

    def hours(a, b):
        return F.timestamp_diff("HOUR", trunc_hour(a), trunc_hour(b))

    clear = (F.to_date(p) == F.to_date("we_ts")) | (hours(p, last) > CLEAR_OF_LAST_OUT_H)
    tiers = {"_near": F.abs(gap) <= NEAR_OUT_MIN, "_late": gap.between(-NEAR_OUT_MIN, LATE_OUT_MIN),
             "_t2": F.col("in_ts").isNotNull() & (F.abs(gap) <= FAR_OUT_MIN),
             "_t3": (p < last) & clear, "_t4": hours(F.col("we_ts"), p) <= OUT_AFTER_END_H}
    g = _day_minutes(d, minutes).groupBy(*DAY, "we").agg(
        *[F.max(F.when(ok & cond, p)).alias(name) for name, cond in tiers.items()])
    early = minute_of_axis("_near", "work_date") < F.col("we")
    g = g.withColumn("_t1", F.when(early, F.col("_late")).otherwise(F.col("_near")))
    tier = F.coalesce(*[F.when(F.col(f"_t{i}").isNotNull(), i) for i in (1, 2, 3, 4)])
    return g.select(*DAY, F.coalesce("_t1", "_t2", "_t3", "_t4").alias("out_ts"), tier.cast("int").alias("tier"))


LONE_IN_BEFORE_MIN = 240     # a lone punch up to this long after the start can be an arrival
LONE_OUT_WITHIN_MIN = 240    # and one this close to the end, or after it, a departure
CLEAR_OF_FROZEN_MIN = 120    # an arrival lies this far from a frozen day before it


def resolve_lone_punch(known: DataFrame, bounds: DataFrame, minutes: DataFrame, params: Params = Params()) -> DataFrame:
    """Known-shift days with a single debounced punch within their bounds, and whether
    it was the arrival, the departure, neither or (on short shifts) both."""
    d = (known.select(*DAY, "ws", "we")
         .join(bounds.where("pinned").select(*DAY, "lower_ts", "upper_ts", "lower_frozen"), DAY)
         .join(minutes.where("first_kept is not null").select(*DAY, "m", F.col("first_kept").alias("p")), DAY))
    m, p = F.col("m"), F.col("p")
    lone = (d.where((p > F.col("lower_ts")) & (p < F.col("upper_ts"))
                    & m.between(F.col("ws") - params.search_before_min, F.col("ws") + params.search_after_min)
                    & (p <= at_minute("work_date", F.col("ws") + params.search_after_min)))
            .groupBy(*DAY, "ws", "we", "lower_ts", "lower_frozen")
            .agg(F.count("*").alias("n"), F.first("m").alias("m"), F.first("p").alias("punch_ts")).where("n = 1"))
    clear = ~F.col("lower_frozen") | (m - minute_of_axis("lower_ts", "work_date") > CLEAR_OF_FROZEN_MIN)
    came = (m - F.col("ws") < LONE_IN_BEFORE_MIN) & clear
    left = F.col("we") - m <= LONE_OUT_WITHIN_MIN
    return lone.select(*DAY, "punch_ts", F.when(came, F.col("punch_ts")).alias("in_ts"), F.when(left, F.col("punch_ts")).alias("out_ts"))


def apply_manual_times(periods: DataFrame, known: DataFrame, minutes: DataFrame, attendance: DataFrame,
                       params: Params = Params()) -> DataFrame:
    """First-in/last-out attendance with the times a supervisor fixed.

    An edit of both sides takes the stored day as it is; an edit of one side
    fixes that time, and punches fill the other.
    """
    edit = F.coalesce(F.col("manual_edit"), F.lit(0))
    fixed = attendance.groupBy(*DAY).agg(
        F.max(edit == 3).alias("_both"), F.min("in_ts").alias("_all_in"), F.max("out_ts").alias("_all_out"),
        F.min(F.when(edit == 1, F.col("in_ts"))).alias("_one_in"),
        F.max(F.when(edit == 2, F.col("out_ts"))).alias("_one_out"))
    both = F.coalesce("_both", F.lit(False))
    d = (periods.select(*DAY, "in_ts", "out_ts").join(fixed, DAY, "left")
         .withColumn("_both", both)
         .withColumn("_in", F.when(F.col("_both"), F.col("_all_in")).otherwise(F.col("_one_in")))
         .withColumn("_out", F.when(F.col("_both"), F.col("_all_out")).otherwise(F.col("_one_out"))))
    low = add_minutes("ws_ts", -params.filo_reach_min)
    high = add_minutes("we_ts", params.filo_reach_min)
    reach = (_day_minutes(known, minutes).groupBy(*DAY)
             .agg(_latest_until(high).alias("_last"), _earliest_from(low, F.col("we_ts")).alias("_first")))
    span = minute_of_axis("_last", "work_date") - minute_of_axis("_in", "work_date")
    free_out = F.when(span >= params.min_span_min, F.col("_last"))
    free_in = F.when(F.col("_first") < F.col("_out"), F.col("_first"))
    in_fixed = F.col("_both") | F.col("_in").isNotNull()
    out_fixed = F.col("_both") | F.col("_out").isNotNull()
    return d.join(reach, DAY, "left").select(
        *DAY,
        F.when(in_fixed, F.col("_in")).when(out_fixed, free_in).otherwise(F.col("in_ts")).alias("in_ts"),
        F.when(out_fixed, F.col("_out")).when(in_fixed, free_out).otherwise(F.col("out_ts")).alias("out_ts"),
        in_fixed.alias("in_fixed"), out_fixed.alias("out_fixed"))


def widen_to_outer_punches(assigned: DataFrame, minutes: DataFrame, params: Params = Params()) -> DataFrame:
    """Days with a decided shift, their times moved out to the first and last punch that is theirs.

    ``assigned`` has in_ts, out_ts, the shift's edges ws and we, and ``fixed`` for days
    whose times stand.  First arrivals move, up to the departure of the day before;
    then departures do, up to the next day's new arrival, so no punch serves two days.
    """
    p = params
    win_end = F.col("ws") + F.when(F.col("we") > 1440, min(p.search_after_min, p.night_search_after_min)).otherwise(p.search_after_min)
    punches = minutes.where("first_kept is not null").select(*DAY, "m", F.col("first_kept").alias("p"))

    def beside(days: DataFrame, step: int, time) -> DataFrame:
        return days.select("employee_id", F.date_add("work_date", step).alias("work_date"), time.alias("_edge"))

    def outermost(days: DataFrame, edge: DataFrame, within, pick) -> DataFrame:
        near = (days.where("not fixed").join(edge, DAY, "left").join(punches, DAY)
                .where(F.col("m").between(F.col("ws") - p.search_before_min, win_end) & within))
        return days.join(near.groupBy(*DAY).agg(pick("p").alias("_p")), DAY, "left")

    after = F.coalesce(F.col("p") > F.col("_edge"), F.lit(True))
    d = outermost(assigned, beside(assigned, 1, F.coalesce("out_ts", "in_ts")),
                  after & (F.col("p") < F.coalesce("out_ts", F.timestamp_add("MINUTE", F.lit(1), F.col("in_ts")))), F.min)
    d = d.withColumn("in_ts", F.coalesce("_p", "in_ts")).drop("_p")
    before = F.coalesce(F.col("p") < F.col("_edge"), F.lit(True))
    long_enough = F.col("m") - minute_of_axis("in_ts", "work_date") >= p.min_span_min
    d = outermost(d, beside(d, -1, F.coalesce("in_ts", "out_ts")),
                  before & F.coalesce(long_enough, F.lit(False)) & F.coalesce(F.col("p") > F.col("out_ts"), F.lit(True)), F.max)
    return d.withColumn("out_ts", F.coalesce("_p", "out_ts")).drop("_p")


EDGE_SCHEMA = "employee_id string, work_date date, in_us long, out_us long"
_US_MIN = 60_000_000


def reconcile_day_edges(known: DataFrame, known_in: DataFrame, clean: DataFrame, params: Params = Params()) -> DataFrame:
    """Attendance of known-shift days in which no punch serves two days.

    A day's times depend on those of the day before, so each employee's days
    are settled in date order, from one row with all days and punches; one
    employee has at most a punch a second.
    """
    days = known.join(known_in.select(*DAY, F.col("in_ts").alias("arrival")), DAY).groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.struct("work_date", epoch_us("arrival").alias("arrival"), epoch_us("ws_ts").alias("start"),
                                             epoch_us("we_ts").alias("end")))).alias("days"))
    punches = clean.groupBy("employee_id").agg(F.sort_array(F.collect_list(epoch_us("ts"))).alias("punches"))
    reach, span = params.filo_reach_min, params.min_span_min

    def settle(batches):
        for b in batches:
            names, dates, came, left = [], [], [], []
            for i, name in enumerate(b.column("employee_id").to_pylist()):
                rows = b.column("days")[i].values
                day = rows.field("work_date").cast(pa.int32()).to_pylist()
                at = b.column("punches")[i].values
                found = settle_edges(day, *(rows.field(c).to_pylist() for c in ("arrival", "start", "end")),
                                     [] if at is None else at.to_pylist(), reach, span)
                names += [name] * len(day)
                dates += day
                came += [x for x, _ in found]
                left += [x for _, x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(dates, pa.int32()).cast(pa.date32()), pa.array(came, pa.int64()),
                 pa.array(left, pa.int64())], ["employee_id", "work_date", "in_us", "out_us"])

    return (days.join(punches, "employee_id", "left").select("employee_id", "days", "punches").mapInArrow(settle, EDGE_SCHEMA)
            .select(*DAY, from_epoch_us("in_us").alias("in_ts"), from_epoch_us("out_us").alias("out_ts")))


def settle_edges(dates: list[int], arrivals: list[int | None], starts: list[int], ends: list[int], at: list[int],
                 reach_min: int, span_min: int) -> list[tuple[int | None, int | None]]:
    """The rule of ``reconcile_day_edges`` for one employee: in and out of each day.

    Days (numbers, ascending) have an arrival and a shift's edges, ``at`` the sorted
    punches, all in microseconds."""
    reach, span = reach_min * _US_MIN, span_min * _US_MIN
    arrival, end_of = dict(zip(dates, arrivals)), dict(zip(dates, ends))

    def own_out(date: int) -> int | None:
        """Latest punch for a day with an arrival, before the next day's arrival."""
        i, until = bisect_right(at, end_of[date] + reach), arrival.get(date + 1)
        if until is not None:
            i = min(i, bisect_left(at, until))
        return at[i - 1] if i and at[i - 1] >= arrival[date] + span else None

    rows, before, taken = [], (None, None, None), None
    for date, start in zip(dates, starts):
        a, n = arrival[date], arrival.get(date + 1)
        yesterday = [t for t in before[1:] if t is not None] if before[0] == date - 1 else []
        came = out = None
        if taken == date:
            pass  # the day before needed this day's only punch
        elif a is not None:
            out = own_out(date)
            if out is None and n is not None and a + span <= n <= end_of[date] + reach and own_out(date + 1) is None:
                out, taken = n, date + 1
            i = bisect_left(at, start - reach)
            if yesterday:
                i = max(i, bisect_right(at, max(yesterday)))
            came = at[i] if i < len(at) and at[i] <= a else None
        else:
            i = bisect_right(at, end_of[date] + reach)
            if n is not None:
                i = min(i, bisect_left(at, n))
            left = before[2] if before[0] == date - 1 else None
            if i and at[i - 1] > start and (left is None or at[i - 1] > left):
                out = at[i - 1]
        rows.append((came, out))
        before = (date, came, out)
    return rows
