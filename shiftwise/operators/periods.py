"""Attendance periods of known-shift days in the other punch modes.

The default mode takes one period per day (``matching.first_in_last_out``).
Sites can instead let staff punch freely, split the day around its break,
or fill fixed slots:

* ``pair_free_punches``: up to eight in/out periods per day;
* ``pair_around_break``: two periods, with repairs for a lone or misplaced
  break punch;
* ``slot_punches``: morning, afternoon and overtime slots.

Each works on the day's punches as one sorted array (at most one element per
punch minute of the day's search window), so pairing is a left fold with the
higher-order ``aggregate`` function, and slot matching is array ``filter``
with ``array_min``/``array_max``.  Everything stays in the JVM; a day is one
row, however the days are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import minute_of_axis
from shiftwise.operators.worked import leave_flags

DAY = ["employee_id", "work_date"]
MAX_FREE_PERIODS = 8
BREAK_IN_SLACK = 15      # an in inside the break moves to the last punch before be + 15
LONE_IN_TO_OUT = 240     # a lone second in this close to the end is an out
BREAK_EDGE = 15          # a break punch this close to the break edge belongs to it
OVERTIME_LEAD = 60       # how early the overtime slot's in may be
SLOT_LEAD = 300          # how early a regular slot's in may be

PERIOD = ("struct<in_m:int,in_ts:timestamp_ntz,out_m:int,out_ts:timestamp_ntz>")


def day_punches(days: DataFrame, minutes: DataFrame, params: Params, kept: bool = True) -> DataFrame:
    """Known days (``matching.known_days``) with ``ps``: their punches in the
    search window [ws - 5 h, ws + 18 h] as a sorted array of (m, f, l), the
    minute and its first and last punch (kept punches only by default).  A
    column ``until_m`` ends the window earlier, at the next day's arrival."""
    p = params
    first, last = ("first_kept", "last_kept") if kept else ("first_ts", "last_ts")
    j = days.join(minutes.drop("own"), DAY, "left")
    in_win = F.col("m").between(F.col("ws") - p.search_before_min, F.col("ws") + p.search_after_min)
    if "until_m" in days.columns:
        in_win = in_win & F.coalesce(F.col("m") < F.col("until_m"), F.lit(True))
    item = F.when(in_win & F.col(first).isNotNull(),
                  F.struct(F.col("m").cast("int").alias("m"), F.col(first).alias("f"),
                           F.col(last).alias("l")))
    keys = [c for c in days.columns]
    return j.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("ps"))


def _period(in_m, in_ts, out_m, out_ts) -> Column:
    return F.struct(in_m.cast("int").alias("in_m"), in_ts.cast("timestamp_ntz").alias("in_ts"),
                    out_m.cast("int").alias("out_m"), out_ts.cast("timestamp_ntz").alias("out_ts"))


def pair_fold(ps: Column, ws: Column, bs: Column, be: Column, params: Params,
              max_periods: int, free_mode: bool) -> Column:
    """Pairs a sorted punch array into periods.

    An in is the next punch after the previous out (in free mode also under
    1320 minutes after the start); an in inside the break moves to the last
    punch before be + 15.  The out is the first later punch at least the
    minimum span after the in (in free mode also after the start).  Pairing
    stops at ``max_periods`` or at the day's last punch; an in left open at
    the end is a one-sided period.
    """
    span = params.min_span_min
    null_i = F.lit(None).cast("int")
    null_t = F.lit(None).cast("timestamp_ntz")
    init = F.struct(null_i.alias("in_m"), null_t.alias("in_ts"), null_t.alias("last_out"),
                    F.array().cast(f"array<{PERIOD}>").alias("periods"), F.lit(False).alias("done"))

    def step(acc, p):
        m, ts_in, ts_out = p["m"], p["f"], p["l"]
        opened = acc["in_m"].isNotNull()
        after_out = acc["last_out"].isNull() | (ts_in > acc["last_out"])
        start_ok = after_out & (m < ws + 1320) if free_mode else after_out
        start = ~acc["done"] & ~opened & start_ok
        close_ok = m >= acc["in_m"] + span
        if free_mode:
            close_ok = close_ok & (m > ws)
        close = ~acc["done"] & opened & close_ok
        move = (~acc["done"] & opened & ~close & acc["in_m"].between(bs, be)
                & (m < be + BREAK_IN_SLACK))
        periods = F.when(close, F.concat(acc["periods"], F.array(
            _period(acc["in_m"], acc["in_ts"], m, ts_out)))).otherwise(acc["periods"])
        done = acc["done"] | (close & (F.size(periods) >= max_periods))
        return F.struct(
            F.when(start | move, m).when(close, null_i).otherwise(acc["in_m"]).alias("in_m"),
            F.when(start | move, ts_in).when(close, null_t).otherwise(acc["in_ts"]).alias("in_ts"),
            F.when(close, ts_out).otherwise(acc["last_out"]).alias("last_out"),
            periods.alias("periods"), done.alias("done"))

    def finish(acc):
        lone = _period(acc["in_m"], acc["in_ts"], null_i, null_t)
        return F.when(acc["in_m"].isNotNull() & ~acc["done"],
                      F.concat(acc["periods"], F.array(lone))).otherwise(acc["periods"])

    return F.aggregate(ps, init, step, finish)


def _explode_periods(d: DataFrame, leave: DataFrame, col: str = "periods") -> DataFrame:
    """One row per period; one-sided periods on full-leave days are cleared."""
    fl = leave_flags(leave).select(*DAY, "full_leave")
    x = (d.select(*DAY, "shift_id", F.posexplode(col).alias("period", "p"))
         .join(fl, DAY, "left"))
    one_sided = F.col("p.in_ts").isNull() | F.col("p.out_ts").isNull()
    return (x.where(~(one_sided & F.coalesce(F.col("full_leave"), F.lit(False))))
            .where(F.col("p.in_ts").isNotNull() | F.col("p.out_ts").isNotNull())
            .select(*DAY, "shift_id", F.col("period").cast("int"),
                    F.col("p.in_ts").alias("in_ts"), F.col("p.out_ts").alias("out_ts")))


def pair_free_punches(days: DataFrame, minutes: DataFrame, leave: DataFrame,
                      params: Params = Params()) -> DataFrame:
    """Up to eight in/out periods per known-shift day from its debounced
    punches, for staff who badge in and out freely during the day."""
    d = day_punches(days, minutes, params)
    d = d.withColumn("periods", pair_fold(F.col("ps"), F.col("ws"), F.col("bs"), F.col("be"),
                                          params, MAX_FREE_PERIODS, free_mode=True))
    return _explode_periods(d, leave)


def pair_around_break(days: DataFrame, minutes: DataFrame, leave: DataFrame,
                      params: Params = Params()) -> DataFrame:
    """Two periods split around the shift break, then repaired in order:
    a lone second in under 240 minutes from the end becomes its out; a first
    out within 15 minutes of the break's end moves to a missing second in;
    a lone first in within 15 minutes of the break's start becomes its out.
    """
    d = day_punches(days, minutes, params)
    pairs = pair_fold(F.col("ps"), F.col("ws"), F.col("bs"), F.col("be"), params, 2,
                      free_mode=False)
    d = d.withColumn("_pp", pairs)
    p1, p2 = F.get(F.col("_pp"), 0), F.get(F.col("_pp"), 1)
    d = d.select(*d.columns,
                 p1["in_m"].alias("i1"), p1["in_ts"].alias("i1t"),
                 p1["out_m"].alias("o1"), p1["out_ts"].alias("o1t"),
                 p2["in_m"].alias("i2"), p2["in_ts"].alias("i2t"),
                 p2["out_m"].alias("o2"), p2["out_ts"].alias("o2t"))
    we, bs, be = F.col("we"), F.col("bs"), F.col("be")
    # Repair 1: a lone second in near the end is the day's out.
    lone2 = F.col("i2").isNotNull() & F.col("o2").isNull() & (we - F.col("i2") < LONE_IN_TO_OUT)
    d = d.select(*[c for c in d.columns if c not in ("i2", "i2t", "o2", "o2t")],
                 F.when(lone2, None).otherwise(F.col("i2")).alias("i2"),
                 F.when(lone2, None).otherwise(F.col("i2t")).alias("i2t"),
                 F.when(lone2, F.col("i2")).otherwise(F.col("o2")).alias("o2"),
                 F.when(lone2, F.col("i2t")).otherwise(F.col("o2t")).alias("o2t"))
    # Repair 2: a first out at the break's end is the second period's in.
    move = F.col("o1").isNotNull() & F.col("i2").isNull() & (F.abs(F.col("o1") - be) <= BREAK_EDGE)
    d = d.select(*[c for c in d.columns if c not in ("o1", "o1t", "i2", "i2t")],
                 F.when(move, None).otherwise(F.col("o1")).alias("o1"),
                 F.when(move, None).otherwise(F.col("o1t")).alias("o1t"),
                 F.when(move, F.col("o1")).otherwise(F.col("i2")).alias("i2"),
                 F.when(move, F.col("o1t")).otherwise(F.col("i2t")).alias("i2t"))
    # Repair 3: a lone first in at the break's start is the first out.
    lone1 = F.col("i1").isNotNull() & F.col("o1").isNull() & (F.abs(F.col("i1") - bs) <= BREAK_EDGE)
    d = d.select(*[c for c in d.columns if c not in ("i1", "i1t", "o1", "o1t")],
                 F.when(lone1, None).otherwise(F.col("i1")).alias("i1"),
                 F.when(lone1, None).otherwise(F.col("i1t")).alias("i1t"),
                 F.when(lone1, F.col("i1")).otherwise(F.col("o1")).alias("o1"),
                 F.when(lone1, F.col("i1t")).otherwise(F.col("o1t")).alias("o1t"))
    d = d.withColumn("periods", F.array(
        _period(F.col("i1"), F.col("i1t"), F.col("o1"), F.col("o1t")),
        _period(F.col("i2"), F.col("i2t"), F.col("o2"), F.col("o2t"))))
    return _explode_periods(d, leave)


def _let(value: Column, body) -> Column:
    """Evaluates ``value`` once and passes it to ``body`` (a one-element
    ``transform``), so an expression used several times is not repeated."""
    return F.get(F.transform(F.array(value), body), 0)


def slot_fold(ps: Column, slots: Column) -> Column:
    """Matches slots in order over a sorted punch array into periods.

    ``slots`` holds (s, e, lead, stop, on) per slot.  Only punches after the
    previous slot's last punch count.  In: the earliest from ``lead``
    minutes before the start to the midpoint.  Out: the latest in the second
    half, else the earliest past the end up to ``stop``, else the latest
    after the in up to ``stop``.  A slot that is off stays empty.
    """
    null_t = F.lit(None).cast("timestamp_ntz")
    null_i = F.lit(None).cast("int")
    empty = _period(null_i, null_t, null_i, null_t)
    init = F.struct(null_t.alias("after"), F.array().cast(f"array<{PERIOD}>").alias("periods"))

    def match(acc, sl):
        mid = F.floor((sl["s"] + sl["e"]) / 2)
        after = acc["after"]
        usable = F.filter(ps, lambda p: after.isNull() | (p["f"] > after))

        def with_in(inp):
            later = F.filter(usable, lambda p: inp["f"].isNull() | (p["l"] > inp["f"]))
            out = F.coalesce(
                F.array_max(F.filter(later, lambda p: (p["m"] > mid) & (p["m"] <= sl["e"]))),
                F.array_min(F.filter(later, lambda p: (p["m"] > sl["e"]) & (p["m"] <= sl["stop"]))),
                F.array_max(F.filter(later, lambda p: inp["f"].isNotNull() & (p["m"] <= sl["stop"]))))
            found = _period(inp["m"], inp["f"], out["m"], out["l"])
            return F.when(F.coalesce(sl["on"], F.lit(False)), found).otherwise(empty)

        inp = F.array_min(F.filter(usable, lambda p: p["m"].between(sl["s"] - sl["lead"], mid)))
        return _let(inp, with_in)

    def step(acc, sl):
        def place(res):
            return F.struct(F.coalesce(res["out_ts"], res["in_ts"], acc["after"]).alias("after"),
                            F.concat(acc["periods"], F.array(res)).alias("periods"))

        return _let(match(acc, sl), place)

    return F.aggregate(slots, init, step, lambda acc: acc["periods"])


SLOTS = ("morning", "afternoon", "overtime")
LAST_HOUR = 60


def repaired_slots(slots: Column, ps: Column, ends: list[Column], fixed: Column | None = None) -> Column:
    """Moves punches between a day's slots where one lacks an in or an out.

    ``slots`` is the array of periods, ``ps`` the day's punches, ``ends`` the minutes
    at which the slots end and ``fixed`` a map of periods that a supervisor fixed.
    The repairs follow each other.
    """
    def first_between(low: Column, high: Column) -> Column:
        return F.array_min(F.filter(ps, lambda p: (p["f"] > low) & (p["f"] < high)))

    def last_between(low: Column, high: Column) -> Column:
        return F.array_max(F.filter(ps, lambda p: (p["l"] > low) & (p["l"] < high)))

    def came(x: Column) -> tuple[Column, Column]:
        return x["in_m"], x["in_ts"]

    def left(x: Column) -> tuple[Column, Column]:
        return x["out_m"], x["out_ts"]

    def has(x: Column, in_: bool, out: bool) -> Column:
        return (x["in_ts"].isNotNull() == in_) & (x["out_ts"].isNotNull() == out)

    def but(s: Column, changed: dict[int, Column]) -> Column:
        return F.array(*[changed.get(i, F.get(s, F.lit(i))) for i in range(len(SLOTS))])

    empty = _period(*[F.lit(None)] * 4)

    def spare_punch(i: int):
        """The next slot has a punch to spare: its in was this slot's out."""
        def repair(s: Column) -> Column:
            x, y = F.get(s, F.lit(i)), F.get(s, F.lit(i + 1))
            return _let(first_between(y["in_ts"], y["out_ts"]), lambda p: F.when(
                has(x, True, False) & has(y, True, True) & p["f"].isNotNull(),
                but(s, {i: _period(*came(x), *came(y)), i + 1: _period(p["m"], p["f"], *left(y))})).otherwise(s))
        return repair

    def stand(s: Column) -> Column:
        return F.transform(s, lambda x, i: F.coalesce(F.try_element_at(fixed, i), x))

    def afternoon_out(s: Column) -> Column:
        x, y = F.get(s, F.lit(1)), F.get(s, F.lit(2))
        return _let(last_between(x["in_ts"], y["in_ts"]), lambda p: F.when(
            has(x, True, False) & p["l"].isNotNull(), but(s, {1: _period(*came(x), p["m"], p["l"])})).otherwise(s))

    def two_ins(i: int):
        """The second of two ins in a row was an out."""
        def repair(s: Column) -> Column:
            x, y = F.get(s, F.lit(i)), F.get(s, F.lit(i + 1))
            return F.when(has(x, True, False) & has(y, True, False),
                          but(s, {i: _period(*came(x), *came(y)), i + 1: empty})).otherwise(s)
        return repair

    def two_outs(i: int):
        """The first of two outs in a row was an in, if the second ends its slot."""
        def repair(s: Column) -> Column:
            x, y = F.get(s, F.lit(i)), F.get(s, F.lit(i + 1))
            return F.when(has(x, False, True) & has(y, False, True) & (y["out_m"] >= ends[i + 1] - LAST_HOUR),
                          but(s, {i: empty, i + 1: _period(*left(x), *left(y))})).otherwise(s)
        return repair

    def afternoon_in(s: Column) -> Column:
        x, y = F.get(s, F.lit(0)), F.get(s, F.lit(1))
        return _let(first_between(F.coalesce(x["out_ts"], x["in_ts"]), y["out_ts"]), lambda p: F.when(
            has(y, False, True) & p["f"].isNotNull(), but(s, {1: _period(p["m"], p["f"], *left(y))})).otherwise(s))

    steps = [spare_punch(0), spare_punch(1), *([stand] if fixed is not None else []), afternoon_out,
             two_ins(0), two_ins(1), two_outs(0), two_outs(1), afternoon_in]
    for step in steps:
        slots = _let(slots, step)
    return slots


def slot_punches(days: DataFrame, minutes: DataFrame, leave: DataFrame,
                 params: Params = Params(), fixed: DataFrame | None = None) -> DataFrame:
    """Morning [ws, bs], afternoon [be, we] and overtime slots from all
    punches of the day (not debounced).

    Outs stop at the break's middle (morning), halfway from the end to the
    overtime window (afternoon) and the search window's end.  Then punches
    move between slots that lack one (``repaired_slots``), and empty slots are
    dropped.  Days without a break have one regular slot [ws, we].  ``fixed``
    periods (employee_id, work_date, period, in_ts, out_ts) stand as they are.
    """
    p = params
    d = day_punches(days, minutes, params, kept=False)
    ws, we = F.col("ws"), F.col("we")
    has_break = F.col("bs") < F.col("be")
    bs = F.when(has_break, F.col("bs")).otherwise(we)
    be = F.when(has_break, F.col("be")).otherwise(we)
    ot_s = F.col("ot_after_start_min")
    ot_s = F.when(ot_s.isNotNull() & (ot_s < ws), ot_s + 1440).otherwise(ot_s)
    ot_e = F.col("ot_after_end_min")
    ot_e = F.when(ot_e.isNotNull() & (ot_e <= ot_s), ot_e + 1440).otherwise(ot_e)
    win_end = ws + p.search_after_min
    stop1 = F.when(has_break, be + F.floor((be - bs) / 2)).otherwise(
        F.coalesce(F.floor((we + ot_s) / 2), win_end))
    stop2 = F.least(F.coalesce(F.floor((we + ot_s) / 2), win_end), win_end)
    slots = F.array(
        F.struct(ws.alias("s"), bs.alias("e"), F.lit(SLOT_LEAD).alias("lead"),
                 stop1.alias("stop"), F.lit(True).alias("on")),
        F.struct(be.alias("s"), we.alias("e"), F.lit(SLOT_LEAD).alias("lead"),
                 stop2.alias("stop"), has_break.alias("on")),
        F.struct(ot_s.alias("s"), ot_e.alias("e"), F.lit(OVERTIME_LEAD).alias("lead"),
                 win_end.alias("stop"), (ot_s.isNotNull() & ot_e.isNotNull()).alias("on")))
    stands = None
    if fixed is not None:
        minute = [minute_of_axis(c, "work_date") for c in ("in_ts", "out_ts")]
        by_day = fixed.groupBy(*DAY).agg(F.map_from_entries(F.collect_list(F.struct(
            "period", _period(minute[0], F.col("in_ts"), minute[1], F.col("out_ts"))))).alias("_fixed"))
        d, stands = d.join(by_day, DAY, "left"), F.col("_fixed")
    d = d.withColumn("periods", repaired_slots(slot_fold(F.col("ps"), slots), F.col("ps"), [bs, we, ot_e], stands))
    return _explode_periods(d, leave)
