"""The complete score of every candidate shift of a day.

Closeness and coverage come first.  They are judged on deviations that allow for
maternity, habits and partial leave.  Then the days around speak: a shift that
leaves a punch unexplained is marked down, one that continues the shifts before
and after it gains.  Vetoes outrank every sum.

What a day needs to know of its neighbours is gathered in one row per
employee-day (``day_facts``) by a single aggregation, so candidates are joined
once, and punches are looked up in a day's own short array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import minute_of_axis
from shiftwise.operators import scoring
from shiftwise.operators.calendar import distinct_leave

DAY = ["employee_id", "work_date"]

STRANDED_SCORE = -500         # score of a candidate that loses a punch between two days
STRANDED_COST = 200           # cost of one that leaves a punch before its arrival
OTHER_SHIFT_BONUS = 300       # gain of the day's other candidates
CLEAR_OF_ARRIVAL_MIN = 60     # a punch this long before the arrival is another one
CLEAR_OF_DEPARTURE_MIN = 240  # and this long after yesterday's departure
SAME_SHIFT_BONUS = 100
NIGHT_AGAIN_BONUS, NIGHT_AGAIN_BELOW = 200, 500
APPROVED_DAYS = 7             # how long an approved shift counts when no other follows
ONE_DIRECTION_BONUS, WRONG_LONE_COST = 100, 500
VETO = -6000
COMPLETE_BONUS, COMPLETE_ABOVE = 10, 499
RANKED_BELOW = 1000           # scores below this add the shift's rank, so few tie
LONG_RUN_COST = 200


def _seen(rows: DataFrame, **columns: dict[int, Column | str]) -> DataFrame:
    """Facts of ``rows`` as seen from other dates: each column by the number of days
    after its own date at which it counts.  One pass serves all these dates."""
    shifts = sorted({d for by_day in columns.values() for d in by_day})
    rows = rows.withColumn("_later", F.explode(F.array(*[F.lit(d) for d in shifts])))

    def fact(by_day: dict[int, Column | str]) -> Column:
        return F.coalesce(*[F.when(F.col("_later") == d, F.col(c) if isinstance(c, str) else c) for d, c in by_day.items()])

    return rows.select("employee_id", F.date_add("work_date", F.col("_later")).alias("work_date"),
                       *[fact(by_day).alias(name) for name, by_day in columns.items()])


def search_end(params: Params) -> Column:
    """Last minute at which a shift looks for punches."""
    return F.col("ws") + F.when(F.col("is_night"), F.lit(min(params.search_after_min, params.night_search_after_min))) \
        .otherwise(F.lit(params.search_after_min))


def day_facts(minutes: DataFrame, matched: DataFrame, settled: DataFrame, day_types: DataFrame, leave: DataFrame,
              params: Params = Params()) -> DataFrame:
    """What each employee-day knows of itself and the days beside it.

    ``settled`` days have a decided shift: shift_code, ws, we, is_night, in_ts and
    out_ts.  ``punches`` holds the minutes of all kept punches from the day before
    to the day after, on the day's own axis.
    """
    own = (minutes.where(F.col("own") & F.col("first_kept").isNotNull()).groupBy(*DAY)
           .agg(F.collect_list("m").alias("at")))
    s = (settled.withColumn("in_m", minute_of_axis("in_ts", "work_date"))
         .withColumn("out_m", minute_of_axis("out_ts", "work_date")))
    complete = F.col("in_m").isNotNull() & F.col("out_m").isNotNull()
    absence = (distinct_leave(leave).where(F.col("category") == 1).groupBy(*DAY).agg(
        F.max(F.col("leave_part") == 3).alias("full"),
        *[F.round(F.sum(F.when(F.col("leave_part").isin(*parts), F.col("hours"))) * 60).cast("int").alias(side)
          for side, parts in (("start", (1, 4)), ("end", (2, 5)))]))
    dates = Window.partitionBy("employee_id").orderBy("work_date")
    until = F.coalesce(F.date_sub(F.lead("work_date").over(dates), 1), F.date_add("work_date", APPROVED_DAYS))
    parts = [
        _seen(own, punches={d: F.transform("at", lambda m, d=d: (m - 1440 * d).cast("int")) for d in (-1, 0, 1)},
              punched_before={1: F.lit(True)}),
        _seen(s.withColumn("_until", until),
              yesterday={1: F.struct(
                  "shift_code", "is_night", complete.alias("complete"), (F.col("out_m") - 1440).alias("out"),
                  (search_end(params) - 1440).alias("window_end"))},
              tomorrow={-1: F.struct("shift_code", (F.col("ws") + 1440 - params.search_before_min).alias("window_start"))},
              approved={0: F.struct("shift_code", F.col("_until").alias("until"))}),
        _seen(matched.groupBy(*DAY).agg(F.max("out_m").alias("out_m")), latest_out={1: F.col("out_m") - 1440}),
        _seen(absence, full_leave={0: "full"}, start_leave={0: "start"}, end_leave={0: "end"}, leave_before={1: "full"}),
        _seen(day_types, rest_before={1: F.col("day_type") > 0}, weekly_rest_after={-1: F.col("day_type") == 1}),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    facts = rows.groupBy(*DAY).agg(F.flatten(F.collect_list("punches")).alias("punches"), *[
        F.max(c).alias(c) for c in rows.columns if c not in (*DAY, "punches")])
    last = F.last("approved", ignorenulls=True).over(dates.rowsBetween(Window.unboundedPreceding, -1))
    return (facts.withColumn("_last", last)
            .withColumn("last_approved", F.when(F.col("_last.until") >= F.col("work_date"), F.col("_last.shift_code")))
            .drop("approved", "_last"))


def allow_for_maternity(d: DataFrame, params: Params) -> DataFrame:
    """Deviations of days in a maternity window, when ``maternity_min`` fewer minutes are due."""
    m = params.maternity_min
    a, b, on = F.col("a"), F.col("b"), F.col("maternity")
    d = d.withColumn("a", F.when(on & (a > 0) & (b > 0), a + m).otherwise(a))

    def late(x: Column, other: Column) -> Column:
        return F.when(on & x.between(-m, -31) & (other > 0), 0).otherwise(x)

    def relief(x: Column) -> Column:
        return F.when(on & x.between(-35, -21), x + m // 2).when(on & (x < -20), x + m).otherwise(x)

    d = d.withColumn("a", late(a, b))
    d = d.withColumn("b", late(b, a))
    return d.withColumns({"a": relief(a), "b": relief(b)})


def allow_for_leave(d: DataFrame) -> DataFrame:
    """Partial leave explains a late arrival or an early departure, and the break with it."""
    rest = F.col("be") - F.col("bs")
    a = F.col("a") + F.col("start_leave") + F.when(F.col("in_m") > F.col("be"), rest).otherwise(0)
    b = F.col("b") + F.col("end_leave") + F.when(F.col("out_m") < F.col("be"), rest).otherwise(0)
    return d.withColumns({"a": F.coalesce(a, "a"), "b": F.coalesce(b, "b")})


def stranded(d: DataFrame, params: Params) -> DataFrame:
    """Marks down candidates that leave a punch unexplained, and lifts the day's others."""
    def punch_in(low: Column, high: Column) -> Column:
        return F.coalesce(F.exists("punches", lambda m: (m >= low) & (m <= high)), F.lit(False))

    y, before_in = F.col("yesterday"), F.col("in_m") - CLEAR_OF_ARRIVAL_MIN
    since = F.when(y["shift_code"] == F.col("shift_code"), y["window_end"] + 1).otherwise(y["out"] + CLEAR_OF_DEPARTURE_MIN)
    free_before = (F.coalesce("leave_before", F.lit(False))
                   | (F.coalesce("rest_before", F.lit(False)) & F.col("punched_before").isNull()))
    lost = (punch_in(search_end(params), F.col("tomorrow.window_start")) | punch_in(since, before_in)
            | (free_before & ~F.coalesce("full_leave", F.lit(False)) & punch_in(F.lit(0), before_in)))
    left = punch_in(F.col("latest_out") + 1, F.col("in_m") - 1)
    d = d.withColumns({"_lost": lost, "stranded": lost | left})
    d = d.withColumn("score", F.when(F.col("_lost"), STRANDED_SCORE)
                     .otherwise(F.col("score") - F.when(F.col("stranded"), STRANDED_COST).otherwise(0)))
    marked = F.collect_set(F.when(F.col("stranded"), F.col("shift_code"))).over(Window.partitionBy(*DAY))
    other = F.size(F.array_remove(marked, F.col("shift_code"))) > 0
    return d.withColumn("score", F.col("score") + F.when((F.col("score") > STRANDED_SCORE) & other, OTHER_SHIFT_BONUS)
                        .otherwise(0)).drop("_lost")


def continuity(d: DataFrame) -> DataFrame:
    """Bonus for the shift of the day before, of the day after, and of the last approved day."""
    y, night = F.col("yesterday"), F.col("is_night")
    both = F.col("in_m").isNotNull() & F.col("out_m").isNotNull()
    one = F.col("in_m").isNotNull() != F.col("out_m").isNotNull()
    same = y["shift_code"] == F.col("shift_code")
    goes_on = same & (~night | both | (one & F.col("weekly_rest_after")))
    leads_on = y.isNull() & one & (F.col("tomorrow.shift_code") == F.col("shift_code"))
    bonus = sum((F.when(c, SAME_SHIFT_BONUS).otherwise(0)
                 for c in (goes_on, leads_on, F.col("last_approved") == F.col("shift_code"))), F.lit(0))
    night_again = same & y["is_night"] & y["complete"] & both
    # The bonus for another night looks at the score with the others but that of the approved shift.
    near = F.col("score") + F.when(goes_on, SAME_SHIFT_BONUS).otherwise(0)
    bonus = bonus + F.when(night_again & (near < NIGHT_AGAIN_BELOW), NIGHT_AGAIN_BONUS).otherwise(0)
    return d.withColumn("continuity", bonus).withColumn("score", F.col("score") + F.col("continuity"))


def direction(d: DataFrame) -> DataFrame:
    """Readers that tell in from out: right directions gain the shift's length, a wrong one costs it.

    ``in_dir`` and ``out_dir`` are null where there is no punch."""
    i, o, length = F.col("in_dir"), F.col("out_dir"), F.col("we") - F.col("ws")
    change = (F.when((i == 1) & (o == 2), length).when((i == 1) & o.isNull() | i.isNull() & (o == 2), ONE_DIRECTION_BONUS)
              .when((i != 1) | (o != 2), -length).otherwise(0))
    lone_wrong = (o.isNull() & (i != 1)) | (i.isNull() & (o != 2))
    return d.withColumn("score", F.col("score") + change - F.when(lone_wrong, WRONG_LONE_COST).otherwise(0))


def veto_and_rank(d: DataFrame) -> DataFrame:
    """Rules out impossible candidates and sets near-equal ones apart."""
    a, b, near_end = F.col("a"), F.col("b"), F.abs("b") < 15
    both = F.col("in_m").isNotNull() & F.col("out_m").isNotNull()
    changed = F.col("yesterday.shift_code") != F.col("shift_code")
    far = ((F.abs(a) > 90) & (F.abs(b) > 420)) | ((F.abs(b) > 90) & (F.abs(a) > 420))
    veto = (F.col("is_night") & near_end & (((F.col("std_min") > 569) & (a > 90)) | ((a > 300) & changed))) | (both & far)
    d = d.withColumn("vetoed", F.coalesce(veto, F.lit(False)))
    d = d.withColumn("score", F.when(F.col("vetoed"), VETO).otherwise(F.col("score")))
    d = d.withColumn("score", F.col("score") + F.when(both & (F.col("score") > COMPLETE_ABOVE), COMPLETE_BONUS).otherwise(0))
    return d.withColumn("score", F.col("score") + F.when(F.col("score") < RANKED_BELOW, F.col("rank")).otherwise(0))


def long_day_runs(d: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Long days in a row are unlikely: all but the first of a run lose points.

    A day is long if some candidate spans over 11 hours of a shift of over 500
    minutes, or over 8 hours of a ``scheduled`` day after one without a complete candidate."""
    span = F.col("out_m") - F.col("in_m")
    days = d.groupBy(*DAY).agg(F.max((span > 660) & (F.col("std_min") > 500)).alias("long"), F.max(span > 480).alias("full"),
                               F.max(F.col("in_m").isNotNull() & F.col("out_m").isNotNull()).alias("complete"))
    before = days.where("complete").select("employee_id", F.date_add("work_date", 1).alias("work_date"), F.lit(True).alias("_b"))
    planned = scheduled.select(*DAY).distinct().withColumn("_s", F.lit(True))
    dates = Window.partitionBy("employee_id").orderBy("work_date")
    runs = (days.join(before, DAY, "left").join(planned, DAY, "left")
            .where("long or (full and _s and _b is null)").select(*DAY)
            .withColumn("long_run", F.coalesce(F.datediff("work_date", F.lag("work_date").over(dates)) == 1, F.lit(False))))
    return (d.join(runs.hint("shuffle_hash"), DAY, "left").withColumn("long_run", F.coalesce("long_run", F.lit(False)))
            .withColumn("score", F.col("score") - F.when(F.col("long_run"), LONG_RUN_COST).otherwise(0)))


def with_directions(matched: DataFrame, clean: DataFrame) -> DataFrame:
    """Adds the directions of the matched punches, where readers tell them (directed mode)."""
    told = clean.groupBy("employee_id", "ts").agg(F.max("direction").alias("_dir"))
    for side in ("in", "out"):
        one = told.select("employee_id", F.col("ts").alias(f"{side}_ts"), F.col("_dir").alias(f"{side}_dir"))
        matched = matched.join(one, ["employee_id", f"{side}_ts"], "left")
    return matched


def detection_score(matched: DataFrame, normalized: DataFrame, shifts: DataFrame, employees: DataFrame, rosters: DataFrame,
                    profiles: DataFrame, facts: DataFrame, maternity: DataFrame, params: Params = Params()) -> DataFrame:
    """Complete first-round score of every candidate (``match_candidate_punches``).

    Besides the score, the result says what moved it: deviations ``a`` and ``b``,
    worked minutes, ``coverage`` (the score before the days around were looked at),
    ``stranded``, ``continuity``, ``vetoed`` and ``long_run``.

    Candidates are dealt by employee once.  What days and employees add to them is
    far less, so it is looked up in hash tables and the candidates are not sorted for it.
    """
    saturday_off, modal = scoring.score_context(employees, rosters, shifts)
    codes = Window.orderBy("shift_code", "is_office")  # the shift definitions are a small rule table
    sh = F.broadcast(normalized.select("shift_code", "is_office", "bs", "be", "std_min", "is_night",
                                       F.row_number().over(codes).alias("rank")))
    windows = maternity.groupBy("employee_id").agg(F.min("window_start").alias("_from"), F.max("window_end").alias("_to"))
    d = matched.repartition("employee_id").join(sh, ["shift_code", "is_office"]).join(facts.hint("shuffle_hash"), DAY, "left")
    d = (scoring.with_context(d, saturday_off, modal).join(windows.hint("shuffle_hash"), "employee_id", "left")
         .withColumn("maternity", F.coalesce(F.col("work_date").between(F.col("_from"), F.col("_to")), F.lit(False)))
         .withColumn("a", F.col("ws") - F.col("in_m")).withColumn("b", F.col("out_m") - F.col("we")))
    d = allow_for_leave(scoring.with_habits(allow_for_maternity(d, params), shifts, employees, profiles))
    partial = F.when(F.coalesce("full_leave", F.lit(False)), 0).otherwise(
        F.coalesce("start_leave", F.lit(0)) + F.coalesce("end_leave", F.lit(0)))
    missing = F.lit(params.missing_side_dev)
    d = scoring.covered(d.withColumns({"a": F.coalesce("a", missing), "b": F.coalesce("b", missing), "leave_min": partial}))
    d = continuity(stranded(d.withColumn("coverage", F.col("score")), params))
    d = d.withColumn("score", F.col("score") + scoring.habitual_points())
    if params.directed:
        d = direction(d)
    d = long_day_runs(veto_and_rank(d), rosters)
    return d.select(*DAY, "shift_code", "is_office", "in_ts", "out_ts", "a", "b", F.col("w").alias("worked"), "std_min",
                    "coverage", "stranded", "continuity", "vetoed", "long_run", F.col("score").cast("int").alias("score"))
