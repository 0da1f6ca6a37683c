"""Scoring of candidate shifts.

A candidate's score rises as its punches sit close to the shift's edges and
as it explains more of the day's presence.  Each step truncates toward zero,
as the integer score does in the original rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import clean_code, week_start
from shiftwise.operators.worked import half_hours, in_minute, out_minute, worked_expr

# Proximity curves: arriving a minutes early scores IN_LOG_A - IN_LOG_B*ln(a);
# arriving late (a <= 0) scores IN_EXP_A * BASE^a.  Leaving b minutes late
# scores OUT_LOG_A - OUT_LOG_B*ln(b); early (b <= 0) OUT_EXP_A * BASE^b.
IN_LOG_A, IN_LOG_B = 591.0074141, 91.18357565
IN_EXP_A = 500.1747978
OUT_LOG_A, OUT_LOG_B = 400.0, 70.0
OUT_EXP_A = 400.0
BASE = 1.05572192


def in_curve(a: Column) -> Column:
    return F.when(a > 0, F.lit(IN_LOG_A) - F.lit(IN_LOG_B) * F.log(a.cast("double"))) \
        .otherwise(F.lit(IN_EXP_A) * F.pow(F.lit(BASE), a.cast("double")))


def out_curve(b: Column) -> Column:
    return F.when(b > 0, F.lit(OUT_LOG_A) - F.lit(OUT_LOG_B) * F.log(b.cast("double"))) \
        .otherwise(F.lit(OUT_EXP_A) * F.pow(F.lit(BASE), b.cast("double")))


def deviations(matched: DataFrame, params: Params = Params()) -> DataFrame:
    """Adds ``a`` (minutes arrived before the start) and ``b`` (minutes left
    after the end); a missing punch gives ``missing_side_dev``."""
    miss = params.missing_side_dev
    a = F.coalesce(F.col("ws") - F.col("in_m"), F.lit(miss))
    b = F.coalesce(F.col("out_m") - F.col("we"), F.lit(miss))
    return matched.withColumn("a", a.cast("int")).withColumn("b", b.cast("int"))


def proximity_score(matched: DataFrame, params: Params = Params()) -> DataFrame:
    """Closeness score of each candidate's punches to its shift's edges."""
    d = deviations(matched, params)
    score = (in_curve(F.col("a")).cast("int") + out_curve(F.col("b"))).cast("int")
    return d.select("employee_id", "work_date", "shift_code", "is_office", "a", "b",
                    score.alias("score"))


def coverage_score(matched: DataFrame, normalized: DataFrame, params: Params = Params()) -> DataFrame:
    """How well each candidate's punches cover its shift, on top of closeness.

    Rewards worked minutes (on the paid standard's scale) and times on the
    shift's edges; costs deviations, long shifts cut short and office or long
    shifts entered early; night shifts have terms of their own.  Every step
    truncates toward zero and reads the score before it.
    """
    sh = F.broadcast(normalized.select("shift_code", "is_office", "bs", "be", "std_min", "is_night"))
    d = covered(deviations(matched, params).join(sh, ["shift_code", "is_office"]).withColumn("leave_min", F.lit(0)))
    return d.select("employee_id", "work_date", "shift_code", "is_office", "score")


def covered(d: DataFrame) -> DataFrame:
    """Adds ``std``, ``w`` (worked minutes on the paid scale) and the ``score`` of
    closeness and coverage to candidates with deviations, shift edges and the
    partial leave of the day, which lowers what is due."""
    a, b, night = F.col("a"), F.col("b"), F.col("is_night")
    came, left = F.col("in_ts").isNotNull(), F.col("out_ts").isNotNull()
    length = F.col("we") - F.col("ws")
    std = length - (F.col("be") - F.col("bs")) - F.col("leave_min")
    raw, _ = worked_expr(in_minute(), out_minute(), F.col("ws"), F.col("we"), F.col("bs"), F.col("be"))
    scaled = F.when(std > 0, (raw * (F.col("std_min") - F.col("leave_min")) / std).cast("int")).otherwise(raw)
    d = d.withColumn("std", std).withColumn("w", F.when(came & left, scaled))
    std, w = F.col("std"), F.col("w")
    steps = [
        lambda s: s - F.when((std > 600) & came, 50 * (a / 30).cast("int")).otherwise(0)
                    - F.when((std > 600) & left, 50 * (b / 30).cast("int")).otherwise(0),
        lambda s: s - F.when(F.col("is_office") & came & (a > 30), (50 * a / 30).cast("int")).otherwise(0)
                    + F.when((b > 0) & (F.col("out_m") - F.col("in_m") < 660),
                             F.when(a.between(0, 11), 200).when(a.between(12, 20), 100).otherwise(0)).otherwise(0)
                    + F.coalesce(w, F.lit(0)) + F.when(w >= std, 270).otherwise(0) - F.abs(a) - F.abs(b),
        lambda s: s - F.when((std >= 720) & (w < std - 15), std).otherwise(0),
        lambda s: F.when(night & came & left & b.between(1, 10) & ((a < 60) | ((length < 500) & (a < 270))),
                         (s + in_curve(b)).cast("int")).otherwise(s),
        lambda s: F.when(night & (b == 0) & a.between(-5, 10), s + (s / 2).cast("int")).otherwise(s),
        lambda s: s - F.when((w > 500) & (F.abs(a) > 45) & (F.abs(b) > 45), w).otherwise(0),
        lambda s: F.when(night & ~left, F.when(s > 400, 400).otherwise(s - 300)).otherwise(s),
    ]
    d = d.withColumn("score", (in_curve(a).cast("int") + out_curve(b)).cast("int"))
    for step in steps:
        d = d.withColumn("score", step(F.col("score")).cast("int"))
    return d


OWN_HABIT_MIN = 5     # a personal time counts if it is further out than the usual one by more than this
GROUP_SEEN = 14       # a group's habit counts if it was seen more often than this
GROUP_NEAR_MIN = 5    # and lies this close to both punches


def apply_habit_profiles(matched: DataFrame, normalized: DataFrame, shifts: DataFrame, employees: DataFrame,
                         profiles: DataFrame, params: Params = Params()) -> DataFrame:
    """Closeness score measured from habitual times where they are nearer than
    the shift's edges.

    The company's usual times stand in for the shift's edges, the employee's
    own for the usual ones if they are earlier in or later out.  Punches that
    match a well-established habit of the employee's department, section or
    type count as on time.
    """
    night = F.broadcast(normalized.select("shift_code", "is_office", "is_night"))
    d = with_habits(deviations(matched, params).join(night, ["shift_code", "is_office"]), shifts, employees, profiles)
    score = (in_curve(F.col("a")).cast("int") + out_curve(F.col("b"))).cast("int")
    return d.select("employee_id", "work_date", "shift_code", "is_office",
                    *[F.col(c).cast("int").alias(c) for c in ("usual_in", "usual_out", "own_in", "own_out", "a", "b")],
                    score.alias("score"))


def with_habits(d: DataFrame, shifts: DataFrame, employees: DataFrame, profiles: DataFrame) -> DataFrame:
    """Measures ``a`` and ``b`` of candidates from habitual times (added as
    ``usual_in``, ``usual_out``, ``own_in`` and ``own_out``) where these are nearer.

    Habits of the company and its units are few, whatever the number of employees, so
    they are sent to the candidates; there are too few shift codes to deal candidates by."""
    top = (profiles.where(F.col("is_top") & (F.col("times_seen") > 1))
           .withColumn("shift_code", clean_code("shift_code")))
    best = F.min_by(F.struct("in_min", "out_min"), F.struct(-F.col("times_seen"), "in_min", "out_min"))
    company = top.where("scope = 'company'").groupBy("shift_code").agg(best.alias("_c"))
    own = top.where("scope = 'employee'").groupBy("employee_id", "shift_code").agg(best.alias("_o"))
    last_ot = shifts.groupBy(clean_code("shift_code").alias("shift_code")).agg(F.max("ot_after_end_min").alias("_ot"))
    d = (d.join(F.broadcast(company), "shift_code", "left").join(F.broadcast(last_ot), "shift_code", "left")
         .join(own.hint("shuffle_hash"), ["employee_id", "shift_code"], "left")
         .join(employees.select("employee_id", "department_id", "section_id", "employee_type_id").hint("shuffle_hash"), "employee_id"))
    out = F.col("_c.out_min") + F.when(F.col("is_night") & (F.col("_c.out_min") < 1440), 1440).otherwise(0)
    d = d.withColumn("usual_in", F.coalesce("_c.in_min", "ws")).withColumn("usual_out", F.coalesce(out, "we"))
    d = (d.withColumn("own_in", F.when(F.col("_o.in_min") < F.col("usual_in") - OWN_HABIT_MIN, F.col("_o.in_min"))
                      .otherwise(F.col("usual_in")))
         .withColumn("own_out", F.when(F.col("_o.out_min") > F.col("usual_out") + OWN_HABIT_MIN, F.col("_o.out_min"))
                     .otherwise(F.col("usual_out"))))
    came, left = F.col("in_m"), F.col("out_m")
    near_in = F.least(F.abs(came - F.col("usual_in")), F.abs(came - F.col("own_in")))
    near_out = F.least(F.abs(left - F.col("usual_out")), F.abs(left - F.col("own_out")),
                       F.when(left >= F.col("_ot"), left - F.col("_ot")))
    d = (d.withColumn("a", F.when(came.isNotNull() & (near_in < F.abs("a")), near_in).otherwise(F.col("a")))
         .withColumn("b", F.when(left.isNotNull() & (near_out < F.abs("b")), near_out).otherwise(F.col("b"))))
    groups = top.where(F.col("times_seen") > GROUP_SEEN)
    usual = F.lit(False)
    for scope, key in (("department", "department_id"), ("section", "section_id"), ("employee_type", "employee_type_id")):
        habits = (groups.where(F.col("scope") == scope).groupBy(F.col("unit_id").alias(key), "shift_code")
                  .agg(F.collect_set(F.struct("in_min", "out_min")).alias(f"_{scope}")))
        d = d.join(F.broadcast(habits), [key, "shift_code"], "left")
        usual = usual | F.coalesce(F.exists(f"_{scope}", lambda h: (F.abs(came - h["in_min"]) <= GROUP_NEAR_MIN)
                                            & (F.abs(left - h["out_min"]) <= GROUP_NEAR_MIN)), F.lit(False))
    on_time = ((F.col("a") > 10) | (F.col("b") > 10)) & usual
    d = d.withColumn("_on", on_time)
    for c in ("a", "b"):
        d = d.withColumn(c, F.when(F.col("_on"), 1).otherwise(F.col(c)).cast("int"))
    return d.drop("_c", "_o", "_ot", "_on", "_department", "_section", "_employee_type",
                  "department_id", "section_id", "employee_type_id")


# Punctuality: a late arrival or early departure costs PUNCTUAL_ONE_SIDE, both
# PUNCTUAL_BOTH more; an office shift gains OFFICE_SATURDAY_BONUS for staff with
# Saturdays off.  The employee's most frequent rostered shift of the week gains
# WEEKLY_MODAL_BONUS.
PUNCTUAL_ONE_SIDE = 20
PUNCTUAL_BOTH = 80
OFFICE_SATURDAY_BONUS = 20
WEEKLY_MODAL_BONUS = 330


def score_context(employees: DataFrame, rosters: DataFrame, shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(saturday_off per employee, modal codes per employee and week) for
    the punctuality and weekly-modal terms."""
    sat = employees.select("employee_id", F.coalesce("saturday_off", F.lit(False)).alias("sat_off"))
    modal = (weekly_modal_shift(rosters, shifts).groupBy("employee_id", "week_start")
             .agg(F.collect_set("shift_code").alias("modal")))
    return sat, modal


def with_context(days: DataFrame, saturday_off: DataFrame | None, modal: DataFrame | None) -> DataFrame:
    """Adds ``sat_off`` and ``modal`` (codes) to rows keyed by employee and
    work date; both default to none."""
    if saturday_off is not None:
        days = days.join(saturday_off.hint("shuffle_hash"), "employee_id", "left")
    else:
        days = days.withColumn("sat_off", F.lit(None).cast("boolean"))
    if modal is not None:
        # By employee, so that the many rows of one stay where they are.
        weeks = (modal.where("week_start is not null").groupBy("employee_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct("week_start", "modal"))).alias("_weeks")))
        days = (days.join(weeks.hint("shuffle_hash"), "employee_id", "left")
                .withColumn("modal", F.col("_weeks")[week_start("work_date")]).drop("_weeks"))
    else:
        days = days.withColumn("modal", F.lit(None).cast("array<string>"))
    return (days.withColumn("sat_off", F.coalesce("sat_off", F.lit(False)))
            .withColumn("modal", F.coalesce("modal", F.array().cast("array<string>"))))


def habitual_points() -> Column:
    """Points for punctuality, office shifts of staff with Saturdays off, and the week's usual shift."""
    a, b = F.col("a"), F.col("b")
    return (F.when(F.array_contains("modal", F.col("shift_code")), WEEKLY_MODAL_BONUS).otherwise(0)
            - F.when((a < 0) | (b < 0), PUNCTUAL_ONE_SIDE).otherwise(0)
            - F.when((a < 0) & (b < 0), PUNCTUAL_BOTH).otherwise(0)
            + F.when(F.col("is_office") & F.col("sat_off"), OFFICE_SATURDAY_BONUS).otherwise(0))


def candidate_scores(matched: DataFrame, normalized: DataFrame, params: Params = Params(),
                     saturday_off: DataFrame | None = None, modal: DataFrame | None = None) -> DataFrame:
    """Full first-round score of each candidate, without neighbour feedback.

    Proximity, plus: +200 (+100) for an arrival on time (12-20 late) when
    the departure is not early on a shift under 11 hours; the worked
    minutes; +270 when they reach the standard; minus both deviations; minus
    the standard on a long shift more than 15 minutes short; on a complete
    night shift left 1-10 minutes late, the arrival curve at the departure
    when arrival was under an hour early; the punctuality terms; the weekly
    modal bonus; +10 for a complete candidate above 499.
    """
    sh = F.broadcast(normalized.select("shift_code", "is_office", "bs", "be", "std_min", "is_night"))
    d = with_context(deviations(matched, params).join(sh, ["shift_code", "is_office"]),
                     saturday_off, modal)
    a, b = F.col("a"), F.col("b")
    complete = F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()
    worked, _ = worked_expr(F.col("in_m"), F.col("out_m"), F.col("ws"), F.col("we"),
                            F.col("bs"), F.col("be"))
    worked = F.coalesce(worked, F.lit(0))
    std = F.col("std_min")
    s = (in_curve(a).cast("int") + out_curve(b)).cast("int")
    span = F.col("we") - F.col("ws")
    s = s + F.when((b > 0) & (span < 660),
                   F.when(a.between(0, 11), 200).when(a.between(12, 20), 100).otherwise(0)).otherwise(0)
    s = s + worked + F.when(worked >= std, 270).otherwise(0) - F.abs(a) - F.abs(b)
    s = s - F.when((std >= 720) & (std - worked > 15), std).otherwise(0)
    s = s + F.when(complete & F.col("is_night") & b.between(1, 10) & (a < 60),
                   in_curve(b).cast("int")).otherwise(0)
    s = s + habitual_points()
    s = s + F.when(complete & (s > 499), 10).otherwise(0)
    return (d.withColumn("worked", worked).withColumn("score", s.cast("int"))
            .drop("sat_off", "modal"))


def best_shift(scored: DataFrame) -> DataFrame:
    """The top-scoring candidate of each day; ties go to the longer standard,
    then the greater code.  No feedback between days."""
    rank = F.struct("score", "std_min", "shift_code", "is_office")
    val = F.struct("shift_code", "in_ts", "out_ts", "score", "worked")
    g = (scored.groupBy("employee_id", "work_date").agg(F.max_by(val, rank).alias("_b")))
    return g.select("employee_id", "work_date", "_b.shift_code", "_b.in_ts", "_b.out_ts",
                    "_b.score", half_hours(F.col("_b.worked")).alias("worked_hours"))


def weekly_modal_shift(rosters: DataFrame, shifts: DataFrame) -> DataFrame:
    """Most frequent rostered shift per employee and week (Sunday start);
    every code with the top count is returned."""
    from pyspark.sql import Window

    sh = F.broadcast(shifts.select("shift_id", clean_code("shift_code").alias("shift_code")))
    r = rosters.dropDuplicates(["employee_id", "work_date"]).join(sh, "shift_id")
    c = (r.groupBy("employee_id", week_start("work_date").alias("week_start"), "shift_code")
         .agg(F.count("*").alias("days")))
    w = Window.partitionBy("employee_id", "week_start")
    return (c.withColumn("_top", F.max("days").over(w)).where(F.col("days") == F.col("_top"))
            .drop("_top"))
