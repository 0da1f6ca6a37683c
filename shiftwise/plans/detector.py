"""The detector run: which shift each employee worked each day, the
attendance period and the worked hours.

Steps, each a DataFrame operator:

1. punches are cleaned, repeated swipes flagged and reduced to one row per
   (employee, work date, axis minute);
2. the work set is every unlocked employee-day of the window that has a
   punch or an approved roster row (for incremental runs, of the runs of days
   given: a day's shift depends on the days beside it, so unbroken runs are
   always decided together);
3. days whose shift an approved roster fixes are pinned; every other
   punched day gets its shift from the greedy assignment (by the complete
   detection score with ``complete_score``), bounded by the punches of pinned
   neighbours;
4. a detected code becomes the shift row of the date's weekday;
5. each day takes one period, first arrival to last departure around its
   shift, and its worked minutes and payable hours;
6. the new schedule and attendance are merged into the stored tables.

The plan deals punches by employee once for the minute rows;
rule tables are broadcast; the only Python step is the assignment, grouped
by runs of consecutive days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import sinks
from shiftwise.config import Params
from shiftwise.operators import assignment, calendar, detection, matching, neighbours, punches, scope, scoring, shifts, worked
from shiftwise.sources import Tables

DAY = ["employee_id", "work_date"]


def window_filter(df: DataFrame, p: Params, col: str = "work_date") -> DataFrame:
    c = F.col(col)
    if p.window_start is not None:
        df = df.where(c >= F.lit(p.window_start))
    if p.window_end is not None:
        df = df.where(c <= F.lit(p.window_end))
    return df


def work_set(t: Tables, minutes: DataFrame, pinned: DataFrame, p: Params,
             only: DataFrame | None = None) -> DataFrame:
    """Unlocked employee-days to process: every day of the window with a punch
    on the date or a pinned shift, among the days ``only``, if given."""
    days = minutes.where("own").select(*DAY).unionByName(pinned.select(*DAY))
    if only is not None:
        days = days.join(only.select(*DAY), DAY, "left_semi")
    return window_filter(days, p).distinct().join(t.locks.select(*DAY), DAY, "left_anti")


REACH_DAYS = 3   # punches this far outside the window can matter to its days


def prepared_minutes(t: Tables, p: Params, staff: DataFrame | None = None) -> DataFrame:
    """Clean, debounce-flagged punches as minute rows per employee-day.

    Only punches near the window are read, the condition reaching the scan,
    and only those of ``staff``, if given."""
    raw = t.punches
    near = [F.col("ts")] + [F.col(c) for c in raw.columns if c == "work_date"]  # the date of tables in dated folders
    for c in near:
        if p.window_start is not None:
            raw = raw.where(c >= F.lit(p.window_start - timedelta(days=REACH_DAYS)).cast(raw.select(c).schema[0].dataType))
        if p.window_end is not None:
            raw = raw.where(c < F.lit(p.window_end + timedelta(days=REACH_DAYS + 1)).cast(raw.select(c).schema[0].dataType))
    people = t.employees if staff is None else t.employees.join(staff, "employee_id", "left_semi")
    clean = punches.clean_punches(punches.fit_partitions(raw), t.devices, people, p)
    return punches.punch_minutes(punches.mark_debounced(clean, p))


def known_periods(t: Tables, p: Params, minutes: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Attendance of every day with a known shift, locked ones too, in which
    no punch serves two days (with the shift's end ``we``)."""
    pinned = matching.pin_known_shifts(t.rosters, t.shifts, t.employees, t.org_units, t.leave_records)
    if only is not None:
        pinned = pinned.join(only.select(*DAY), DAY, "left_semi")
    known = matching.known_days(window_filter(pinned, p).select(*DAY, "shift_id"), t.shifts)
    stamps = minutes.where("own").select("employee_id", F.explode(F.array("first_ts", "last_ts")).alias("ts")).distinct()
    edges = neighbours.reconcile_day_edges(known, matching.match_known_in(known, minutes, p), stamps, p)
    return edges.join(known.select(*DAY, "shift_id", "we"), DAY)


def complete_scores(t: Tables, p: Params, minutes: DataFrame, matched: DataFrame, normalized: DataFrame,
                    pinned: DataFrame, fixed: DataFrame) -> DataFrame:
    """The complete score of every candidate; days with a known shift settle their neighbours."""
    day = timedelta(days=1)  # the days beside the window have a say
    around = p if p.window_start is None else p.with_(window_start=p.window_start - day, window_end=p.window_end + day)
    settled = (matching.known_days(pinned.select(*DAY, "shift_id", "shift_code"), t.shifts).join(fixed.select(*DAY, "in_ts", "out_ts"), DAY, "left")
               .withColumn("is_night", F.col("we") > 1440))
    day_types = calendar.classify_days(t.employees, t.rosters, t.holidays, t.status_history, around)
    # Stored, because scoring reads both in several branches.
    matched = sinks.write_snapshot(t.spark, matched, "matched_candidates")
    facts = sinks.write_snapshot(t.spark, detection.day_facts(minutes, matched, settled, day_types, t.leave_records, p), "day_facts")
    return detection.detection_score(matched, normalized, t.shifts, t.employees, t.rosters, t.habit_profiles, facts,
                                     scope.maternity_windows(t.status_history, around), p)


def detect_schedule(t: Tables, p: Params, minutes: DataFrame, fixed: DataFrame,
                    only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(schedule, processed): the shift of every processed day, pinned or
    detected (employee_id, work_date, shift_id, shift_code, detected,
    in_ts, out_ts, day_type), and the processed days.  Detected days carry
    the in and out their assignment matched within the neighbours' bounds;
    the known days in ``fixed`` (``known_periods``) bound them too."""
    normalized = shifts.normalize_shifts(t.shifts)
    pinned_all = matching.pin_known_shifts(t.rosters, t.shifts, t.employees, t.org_units,
                                           t.leave_records)
    todo = work_set(t, minutes, pinned_all, p, only)
    pinned = pinned_all.join(todo, DAY, "left_semi")
    open_minutes = minutes.join(todo, DAY, "left_semi").join(pinned.select(*DAY), DAY, "left_anti")
    saturday_off, modal = scoring.score_context(t.employees, t.rosters, t.shifts)
    scores = None
    if p.complete_score:
        matched = matching.match_candidate_punches(open_minutes, normalized, p)
        scores = complete_scores(t, p, minutes, matched, normalized, pinned_all, fixed)
    assigned = assignment.assign_shifts(open_minutes, normalized, p, 0, saturday_off, modal,
                                        fixed.select(*DAY, "in_ts", "out_ts", "we"), scores)
    detected = shifts.weekday_shift_ids(
        assigned.select(*DAY, "shift_code", "is_office", "in_ts", "out_ts"), t.shifts)
    no_ts = F.lit(None).cast("timestamp_ntz")
    chosen = (pinned.select(*DAY, "shift_id", "shift_code", F.lit(False).alias("detected"),
                            no_ts.alias("in_ts"), no_ts.alias("out_ts"))
              .unionByName(detected.select(*DAY, "shift_id", "shift_code",
                                           F.lit(True).alias("detected"), "in_ts", "out_ts")))
    day_types = calendar.classify_days(t.employees, t.rosters, t.holidays, t.status_history, p)
    schedule = chosen.join(day_types, DAY, "left").withColumn(
        "day_type", F.coalesce(F.col("day_type"), F.lit(0)).cast("int"))
    return schedule, todo


def day_attendance(t: Tables, schedule: DataFrame, fixed: DataFrame) -> DataFrame:
    """One period per scheduled day with worked minutes and payable hours.

    Known days take their times from ``fixed``, detected ones from their
    assignment; neither shares a punch with a neighbouring day.  Full-day
    leave on a workday clears the day's times, so it isn't paid twice."""
    pinned = schedule.where(~F.col("detected") & F.col("shift_id").isNotNull()).select(*DAY)
    known = fixed.join(pinned, DAY, "left_semi").select(
        *DAY, "shift_id", F.lit(0).alias("period"), "in_ts", "out_ts")
    full_leave = (t.leave_records.where(F.col("leave_part") == 3).select(*DAY).distinct()
                  .withColumn("_leave", F.lit(True)))
    worked_on = F.col("_leave").isNull() | (F.col("day_type") != 0)
    detected = (schedule.where(F.col("detected") & F.col("shift_id").isNotNull()).join(full_leave, DAY, "left")
                .select(*DAY, "shift_id", F.lit(0).alias("period"),
                        *[F.when(worked_on, F.col(c)).alias(c) for c in ("in_ts", "out_ts")]))
    periods = known.unionByName(detected)
    w = worked.worked_minutes(periods, t.shifts).select(*DAY, "worked")
    return (periods.join(w, DAY, "left")
            .withColumn("worked_hours", worked.half_hours(F.col("worked"))))
