"""Greedy assignment of shifts to days, with rescoring of neighbours.

Scoring every candidate of every day independently (``scoring.best_shift``)
ignores that days share punches: a punch at 05:50 can close last night's
shift or open this morning's.  The greedy pass settles days one score level
at a time: each round settles every open day whose best candidate ties the
top score among the employee's open days; settling a day bounds its
neighbours (punches at or before yesterday's out, or at or after tomorrow's
in, are no longer theirs), so the neighbours are matched and scored again
before the next round.  It stops when no day is open.

Employees spread over all tasks, which read their days in Arrow batches: one
row per day, whatever the number of punches (a day's list holds at most one
entry per punch minute).  Neighbour bounds only link adjacent dates, so runs
of consecutive dates are independent, and ``rounds`` assigns many at once.

Matching and scoring here are the same rules as ``match_candidate_punches``
and ``candidate_scores`` (which run natively for the first round), written
over a day's short list of kept punches: the weights come from ``scoring``
and ``Params``, and a test checks that unbounded rescoring reproduces the
native first round.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import epoch_us, from_epoch_us
from shiftwise.functions.batches import whole_keys
from shiftwise.operators import scoring
from shiftwise.operators.shifts import shift_definitions

ASSIGNED_SCHEMA = ("employee_id string, work_date date, shift_code string, is_office boolean, "
                   "in_us long, out_us long, score int, worked int, round int, "
                   "reassigned int")


def day_punch_lists(minutes: DataFrame, fixed: DataFrame | None = None) -> DataFrame:
    """Per employee-day with a punch on the date: its kept punches on the
    day's axis as a sorted array of (m, first, last) epoch microseconds,
    and ``run``, the first date of its run of consecutive dates.

    ``fixed`` days (employee_id, work_date, in_ts, out_ts, we) are settled
    already, as pinned days are: they join the runs with ``is_fixed`` and
    their times, so they bound their open neighbours.
    """
    kept = F.when(F.col("first_kept").isNotNull(),
                  F.struct(F.col("m"), epoch_us("first_kept").alias("f"),
                           epoch_us("last_kept").alias("l")))
    days = (minutes.groupBy("employee_id", "work_date")
            .agg(F.max("own").alias("_own"), F.array_sort(F.collect_list(kept)).alias("punches"))
            .where("_own").drop("_own"))
    none_l = F.lit(None).cast("long")
    days = days.select("*", F.lit(False).alias("is_fixed"), none_l.alias("fixed_in"),
                       none_l.alias("fixed_out"), F.lit(None).cast("int").alias("fixed_we"))
    if fixed is not None:
        f = fixed.select("employee_id", "work_date",
                         F.array().cast("array<struct<m:int,f:bigint,l:bigint>>").alias("punches"),
                         F.lit(True).alias("is_fixed"), epoch_us("in_ts").alias("fixed_in"),
                         epoch_us("out_ts").alias("fixed_out"), F.col("we").cast("int").alias("fixed_we"))
        days = days.join(f.select("employee_id", "work_date"), ["employee_id", "work_date"],
                         "left_anti").unionByName(f)
    w = Window.partitionBy("employee_id").orderBy("work_date")
    return days.withColumn("run", F.date_sub("work_date", F.row_number().over(w).cast("int")))


# ---------------------------------------------------------------------------
# Matching and scoring of one candidate, in Python


def _in_curve(a: int) -> float:
    if a > 0:
        return scoring.IN_LOG_A - scoring.IN_LOG_B * math.log(a)
    return scoring.IN_EXP_A * math.pow(scoring.BASE, a)


def _out_curve(b: int) -> float:
    if b > 0:
        return scoring.OUT_LOG_A - scoring.OUT_LOG_B * math.log(b)
    return scoring.OUT_EXP_A * math.pow(scoring.BASE, b)


def _worked(i, o, ws, we, bs, be):
    if i is None or o is None:
        return None
    i = min(max(i, ws), we)
    o = min(max(o, ws), we)
    if bs <= o < be:
        o = bs
    if bs <= i <= be:
        i = be
    return o - i - (be - bs if (i < bs and o > be) else 0)


def match(punches, s, p: Params, lo=None, hi=None):
    """(in_m, in_us, out_m, out_us) of shift ``s`` over a day's kept punches
    ``[(m, first_us, last_us), ...]`` sorted by m, using only punches
    strictly between the bounds ``lo`` and ``hi`` (epoch microseconds)."""
    ws, we = s["ws"], s["we"]
    win_hi = ws + (min(p.search_after_min, p.night_search_after_min) if s["is_night"]
                   else p.search_after_min)
    win_lo = ws - p.search_before_min
    in1 = in2 = o1 = o1x = o2 = None
    for m, f, last in punches:
        f_ok = (lo is None or f > lo) and (hi is None or f < hi)
        l_ok = (lo is None or last > lo) and (hi is None or last < hi)
        in_win = win_lo <= m <= win_hi
        if f_ok:
            if in1 is None and abs(m - ws) <= p.cand_near_min:
                in1 = (m, f)
            if in2 is None and abs(m - ws) <= p.cand_far_in_min and in_win:
                in2 = (m, f)
        if l_ok:
            if abs(m - we) <= p.cand_near_min:
                o1 = (m, last)
            if we - p.cand_near_min <= m <= we + p.cand_out_extend_min:
                o1x = (m, last)
            if abs(m - we) <= p.cand_far_out_min and in_win:
                o2 = (m, last)
    chosen_in = in1 or in2
    out = (o1x if o1[0] < we else o1) if o1 is not None else None
    if out is None and o2 is not None and chosen_in is not None \
            and o2[0] >= chosen_in[0] + p.cand_out_after_in_min:
        out = o2
    return ((chosen_in[0], chosen_in[1]) if chosen_in else (None, None)) + \
        ((out[0], out[1]) if out else (None, None))


def score(in_m, out_m, s, p: Params, ctx=None) -> tuple[int, int]:
    """(score, worked) of a candidate, as ``candidate_scores`` computes them;
    ``ctx`` is the day's (saturday off, modal codes of the week)."""
    ws, we, bs, be, std = s["ws"], s["we"], s["bs"], s["be"], s["std_min"]
    a = ws - in_m if in_m is not None else p.missing_side_dev
    b = out_m - we if out_m is not None else p.missing_side_dev
    complete = in_m is not None and out_m is not None
    worked = _worked(in_m, out_m, ws, we, bs, be) or 0
    sc = int(int(_in_curve(a)) + _out_curve(b))
    if b > 0 and (we - ws) < 660:
        sc += 200 if 0 <= a <= 11 else 100 if 12 <= a <= 20 else 0
    sc = sc + worked + (270 if worked >= std else 0) - abs(a) - abs(b)
    if std >= 720 and std - worked > 15:
        sc -= std
    if complete and s["is_night"] and 1 <= b <= 10 and a < 60:
        sc += int(_in_curve(b))
    if a < 0 or b < 0:
        sc -= scoring.PUNCTUAL_ONE_SIDE
    if a < 0 and b < 0:
        sc -= scoring.PUNCTUAL_BOTH
    if ctx is not None:
        sat_off, modal = ctx
        if s["is_office"] and sat_off:
            sc += scoring.OFFICE_SATURDAY_BONUS
        if s["shift_code"] in modal:
            sc += scoring.WEEKLY_MODAL_BONUS
    if complete and sc > 499:
        sc += 10
    return sc, worked


def best_candidate(punches, shifts, p: Params, lo=None, hi=None, ctx=None, points=None):
    """Top candidate of a day: the greatest (score, std, code, office).  ``points``
    of the day's shifts (by code and office flag) are added to their scores."""
    best = None
    for s in shifts:
        in_m, in_us, out_m, out_us = match(punches, s, p, lo, hi)
        sc, worked = score(in_m, out_m, s, p, ctx)
        if points:
            sc += points.get((s["shift_code"], s["is_office"]), 0)
        key = (sc, s["std_min"], s["shift_code"], s["is_office"])
        if best is None or key > best[0]:
            best = (key, s, in_us, out_us, sc, worked)
    return best


def _overlaps(prev, in_us, out_us) -> bool:
    """Whether yesterday's last punch is at or after today's first."""
    last = prev[2] if prev[2] is not None else prev[1]
    first = in_us if in_us is not None else out_us
    return last is not None and first is not None and last >= first


def _greedy(days: list, shifts: list, p: Params, settled: list, excluded: list,
            ctx: list | None = None) -> None:
    """Settles every open day (``settled[i] is None``) in place.

    Days tied at the top score settle together, in date order; a day whose
    punches overlap a neighbour settled earlier in the same round waits and
    is rescored against it.  ``excluded[i]`` names a shift day i may not take.
    """
    n = len(days)
    best: list = [None] * n
    dirty = {i for i in range(n) if settled[i] is None}
    rnd = 0
    while any(x is None for x in settled):
        rnd += 1
        for i in dirty:
            if settled[i] is not None:
                continue
            lo = hi = None
            if i > 0 and settled[i - 1] is not None:
                prev = settled[i - 1]
                lo = prev[2] if prev[2] is not None else prev[1]
            if i + 1 < n and settled[i + 1] is not None:
                nxt = settled[i + 1]
                hi = nxt[1] if nxt[1] is not None else nxt[2]
            allowed = [s for s in shifts
                       if excluded[i] is None or (s["shift_code"], s["is_office"]) != excluded[i]]
            best[i] = best_candidate(days[i], allowed or shifts, p, lo, hi,
                                     ctx[i][:2] if ctx is not None else None, ctx[i][2] if ctx is not None else None)
        dirty = set()
        top = max(best[i][4] for i in range(n) if settled[i] is None)
        for i in range(n):
            if settled[i] is None and best[i][4] == top:
                _, s, in_us, out_us, sc, worked = best[i]
                if i > 0 and settled[i - 1] is not None and settled[i - 1][5] == rnd \
                        and _overlaps(settled[i - 1], in_us, out_us):
                    # Yesterday settled in this round and uses one of these
                    # punches: rescore against it next round.
                    dirty.add(i)
                    continue
                settled[i] = (s, in_us, out_us, sc, worked, rnd)
                dirty.update(j for j in (i - 1, i + 1) if 0 <= j < n)


def assign_run(days: list, shifts: list, p: Params, ctx: list | None = None,
               preset: list | None = None) -> list:
    """Greedy assignment over one run of consecutive dates.

    ``days`` is a date-ordered list of punch lists, ``ctx`` the days' scoring
    context (Saturdays off, modal codes, points) and ``preset`` the days settled
    beforehand (None for open days).
    Returns, per day, the settled (shift, in_us, out_us, score, worked,
    round).
    """
    settled: list = list(preset) if preset is not None else [None] * len(days)
    _greedy(days, shifts, p, settled, [None] * len(days), ctx)
    return settled


# A stranded punch lies at least this far from both neighbouring days' punches.
STRANDED_GAP_MIN = 60
# It is blamed on the earlier day when before that day's end plus this much.
BLAME_EARLIER_MIN = 720
# How far a suspect range reaches for a day missing a punch.
RANGE_REACH_DAYS = 6
MAX_REASSIGN_PASSES = 2
_US_MIN = 60_000_000


def suspect_ranges(days: list, midnights: list, settled: list) -> list:
    """Date-index ranges to reassign: a punch stranded between two adjacent
    settled days, at least an hour from both, is blamed on the earlier day
    when it falls before that day's end plus 12 hours, else on the later
    one; the range runs from the nearest one-sided day behind the blamed
    day to the nearest one ahead, each within six days (the blamed day
    itself when there is none on that side).  A blamed day with no
    one-sided day on either side is left alone."""
    n = len(days)

    def edges(x):
        ts = [t for t in (x[1], x[2]) if t is not None]
        return (min(ts), max(ts)) if ts else (None, None)

    one_sided = [settled[i][1] is None or settled[i][2] is None for i in range(n)]
    blamed = set()
    for i in range(n - 1):
        _, last = edges(settled[i])
        first, _ = edges(settled[i + 1])
        if last is None or first is None:
            continue
        for _m, f, _l in days[i]:
            if last + STRANDED_GAP_MIN * _US_MIN <= f <= first - STRANDED_GAP_MIN * _US_MIN:
                end_i = midnights[i] + settled[i][0]["we"] * _US_MIN
                blamed.add(i if f < end_i + BLAME_EARLIER_MIN * _US_MIN else i + 1)
    ranges = []
    for b in sorted(blamed):
        behind = next((j for j in range(b, max(-1, b - RANGE_REACH_DAYS - 1), -1) if one_sided[j]),
                      None)
        ahead = next((j for j in range(b, min(n, b + RANGE_REACH_DAYS + 1)) if one_sided[j]), None)
        if behind is None and ahead is None:
            continue
        ranges.append((behind if behind is not None else b, ahead if ahead is not None else b))
    return ranges


def reassign_run(days: list, midnights: list, shifts: list, p: Params,
                 passes: int = MAX_REASSIGN_PASSES, ctx: list | None = None,
                 preset: list | None = None) -> tuple[list, list]:
    """Greedy assignment, then up to ``passes`` reassignments of suspect
    ranges without their current shift.  Returns (settled, pass that last
    reassigned each day, 0 if never)."""
    n = len(days)
    settled = assign_run(days, shifts, p, ctx, preset)
    reassigned = [0] * n
    fixed = [preset is not None and preset[i] is not None for i in range(n)]
    for k in range(1, passes + 1):
        ranges = suspect_ranges(days, midnights, settled)
        if not ranges:
            break
        excluded: list = [None] * n
        for lo, hi in ranges:
            for i in range(lo, hi + 1):
                if fixed[i]:
                    continue
                s = settled[i][0]
                excluded[i] = (s["shift_code"], s["is_office"])
        if all(x is None for x in excluded):
            break
        for i in range(n):
            if excluded[i] is not None:
                settled[i] = None
                reassigned[i] = k
        _greedy(days, shifts, p, settled, excluded, ctx)
    return settled, reassigned


DAYS_AT_ONCE = 30_000   # days that one call assigns together, and all others of their last employee


def _assign_table(t: pa.Table, shifts: list, p: Params, passes: int) -> pa.RecordBatch:
    """Assigns the days of whole employees, sorted by employee and date."""
    from shiftwise.operators.rounds import NONE, Days

    t = t.combine_chunks()
    n = t.num_rows

    def numbers(column: str, missing: int = NONE) -> np.ndarray:
        return pc.fill_null(t[column].cast(pa.int64()), missing).to_numpy()

    def entries(column: str) -> tuple[np.ndarray, pa.Array]:
        """(day of each entry, entries) of a list column."""
        lists = t[column].combine_chunks()
        return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)

    day, punches = entries("punches")
    starts = np.r_[0, np.cumsum(np.bincount(day, minlength=n))]
    names = t["employee_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    first_dates = t["run"].cast(pa.int32()).to_numpy()
    run = np.cumsum(np.r_[False, (names[1:] != names[:-1]) | (first_dates[1:] != first_dates[:-1])])
    codes = pa.array([s["shift_code"] for s in shifts], pa.string())
    of_day, modal_codes = entries("modal")
    modal = np.zeros((n, len(shifts)), bool)
    for i, code in enumerate(codes):
        modal[of_day[pc.fill_null(pc.equal(modal_codes, code), False).to_numpy(zero_copy_only=False)], i] = True
    m, first, last = (punches.field(c).cast(pa.int64()).to_numpy() for c in ("m", "f", "l"))
    days = Days(shifts, p, run, starts, m, first, last, t["sat_off"].to_numpy(), modal)
    if t["scores"].null_count < n:
        of_day, known = entries("scores")
        whole, has = np.zeros(modal.shape, np.int64), np.zeros(modal.shape, bool)
        column = {(s["shift_code"], s["is_office"]): i for i, s in enumerate(shifts)}
        at = [column.get(k, -1) for k in zip(known.field("shift_code").to_pylist(), known.field("is_office").to_pylist())]
        at, points = np.array(at, np.int64), known.field("score").to_numpy()
        whole[of_day[at >= 0], at[at >= 0]], has[of_day[at >= 0], at[at >= 0]] = points[at >= 0], True
        days.add_points(whole, has)
    fixed = t["is_fixed"].to_numpy()
    days.settled[fixed], days.round[fixed] = True, 0
    days.came[fixed], days.left[fixed] = numbers("fixed_in")[fixed], numbers("fixed_out")[fixed]
    days.settle()
    again = days.reassign(numbers("midnight_us"), numbers("fixed_we"), fixed, passes)
    kept = np.flatnonzero(~fixed)
    chosen = days.shift[kept]

    def times(us: np.ndarray) -> pa.Array:
        return pa.array(us[kept], pa.int64(), mask=us[kept] == NONE)

    return pa.RecordBatch.from_arrays(
        [t["employee_id"].combine_chunks().take(pa.array(kept)), t["work_date"].combine_chunks().take(pa.array(kept)),
         codes.take(pa.array(chosen)), pa.array(days.office[chosen], pa.bool_()), times(days.came), times(days.left),
         *[pa.array(x[kept], pa.int32()) for x in (days.score, days.worked, days.round, again)]],
        ["employee_id", "work_date", "shift_code", "is_office", "in_us", "out_us", "score", "worked", "round", "reassigned"])


def assign_shifts(minutes: DataFrame, normalized: DataFrame, params: Params = Params(),
                  reassign_passes: int = 0, saturday_off: DataFrame | None = None,
                  modal: DataFrame | None = None, fixed: DataFrame | None = None,
                  scores: DataFrame | None = None) -> DataFrame:
    """Greedy shift of every punched day, with its in, out, score, worked
    minutes, the round that settled it and the reassignment pass that last
    changed it (0 for none; ``reassign_passes`` passes at most).

    ``minutes`` is ``punch_minutes`` over debounced clean punches of the
    days to assign; ``fixed`` days (see ``day_punch_lists``) bound their
    neighbours and are not in the result.  ``scores`` are the complete
    first-round scores of the candidates (``detection_score``); what they have beyond
    the ones computed here stays with a candidate when its punches are matched again.
    Only the fixed shift table travels to the workers.
    """
    shifts = [r.asDict() for r in shift_definitions(normalized)]
    p = params
    passes = reassign_passes

    def run(batches):
        for t in whole_keys(batches, "employee_id", DAYS_AT_ONCE):
            yield _assign_table(t, shifts, p, passes)

    days = scoring.with_context(day_punch_lists(minutes, fixed), saturday_off, modal).withColumn(
        "midnight_us", epoch_us(F.to_timestamp_ntz(F.col("work_date").cast("string"))))
    if scores is None:
        days = days.withColumn("scores", F.lit(None).cast("array<struct<shift_code:string,is_office:boolean,score:int>>"))
    else:
        days = days.join(scores.groupBy("employee_id", "work_date").agg(
            F.collect_list(F.struct("shift_code", "is_office", "score")).alias("scores")), ["employee_id", "work_date"], "left")
    # The window brings each employee's days together, in order of date.
    dates = Window.partitionBy("employee_id").orderBy("work_date")
    days = days.withColumn("run", F.date_sub("work_date", F.row_number().over(dates).cast("int")))
    g = days.sortWithinPartitions("employee_id", "work_date").mapInArrow(run, ASSIGNED_SCHEMA)
    return g.select("employee_id", "work_date", "shift_code", "is_office",
                    from_epoch_us("in_us").alias("in_ts"), from_epoch_us("out_us").alias("out_ts"),
                    "score", "worked", "round", "reassigned")
