"""Overtime segments, rate-band pieces, night hours and the night premium.

Bands are rows (day type, kind, range), not column triples, so a segment
pairs with its day type's bands through one broadcast equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.operators.shifts import shift_axis
from shiftwise.operators.worked import in_minute, out_minute, with_shift


def overtime_segments(periods: DataFrame, shifts: DataFrame, eligible: DataFrame,
                      day_types: DataFrame, params: Params) -> DataFrame:
    """Before-shift (1), after-shift (2) and rest-day (3) segments of complete
    known-shift days of eligible staff, in axis minutes."""
    p = params
    ok = eligible.where(F.col("eligible")).select("employee_id")
    j = (with_shift(periods.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull())
                    .join(ok, "employee_id", "left_semi"), shifts)
         .join(day_types, ["employee_id", "work_date"]))
    j = j.withColumn("_in", in_minute()).withColumn("_out", out_minute())
    i, o, ws, we = F.col("_in"), F.col("_out"), F.col("ws"), F.col("we")
    bs = F.col("bs")
    work = F.col("day_type") == 0
    rest = F.col("day_type").isin(1, 2)
    before_to = F.least(ws, o)
    after_from = F.greatest(i, we)
    segs = F.array(
        F.struct(F.lit(1).alias("category"), i.alias("from_min"), before_to.alias("to_min"),
                 (work & (before_to - i >= p.ot_min_before) & (i <= bs)).alias("_ok")),
        F.struct(F.lit(2).alias("category"), after_from.alias("from_min"), o.alias("to_min"),
                 (work & (o - after_from >= p.ot_min_after - p.ot_after_slack)).alias("_ok")),
        F.struct(F.lit(3).alias("category"), F.greatest(i, ws).alias("from_min"),
                 F.least(o, we).alias("to_min"), (rest & (o - i >= p.ot_min_rest)).alias("_ok")))
    return (j.select("employee_id", "work_date", "day_type", "shift_id", F.inline(segs))
            .where("_ok").drop("_ok")
            .select("employee_id", "work_date", "day_type", "category",
                    F.col("from_min").cast("int"), F.col("to_min").cast("int"), "shift_id"))


def overtime_by_band(segments: DataFrame, bands: DataFrame, shifts: DataFrame,
                     params: Params) -> DataFrame:
    """Each segment split by the rate bands of its day type.

    Band edges move by the shift's adjustment; a piece is the overlap of the
    segment and the band, less the shift break (on the shift's minute axis,
    so a break after midnight has its true length) when the break lies
    strictly inside it, floored to the rounding unit; pieces under 0.2 h are dropped.
    """
    b = F.broadcast(bands.select("day_type", "kind", "range_no",
                                 F.col("from_min").alias("_bf"), F.col("to_min").alias("_bt")))
    return _split(segments.join(b, "day_type"), shifts, params)


def _split(banded: DataFrame, shifts: DataFrame, p: Params) -> DataFrame:
    """Pieces of segments that each carry one band (kind, range_no, _bf, _bt)."""
    sh = F.broadcast(shift_axis(shifts).select("shift_id", "band_adjust_min",
                                               F.col("bs").alias("_bs"), F.col("be").alias("_be")))
    j = banded.join(sh, "shift_id", "left")
    adj = F.coalesce(F.col("band_adjust_min"), F.lit(0))
    lo = F.greatest(F.col("from_min"), F.col("_bf") + adj)
    hi = F.least(F.col("to_min"), F.col("_bt") + adj)
    j = j.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_hi") > F.col("_lo"))
    inside = (F.col("_bs") > F.col("_lo")) & (F.col("_be") < F.col("_hi"))
    minutes = (F.col("_hi") - F.col("_lo")
               - F.when(inside, F.col("_be") - F.col("_bs")).otherwise(0))
    hours = (F.floor(minutes / p.ot_round_min) * p.ot_round_min / 60.0).cast("double")
    return (j.withColumn("hours", hours).where(F.col("hours") >= p.ot_min_piece_h)
            .select("employee_id", "work_date", "category", "kind", "range_no",
                    F.col("_lo").cast("int").alias("from_min"),
                    F.col("_hi").cast("int").alias("to_min"), "hours"))


# Rules that change the rate bands of matching segments, in order of rule_no.  ``action`` is one of:
#   move  - bands of ``kind`` and ``range_no`` take the rule's from_min or to_min
#   add   - the segment gets one more band
#   only  - of the segment's bands, those of ``kind`` remain
#   delay - the segment starts at from_min at the earliest
# A null match column (employee_type_id, shift_code, day_type, category) matches everything.
BAND_RULE_SCHEMA = ("rule_no int, action string, employee_type_id int, shift_code string, day_type int, category int, "
                    "kind int, range_no int, from_min int, to_min int")
_MATCHED = ("employee_type_id", "shift_code", "day_type", "category")


def override_bands(segments: DataFrame, bands: DataFrame, rules: DataFrame) -> DataFrame:
    """Segments with each of their rate bands (kind, range_no, _bf, _bt) after a site's rules.

    Segments carry ``employee_type_id`` and ``shift_code``.  Rules and bands are small
    tables: each comes as one array a segment, so nothing is shuffled for them.
    """
    names = [c.split()[0] for c in BAND_RULE_SCHEMA.split(", ")]
    listed = rules.agg(F.sort_array(F.collect_list(F.struct(*names))).alias("_rules"))  # one row
    by_day = bands.groupBy("day_type").agg(F.collect_list(F.struct(
        "kind", "range_no", F.col("from_min").alias("bf"), F.col("to_min").alias("bt"))).alias("_bands"))

    def fits(r: Column) -> Column:
        return reduce(lambda a, b: a & b, [r[c].isNull() | F.coalesce(r[c] == F.col(c), F.lit(False)) for c in _MATCHED])

    def of(action: str) -> Column:
        return F.filter("_hits", lambda r: r["action"] == action)

    def band(kind: Column, number: Column, start: Column, end: Column) -> Column:
        return F.struct(kind.alias("kind"), number.alias("range_no"), start.alias("bf"), end.alias("bt"))

    def edge(b: Column, name: str, rule_name: str) -> Column:
        """The last rule's edge for a band, else its own."""
        return F.aggregate("_moves", b[name], lambda edge, r: F.when(
            (r["kind"].isNull() | (r["kind"] == b["kind"])) & (r["range_no"].isNull() | (r["range_no"] == b["range_no"])),
            F.coalesce(r[rule_name], edge)).otherwise(edge))

    d = (segments.crossJoin(F.broadcast(listed)).join(F.broadcast(by_day), "day_type", "left")
         .withColumn("_hits", F.filter("_rules", fits)).withColumn("_moves", of("move")).withColumn("_only", of("only")))
    d = d.withColumn("from_min", F.greatest("from_min", F.array_max(F.transform(of("delay"), lambda r: r["from_min"]))))
    moved = F.transform(F.coalesce("_bands", F.array().cast("array<struct<kind:int,range_no:int,bf:int,bt:int>>")),
                        lambda b: band(b["kind"], b["range_no"], edge(b, "bf", "from_min"), edge(b, "bt", "to_min")))
    added = F.transform(of("add"), lambda r: band(r["kind"], r["range_no"], r["from_min"], r["to_min"]))
    d = d.withColumn("_bands", F.concat(moved, added))
    kept = F.filter("_bands", lambda b: (F.size("_only") == 0) | F.exists("_only", lambda r: r["kind"] == b["kind"]))
    return (d.withColumn("_band", F.explode(kept)).where("to_min > from_min")
            .select(*segments.columns, "_band.kind", "_band.range_no", F.col("_band.bf").alias("_bf"), F.col("_band.bt").alias("_bt")))


def overtime_by_site_bands(segments: DataFrame, bands: DataFrame, shifts: DataFrame, rules: DataFrame,
                           params: Params) -> DataFrame:
    """``overtime_by_band`` with a site's changes to the bands."""
    return _split(override_bands(segments, bands, rules), shifts, params)


def night_hours(periods: DataFrame, shifts: DataFrame, params: Params) -> DataFrame:
    """Hours inside the night window on complete overnight-shift days.

    Each window part's overlap with the period loses its overlap with the
    break (unless the part lies inside the break), is floored to the unit,
    and the total of 6.5 to 8 hours becomes 8.
    """
    p = params
    j = with_shift(periods.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()), shifts)
    j = j.where(F.col("end_min") <= F.col("start_min"))
    i, o = in_minute(), out_minute()
    has_break = F.col("break_start_min").isNotNull() & F.col("break_end_min").isNotNull()
    total = F.lit(0)
    for lo_w, hi_w in p.night_windows:
        lo = F.greatest(i, F.lit(lo_w))
        hi = F.least(o, F.lit(hi_w))
        part = F.greatest(hi - lo, F.lit(0))
        brk = F.greatest(F.least(hi, F.col("be")) - F.greatest(lo, F.col("bs")), F.lit(0))
        within = (lo > F.col("bs")) & (hi <= F.col("be"))
        part = part - F.when(has_break & ~within & (part > 0), brk).otherwise(0)
        part = F.floor(F.greatest(part, F.lit(0)) / p.night_round_min) * p.night_round_min
        total = total + part
    h = total / 60.0
    h = F.when(h.between(p.night_snap_from_h, p.night_snap_to_h), F.lit(p.night_snap_to_h)).otherwise(h)
    return (j.select("employee_id", "work_date", "shift_id", F.lit(1).alias("night_kind"),
                     h.cast("double").alias("hours"))
            .where(F.col("hours") > 0))


def night_premium(nights: DataFrame, shifts: DataFrame, params: Params) -> DataFrame:
    """Premium rows (category 6, kind 11) for the listed shift codes, worth
    night hours x factor / base (0.3 / 1.5, a fifth), approved above 4 hours."""
    p = params
    sh = F.broadcast(shifts.select("shift_id", F.upper(F.trim("shift_code")).alias("_code")))
    j = nights.join(sh, "shift_id").where(F.col("_code").isin(*p.night_premium_codes))
    return j.select("employee_id", "work_date", F.lit(6).alias("category"), F.lit(11).alias("kind"),
                    (F.col("hours") * p.night_premium_factor / p.night_premium_base).alias("hours"),
                    (F.col("hours") > p.night_premium_approve_over_h).alias("approved"))


def maternity_overtime(periods: DataFrame, shifts: DataFrame, windows: DataFrame,
                       day_types: DataFrame, leave: DataFrame, params: Params) -> DataFrame:
    """Overtime segments of complete days inside a maternity window, after
    spending the daily allowance M.

    Lateness and early leave (minutes) shrink by start-side and end-side
    partial leave; a workday whose lateness plus early leave, less the
    break, reaches M is dropped.  Values under 10 count as 0 and lateness
    within 10 of M as M.  The unspent allowance r (0 when under 30) moves
    the start later and the end earlier when the day was late; otherwise
    the end moves M earlier.  Segments are cut on those edges: before the
    start (1) and after the end (2) on workdays, and the part inside the
    shift on rest days (3), each at least its minimum.
    """
    from shiftwise.operators.worked import leave_flags

    p = params
    m = p.maternity_min
    j = (with_shift(periods.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()), shifts)
         .join(windows.select("employee_id", "window_start", "window_end"), "employee_id")
         .where(F.col("work_date").between(F.col("window_start"), F.col("window_end")))
         .join(day_types, ["employee_id", "work_date"])
         .join(leave_flags(leave), ["employee_id", "work_date"], "left"))
    i, o, ws, we = in_minute(), out_minute(), F.col("ws"), F.col("we")
    start_leave = F.round(F.coalesce(F.col("start_hours"), F.lit(0.0)) * 60)
    end_leave = F.round(F.coalesce(F.col("end_hours"), F.lit(0.0)) * 60)
    late = F.greatest(i - ws - start_leave, F.lit(0))
    early = F.greatest(we - o - end_leave, F.lit(0))
    late = F.when(late < 10, 0).when(late >= m - 10, F.greatest(late, F.lit(m))).otherwise(late)
    early = F.when(early < 10, 0).otherwise(early)
    j = j.withColumn("_in", i).withColumn("_out", o).withColumn("_late", late) \
        .withColumn("_early", early)
    brk = F.col("be") - F.col("bs")
    work = F.col("day_type") == 0
    j = j.where(~(work & (F.col("_late") + F.col("_early") - brk >= m)))
    r = F.lit(m) - F.col("_late") - F.col("_early")
    r = F.when(r < 30, 0).otherwise(r)
    was_late = F.col("_late") > 0
    ws2 = F.when(was_late, ws + r).otherwise(ws)
    we2 = F.when(was_late, we - r).otherwise(we - m)
    ii, oo = F.col("_in"), F.col("_out")
    before_to = F.least(ws2, oo)
    after_from = F.greatest(ii, we2)
    rest = F.col("day_type").isin(1, 2)
    segs = F.array(
        F.struct(F.lit(1).alias("category"), ii.alias("from_min"), before_to.alias("to_min"),
                 (work & (before_to - ii >= p.ot_min_before)).alias("_ok")),
        F.struct(F.lit(2).alias("category"), after_from.alias("from_min"), oo.alias("to_min"),
                 (work & (oo - after_from >= p.ot_min_after)).alias("_ok")),
        F.struct(F.lit(3).alias("category"), F.greatest(ii, ws).alias("from_min"),
                 F.least(oo, we).alias("to_min"),
                 (rest & (F.least(oo, we) - F.greatest(ii, ws) >= p.ot_min_rest)).alias("_ok")))
    return (j.select("employee_id", "work_date", "day_type", "shift_id", F.inline(segs))
            .where("_ok").drop("_ok")
            .select("employee_id", "work_date", "day_type", "category",
                    F.col("from_min").cast("int"), F.col("to_min").cast("int"), "shift_id"))
