"""Rules over overtime ledger rows before and after they are stored.

Pieces are the rows of ``overtime.overtime_by_band`` (employee_id,
work_date, category, kind, range_no, from_min, to_min, hours) with an
``approved`` flag; stored ledger rows add ``status`` (3 when a person
confirmed the row).

Site rules are data: an ordered rule table (``SITE_RULE_SCHEMA``), small and
fixed, which becomes chained column expressions, so a rule costs no join and
no shuffle.  The default is no rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = ["employee_id", "work_date"]
PIECE_KEY = DAY + ["category", "kind", "from_min", "to_min"]
ROW_KEY = DAY + ["category", "kind"]

# Ordered site rules.  ``action`` is one of:
#   set_kind   - matching pieces take kind ``value``
#   snap       - matching pieces with hours in [lo, hi] take hours ``value``
#   reclassify - matching pieces over ``lo`` hours take kind ``value``
#   withhold   - matching pieces are not approved
#   scale      - matching pieces under ``hi`` hours are scaled by ``value``
# A null match column matches everything.
SITE_RULE_SCHEMA = ("rule_no int, action string, employee_type_id int, shift_code string, "
                    "day_type int, category int, kind int, range_no int, lo double, hi double, "
                    "value double")
CONFIRMED = 3


def quarantine_duplicates(pieces: DataFrame) -> DataFrame:
    """Adds ``held``: true for every piece of a ledger row (day, category,
    kind) in which some piece repeats on day, category, kind, from and to.
    Held pieces are not written; their days stay queued."""
    dup = (pieces.groupBy(*PIECE_KEY).agg(F.count("*").alias("_n")).where("_n > 1")
           .select(*ROW_KEY).distinct().withColumn("held", F.lit(True)))
    return (pieces.join(dup, ROW_KEY, "left")
            .withColumn("held", F.coalesce(F.col("held"), F.lit(False))))


def held_days(marked: DataFrame) -> DataFrame:
    """Days that stay in the recompute queue because a piece was held."""
    return marked.where("held").select(*DAY).distinct()


def reconcile_confirmed(new: DataFrame, stored: DataFrame, locks: DataFrame,
                        excess: DataFrame, near_h: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """(stored rows kept, new rows kept).

    A stored row confirmed by a person but not approved, on an unlocked
    day, is removed when its hours exceed the day's measured excess for its
    category (``excess``: day, category, excess_h) and no new row of its
    kind on that day totals within ``near_h`` hours of it.  New rows that
    repeat a confirmed row on day, kind, category and start minute are
    suppressed.
    """
    confirmed = F.col("status") == CONFIRMED
    locked = locks.select(*DAY).distinct().withColumn("_locked", F.lit(True))
    totals = new.groupBy(*DAY, "kind").agg(F.sum("hours").alias("_new_h"))
    s = (stored.join(locked, DAY, "left")
         .join(excess.select(*DAY, "category", "excess_h"), DAY + ["category"], "left")
         .join(totals, DAY + ["kind"], "left"))
    drop = (confirmed & ~F.coalesce(F.col("approved"), F.lit(False))
            & F.col("_locked").isNull()
            & (F.col("hours") > F.coalesce(F.col("excess_h"), F.lit(0.0)))
            & ~F.coalesce(F.abs(F.col("_new_h") - F.col("hours")) < near_h, F.lit(False)))
    kept_stored = s.where(~drop).select(*stored.columns)
    conf = stored.where(confirmed).select(*DAY, "category", "kind", "from_min").distinct()
    kept_new = new.join(conf, DAY + ["category", "kind", "from_min"], "left_anti")
    return kept_stored, kept_new


def measured_excess(segments: DataFrame) -> DataFrame:
    """Hours of overtime measured per day and category, from segments."""
    return (segments.groupBy(*DAY, "category")
            .agg((F.sum(F.col("to_min") - F.col("from_min")) / 60.0).alias("excess_h")))


def round_approved_hours(ledger: DataFrame) -> DataFrame:
    """Unconfirmed approved hours to the nearest half hour, halves up, in
    ``approved_hours``; the raw hours stay in ``hours``."""
    conf = F.coalesce(F.col("status") == CONFIRMED, F.lit(False))
    half = (F.floor(F.col("hours") * 2 + 0.5) / 2).cast("double")
    return ledger.withColumn("approved_hours", F.when(
        F.col("approved") & ~conf, half).when(F.col("approved"), F.col("hours")))


def maternity_rest_day_bonus(ledger: DataFrame, windows: DataFrame, day_types: DataFrame,
                             bonus_h: float = 1.0, at_least_h: float = 7.0,
                             sundays_only: bool = False) -> DataFrame:
    """Unconfirmed rows of ``at_least_h`` hours or more on a rest day inside
    a maternity window gain ``bonus_h``, raw and approved."""
    w = windows.select("employee_id", "window_start", "window_end")
    j = (ledger.join(w, "employee_id", "left").join(day_types, DAY, "left"))
    rest = F.coalesce(F.col("day_type") != 0, F.lit(False))
    if sundays_only:
        rest = rest & (F.dayofweek("work_date") == 1)
    inside = F.coalesce(F.col("work_date").between(F.col("window_start"), F.col("window_end")),
                        F.lit(False))
    conf = F.coalesce(F.col("status") == CONFIRMED, F.lit(False))
    gain = inside & rest & ~conf & (F.col("hours") >= at_least_h)
    out = j.withColumn("hours", F.when(gain, F.col("hours") + bonus_h).otherwise(F.col("hours")))
    if "approved_hours" in ledger.columns:
        out = out.withColumn("approved_hours", F.when(gain, F.col("approved_hours") + bonus_h)
                             .otherwise(F.col("approved_hours")))
    return out.select(*ledger.columns)


def verify_trip_nights(trip_days: DataFrame, ledger: DataFrame, until_min: int = 1770) -> DataFrame:
    """Trip days keep their night count and until-06:00 flag only when
    approved overtime of that day runs to ``until_min`` (05:30 next
    morning) or later."""
    reach = (ledger.where(F.col("approved")).groupBy(*DAY).agg(F.max("to_min").alias("_reach")))
    j = trip_days.join(reach, DAY, "left")
    ok = F.coalesce(F.col("_reach") >= until_min, F.lit(False))
    return j.select(*DAY, F.when(ok, F.col("night_count")).otherwise(F.lit(0)).alias("night_count"),
                    (F.coalesce(F.col("until_6am"), F.lit(False)) & ok).alias("until_6am"),
                    ok.alias("verified"))


def _matches(rule, cols: dict) -> Column:
    cond = F.lit(True)
    for name in ("employee_type_id", "shift_code", "day_type", "category", "kind", "range_no"):
        v = rule[name]
        if v is not None:
            cond = cond & (cols[name] == F.lit(v))
    return cond


def apply_site_rules(pieces: DataFrame, rules: DataFrame) -> DataFrame:
    """Applies the ordered site rules to pieces that carry ``employee_type_id``,
    ``shift_code`` and ``day_type``; later rules see earlier rules' results."""
    rows = rules.orderBy("rule_no").collect()
    out = pieces
    for r in rows:
        cols = {c: F.col(c) for c in ("employee_type_id", "shift_code", "day_type", "category",
                                      "kind", "range_no")}
        hit = _matches(r, cols)
        h = F.col("hours")
        if r["action"] == "set_kind":
            out = out.withColumn("kind", F.when(hit, F.lit(int(r["value"]))).otherwise(F.col("kind")))
        elif r["action"] == "snap":
            band = hit & h.between(r["lo"], r["hi"])
            out = out.withColumn("hours", F.when(band, F.lit(float(r["value"]))).otherwise(h))
        elif r["action"] == "reclassify":
            out = out.withColumn("kind", F.when(hit & (h > r["lo"]), F.lit(int(r["value"])))
                                 .otherwise(F.col("kind")))
        elif r["action"] == "withhold":
            out = out.withColumn("approved", F.when(hit, F.lit(False)).otherwise(F.col("approved")))
        elif r["action"] == "scale":
            out = out.withColumn("hours", F.when(hit & (h < r["hi"]), h * float(r["value"]))
                                 .otherwise(h))
        else:
            raise ValueError(f"unknown site rule action {r['action']!r}")
    return out
