"""Merging a run's results into the stored tables.

Stored tables are Parquet snapshots: a merge computes the new content with
a join of the stored rows and the run's rows and writes it as a new
snapshot (``sinks.write_snapshot``), so the previous snapshot stays readable
and a retried write replaces only its own folder.  Every merge is
idempotent: merging the same run into its own output changes nothing.

Protected values survive every merge: locked days keep their stored rows;
approved roster rows keep their shift and day type; frozen days
(``date_status`` 3) and hand-fixed punch times keep their times; approved
hours and rows confirmed by a person are never replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = ["employee_id", "work_date"]

SCHEDULE_COLUMNS = ["employee_id", "work_date", "shift_id", "day_type", "date_status", "approved",
                    "day_type_approved"]
ATTENDANCE_COLUMNS = ["employee_id", "work_date", "period", "shift_id", "in_ts", "out_ts",
                      "manual_edit", "worked_hours", "hours_approved"]


def _locked(locks: DataFrame) -> DataFrame:
    return locks.select(*DAY).distinct().withColumn("_locked", F.lit(True))


def merge_schedule(stored: DataFrame, assigned: DataFrame, locks: DataFrame) -> DataFrame:
    """New roster content from the stored roster and a run's assignment
    (``employee_id, work_date, shift_id, day_type``).

    Locked days keep their stored row (and get none if they had none).
    Other assigned days: a missing row is inserted with date_status 1,
    unapproved; an unapproved row takes the new shift (0 when unknown) and,
    unless its day type is approved, the new day type; approved rows keep
    both.  Stored rows without a new assignment stay as they are.
    """
    s = stored.dropDuplicates(DAY).select(*SCHEDULE_COLUMNS).withColumn("_stored", F.lit(True))
    a = assigned.select(*DAY, F.col("shift_id").alias("_new_shift"),
                        F.col("day_type").alias("_new_type")).withColumn("_new", F.lit(True))
    j = s.join(a, DAY, "full_outer").join(_locked(locks), DAY, "left")
    stored_row = F.coalesce(F.col("_stored"), F.lit(False))
    locked = F.coalesce(F.col("_locked"), F.lit(False))
    new = F.coalesce(F.col("_new"), F.lit(False))
    keep = locked | ~new
    insert = ~stored_row
    approved = F.coalesce(F.col("approved"), F.lit(False))
    type_approved = F.coalesce(F.col("day_type_approved"), F.lit(False))
    new_shift = F.coalesce(F.col("_new_shift"), F.lit(0))

    def pick(stored_val: Column, inserted: Column, updated: Column) -> Column:
        return F.when(keep, stored_val).when(insert, inserted).otherwise(updated)

    out = j.where(stored_row | (new & ~locked)).select(
        *DAY,
        pick(F.col("shift_id"), new_shift,
             F.when(approved, F.col("shift_id")).otherwise(new_shift)).cast("int").alias("shift_id"),
        pick(F.col("day_type"), F.col("_new_type"),
             F.when(approved | type_approved, F.col("day_type")).otherwise(F.col("_new_type")))
        .cast("int").alias("day_type"),
        pick(F.col("date_status"), F.lit(1), F.col("date_status")).cast("int").alias("date_status"),
        pick(F.col("approved"), F.lit(False), F.col("approved")).alias("approved"),
        pick(F.col("day_type_approved"), F.lit(False), F.col("day_type_approved"))
        .alias("day_type_approved"))
    return out


def merge_attendance(stored: DataFrame, computed: DataFrame, schedule: DataFrame,
                     locks: DataFrame, processed: DataFrame) -> DataFrame:
    """New attendance content from stored periods and a run's periods.

    ``stored`` and ``computed`` have ``ATTENDANCE_COLUMNS`` (computed rows
    carry ``manual_edit`` 0 and unapproved hours).  ``processed`` holds the
    days the run recomputed.  A processed day that is neither locked nor
    frozen takes the computed periods, except that a hand-fixed in (edit 1
    or 3) or out (edit 2 or 3) keeps its stored time, and approved hours
    keep their stored value; stored periods that the run no longer produces
    are dropped unless hand-fixed or approved.  Every other day keeps its stored rows.
    """
    frozen = (schedule.dropDuplicates(DAY).where(F.col("date_status") == 3)
              .select(*DAY).withColumn("_frozen", F.lit(True)))
    scope = (processed.select(*DAY).distinct().join(_locked(locks), DAY, "left")
             .join(frozen, DAY, "left")
             .where(~F.coalesce(F.col("_locked"), F.lit(False))
                    & ~F.coalesce(F.col("_frozen"), F.lit(False)))
             .select(*DAY).withColumn("_open", F.lit(True)))
    key = DAY + ["period"]
    s = stored.select(*ATTENDANCE_COLUMNS).join(scope, DAY, "left")
    kept = s.where(F.col("_open").isNull()).select(*ATTENDANCE_COLUMNS)
    open_stored = s.where(F.col("_open")).select(
        *key, *[F.col(c).alias(f"_s_{c}") for c in ATTENDANCE_COLUMNS if c not in key])
    c = computed.select(*ATTENDANCE_COLUMNS).join(scope, DAY, "left_semi")
    j = c.join(open_stored, key, "full_outer")
    edit = F.coalesce(F.col("_s_manual_edit"), F.lit(0))
    in_fixed = edit.isin(1, 3)
    out_fixed = edit.isin(2, 3)
    have_new = F.col("shift_id").isNotNull() | F.col("in_ts").isNotNull() | F.col("out_ts").isNotNull()
    approved = F.coalesce(F.col("_s_hours_approved"), F.lit(False))
    merged = j.where(have_new | (edit != 0) | approved).select(
        *key,
        F.coalesce(F.col("shift_id"), F.col("_s_shift_id")).alias("shift_id"),
        F.when(in_fixed | ~have_new, F.col("_s_in_ts")).otherwise(F.col("in_ts")).alias("in_ts"),
        F.when(out_fixed | ~have_new, F.col("_s_out_ts")).otherwise(F.col("out_ts")).alias("out_ts"),
        edit.cast("int").alias("manual_edit"),
        F.when(F.coalesce(F.col("_s_hours_approved"), F.lit(False)), F.col("_s_worked_hours"))
        .otherwise(F.col("worked_hours")).alias("worked_hours"),
        F.coalesce(F.col("_s_hours_approved"), F.lit(False)).alias("hours_approved"))
    return kept.unionByName(merged)


def replace_ledger(stored: DataFrame, new_rows: DataFrame, processed: DataFrame) -> DataFrame:
    """Ledger content after a run: unconfirmed rows (``status`` other than
    3) of processed days give way to the run's rows for those days;
    confirmed rows and rows of other days stay."""
    days = processed.select(*DAY).distinct()
    confirmed = F.coalesce(F.col("status") == 3, F.lit(False))
    kept = (stored.join(days.withColumn("_p", F.lit(True)), DAY, "left")
            .where(F.col("_p").isNull() | confirmed).drop("_p"))
    fresh = new_rows.join(days, DAY, "left_semi").select(*stored.columns)
    return kept.unionByName(fresh)
