"""The calculator run: pay facts from detected attendance.

From attendance periods (employee, work date, shift row, in, out) it
computes late arrivals and early departures, overtime segments split by
rate band and rounded to payable hours, night hours and the night premium,
and shapes them as ledger rows:

* ``late_early``: employee_id, work_date, kind (1 late in, 2 early out),
  from_ts, to_ts, amount (minutes), deduct, status;
* ``overtime``: employee_id, work_date, category, kind, range_no, from_min,
  to_min, hours, approved, status.

Status 1 marks computed rows; rows a person confirmed (status 3) are kept by
``merge.replace_ledger`` when the run's rows replace a day's ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.operators import calendar, lateness, overtime, scope, worked
from shiftwise.sources import Tables

DAY = ["employee_id", "work_date"]

OVERTIME_COLUMNS = ["employee_id", "work_date", "category", "kind", "range_no", "from_min",
                    "to_min", "hours", "approved", "status"]


@dataclass
class PayFacts:
    late_early: DataFrame
    overtime: DataFrame
    night_hours: DataFrame
    processed: DataFrame


def calculate(t: Tables, p: Params, attendance: DataFrame) -> PayFacts:
    """Pay facts of the unlocked days of ``attendance`` (period rows with
    ``shift_id``, ``in_ts`` and ``out_ts``)."""
    periods = (attendance.select(*DAY, "shift_id", "period", "in_ts", "out_ts")
               .join(t.locks.select(*DAY), DAY, "left_anti"))
    day_types = calendar.classify_days(t.employees, t.rosters, t.holidays, t.status_history, p)
    grace = scope.resolve_grace(t.employees, t.org_units)
    eligible = scope.overtime_eligible(t.employees, t.org_units)

    w = worked.worked_minutes(periods, t.shifts)
    published = worked.publish_hours(w, t.locks)
    detail = lateness.late_early_detail(periods, t.shifts, day_types, t.leave_records, grace)
    late_early = lateness.late_early_events(detail, published)

    segments = overtime.overtime_segments(periods, t.shifts, eligible, day_types, p)
    pieces = overtime.overtime_by_band(segments, t.overtime_bands, t.shifts, p)
    nights = overtime.night_hours(periods, t.shifts, p)
    premium = overtime.night_premium(nights, t.shifts, p)
    ot = (pieces.withColumn("approved", F.lit(True)).withColumn("status", F.lit(1))
          .select(*OVERTIME_COLUMNS)
          .unionByName(premium.select(*DAY, "category", "kind", F.lit(None).cast("int").alias("range_no"),
                                      F.lit(None).cast("int").alias("from_min"),
                                      F.lit(None).cast("int").alias("to_min"), "hours", "approved",
                                      F.lit(1).alias("status"))))
    return PayFacts(late_early=late_early, overtime=ot, night_hours=nights,
                    processed=periods.select(*DAY).distinct())


def alternate_overtime(t: Tables, p: Params, attendance: DataFrame) -> DataFrame:
    """Overtime ledger rows from a second, audit copy of attendance.

    The same segment and band rules as the main run, but over every day of
    the copy (locks do not apply), without late/early or night facts, and
    with the maternity rest-day bonus on Sundays only.
    """
    from shiftwise.operators import ledgers

    periods = attendance.select(*DAY, "shift_id", "in_ts", "out_ts")
    day_types = calendar.classify_days(t.employees, t.rosters, t.holidays, t.status_history, p)
    eligible = scope.overtime_eligible(t.employees, t.org_units)
    segments = overtime.overtime_segments(periods, t.shifts, eligible, day_types, p)
    pieces = overtime.overtime_by_band(segments, t.overtime_bands, t.shifts, p)
    ledger = (pieces.withColumn("approved", F.lit(True)).withColumn("status", F.lit(1))
              .select(*OVERTIME_COLUMNS))
    ledger = ledgers.round_approved_hours(ledger)
    windows = scope.maternity_windows(t.status_history, p)
    return ledgers.maternity_rest_day_bonus(ledger, windows, day_types, sundays_only=True)
