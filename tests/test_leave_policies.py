"""Full-day leave against punches under each policy, on made-up days."""

from datetime import date, datetime

import pytest

from shiftwise.operators import worked

D = date(2025, 3, 3)


def t(hour, minute=0):
    return datetime(2025, 3, 3, hour, minute)


def _inputs(spark):
    # Shift 1: 08:00-17:00 with a 12:00-13:00 break.  Punches and leave are made up.
    shifts = spark.createDataFrame(
        [(1, "DAY", 2, 480, 1020, 720, 780, None, None, None, None, 8.0, 0, True, True, False)],
        "shift_id int, shift_code string, weekday int, start_min int, end_min int, "
        "break_start_min int, break_end_min int, ot_before_start_min int, ot_before_end_min int, "
        "ot_after_start_min int, ot_after_end_min int, paid_hours double, band_adjust_min int, "
        "is_office boolean, recognisable boolean, audit_only boolean")
    periods = spark.createDataFrame([
        ("A", D, 1, 0, t(8), t(17)),      # full day worked
        ("B", D, 1, 0, t(8), t(9, 30)),   # 90 minutes
        ("C", D, 1, 0, t(8), None),       # one-sided
        ("E", D, 1, 0, t(8), t(17))],     # no leave
        "employee_id string, work_date date, shift_id int, period int, in_ts timestamp_ntz, "
        "out_ts timestamp_ntz")
    types = spark.createDataFrame([(e, D, 0) for e in "ABCE"],
                                  "employee_id string, work_date date, day_type int")
    leave = spark.createDataFrame([(e, D, "AL", 3, 8.0) for e in "ABC"] + [("A", D, "AL", 3, 8.0)],
                                  "employee_id string, work_date date, leave_code string, "
                                  "leave_part int, hours double")
    return periods, types, leave, shifts


@pytest.mark.parametrize("policy,cleared,kept", [
    (0, {"A", "B", "C"}, {"A", "B", "C"}),
    (1, set(), {"C"}),
    (2, {"B", "C"}, {"A", "B", "C"}),
    (3, set(), {"B", "C"}),
    (4, set(), {"A", "B", "C"}),
])
def test_policies(spark, policy, cleared, kept):
    periods, types, leave, shifts = _inputs(spark)
    out = {r.employee_id: r for r in
           worked.resolve_leave_conflicts(periods, types, leave, policy, shifts).collect()}
    assert {e for e, r in out.items() if r.in_ts is None} == cleared
    assert {e for e, r in out.items() if r.leave_kept} == kept
