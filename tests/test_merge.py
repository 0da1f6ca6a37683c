"""Merges keep locked, approved, frozen, hand-fixed and confirmed values and
are idempotent."""

from datetime import date, datetime

from shiftwise.operators import merge

D1, D2, D3, D4 = date(2025, 3, 3), date(2025, 3, 4), date(2025, 3, 5), date(2025, 3, 6)
ROSTER = ("employee_id string, work_date date, shift_id int, day_type int, date_status int, "
          "approved boolean, day_type_approved boolean")


def _rows(df, cols=None):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_merge_schedule_rules_and_idempotence(spark):
    stored = spark.createDataFrame([
        ("A", D1, 5, 1, 1, False, False),   # unapproved: takes the new shift and day type
        ("A", D2, 5, 1, 1, True, False),    # approved: kept
        ("A", D3, 5, 1, 1, False, True),    # day type approved: new shift, old day type
        ("A", D3, 5, 1, 1, False, True),    # exact copy
        ("B", D1, 7, 0, 3, False, False),   # locked: kept
        ("B", D2, 7, 0, 1, False, False),   # no new assignment: kept
    ], ROSTER)
    assigned = spark.createDataFrame([
        ("A", D1, 9, 0), ("A", D2, 9, 0), ("A", D3, None, 0), ("A", D4, 9, 2), ("B", D1, 9, 0),
        ("B", D3, 9, 0)], "employee_id string, work_date date, shift_id int, day_type int")
    locks = spark.createDataFrame([("B", D1), ("B", D3)], "employee_id string, work_date date")
    out = merge.merge_schedule(stored, assigned, locks)
    assert _rows(out) == sorted([
        ("A", D1, 9, 0, 1, False, False), ("A", D2, 5, 1, 1, True, False),
        ("A", D3, 0, 1, 1, False, True), ("A", D4, 9, 2, 1, False, False),
        ("B", D1, 7, 0, 3, False, False), ("B", D2, 7, 0, 1, False, False)])
    assert _rows(merge.merge_schedule(out, assigned, locks)) == _rows(out)


ATT = ("employee_id string, work_date date, period int, shift_id int, in_ts timestamp_ntz, "
       "out_ts timestamp_ntz, manual_edit int, worked_hours double, hours_approved boolean")


def t(hour):
    return datetime(2025, 3, 3, hour)


def test_merge_attendance_keeps_protected_values(spark):
    stored = spark.createDataFrame([
        ("A", D1, 0, 1, t(7), t(15), 1, 8.0, False),   # in fixed by hand
        ("A", D2, 0, 1, t(8), t(16), 0, 7.5, True),    # approved hours
        ("A", D3, 0, 1, t(8), t(16), 0, 8.0, False),   # frozen by the roster
        ("A", D4, 1, 1, t(9), t(10), 0, 1.0, False),   # vanished period
    ], ATT)
    computed = spark.createDataFrame([
        ("A", D1, 0, 1, t(8), t(17), 0, 9.0, False),
        ("A", D2, 0, 1, t(9), t(17), 0, 8.0, False),
        ("A", D3, 0, 1, t(9), t(17), 0, 8.0, False),
        ("A", D4, 0, 1, t(9), t(17), 0, 8.0, False)], ATT)
    schedule = spark.createDataFrame([("A", D3, 1, 0, 3, False, False)], ROSTER)
    locks = spark.createDataFrame([], "employee_id string, work_date date")
    processed = computed.select("employee_id", "work_date")
    out = merge.merge_attendance(stored, computed, schedule, locks, processed)
    assert _rows(out) == sorted([
        ("A", D1, 0, 1, t(7), t(17), 1, 9.0, False),
        ("A", D2, 0, 1, t(9), t(17), 0, 7.5, True),
        ("A", D3, 0, 1, t(8), t(16), 0, 8.0, False),
        ("A", D4, 0, 1, t(9), t(17), 0, 8.0, False)])
    again = merge.merge_attendance(out, computed, schedule, locks, processed)
    assert _rows(again) == _rows(out)


def test_replace_ledger_keeps_confirmed_rows(spark):
    schema = "employee_id string, work_date date, kind int, amount int, status int"
    stored = spark.createDataFrame([("A", D1, 1, 5, 1), ("A", D1, 2, 7, 3), ("A", D2, 1, 9, 1)],
                                   schema)
    new = spark.createDataFrame([("A", D1, 1, 6, 1), ("A", D3, 1, 4, 1)], schema)
    processed = spark.createDataFrame([("A", D1)], "employee_id string, work_date date")
    out = merge.replace_ledger(stored, new, processed)
    assert _rows(out) == sorted([("A", D1, 2, 7, 3), ("A", D2, 1, 9, 1), ("A", D1, 1, 6, 1)])
