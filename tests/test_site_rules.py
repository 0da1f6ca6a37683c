"""Band rules and duty allowances on made-up segments, days and rules."""

from shiftwise.operators import facts, overtime
from tests.small import day, employee, run_over, shift

SEGMENTS = "employee_id string, work_date date, day_type int, category int, from_min int, to_min int, shift_id int, employee_type_id int, shift_code string"
BANDS = [(0, 11, 1, 0, 1320), (0, 22, 1, 1320, 1800)]


def pieces(spark, rules, segment=("E", day(0), 0, 2, 1020, 1380, 1, 1, "DAY")):
    r = run_over(spark, {"shifts": [shift(1, "DAY", 480, 1020)]})
    found = overtime.overtime_by_site_bands(
        spark.createDataFrame([segment], SEGMENTS), spark.createDataFrame(BANDS, r.t.overtime_bands.schema), r.t.shifts,
        spark.createDataFrame(rules, overtime.BAND_RULE_SCHEMA), r.p)
    return sorted((x.kind, x.range_no, x.from_min, x.to_min, x.hours) for x in found.collect())


def test_band_rules(spark):
    both = [(11, 1, 1020, 1320, 5.0), (22, 1, 1320, 1380, 1.0)]
    assert pieces(spark, []) == both
    night = (1, "move", None, "DAY", 0, None, 22, 1, 1260, None)
    day_end = (2, "move", 1, None, None, 2, 11, None, None, 1260)
    assert pieces(spark, [night, day_end]) == [(11, 1, 1020, 1260, 4.0), (22, 1, 1260, 1380, 2.0)]
    # Of two rules for an edge the later counts; rules of others don't.
    assert pieces(spark, [night, (3, "move", None, None, None, None, 22, 1, 1350, None), (4, "move", 9, None, None, None, None, None, 0, 0)]) == [
        both[0], (22, 1, 1350, 1380, 0.5)]
    assert pieces(spark, [(1, "only", None, None, None, None, 22, None, None, None)]) == [both[1]]
    assert pieces(spark, [(1, "add", None, None, None, None, 33, 1, 1080, 1140)]) == [*both, (33, 1, 1080, 1140, 1.0)]
    assert pieces(spark, [(1, "delay", None, None, None, 2, None, None, 1110, None)]) == [(11, 1, 1110, 1320, 3.5), both[1]]


def test_duty_allowance_is_given_once(spark):
    r = run_over(spark, {"employees": [employee("E"), employee("F", employee_type_id=2)], "shifts": [shift(1, "DAY", 480, 1020)]})
    # 41 minutes early and 2 late; 40 early; 1 late; another type of staff.
    rows = [("E", day(0), 1, 439, 1022, 480, 1020), ("E", day(1), 1, 440, 1022, 480, 1020), ("E", day(2), 1, 400, 1021, 480, 1020),
            ("F", day(0), 1, 400, 1100, 480, 1020)]
    days = spark.createDataFrame(rows, "employee_id string, work_date date, shift_id int, in_min int, out_min int, start_min int, end_min int")
    rules = spark.createDataFrame([(1, 1, None, 40, 1, 8 / 9, 11)], facts.ALLOWANCE_SCHEMA)
    none = spark.createDataFrame([], "employee_id string, work_date date, category int, kind int")
    found = facts.duty_allowance(days, r.t.employees, r.t.shifts, rules, none)
    assert [tuple(x) for x in found.collect()] == [("E", day(0), 0, 11, 8 / 9, False, 1)]
    assert facts.duty_allowance(days, r.t.employees, r.t.shifts, rules, found).count() == 0
