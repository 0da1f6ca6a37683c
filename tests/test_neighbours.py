"""Departure tiers, day edges, leave on periods, habits and late punches on hand-worked days."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import lateness, neighbours, scope, scoring
from tests.small import at as clock, day, employee, punches, run_over, shift

D = [date(2025, 3, n) for n in range(1, 8)]


def at(day, hour, minute=0):
    return datetime(2025, 3, day, hour, minute)


def settle(days, punches):
    """days: (day of March, arrival, start hour, end hour); returns (in, out) by day."""
    def us(t):
        return None if t is None else (t - at(1, 0)) // timedelta(microseconds=1)

    out = neighbours.settle_edges([d for d, *_ in days], [us(a) for _, a, _, _ in days], [us(at(d, ws)) for d, _, ws, _ in days],
                                  [us(at(d, we)) for d, _, _, we in days], sorted(map(us, punches)), 360, 60)
    return {d: tuple(None if t is None else at(1, 0) + timedelta(microseconds=t) for t in times) for (d, *_), times in zip(days, out)}


def test_late_shift_before_an_early_one():
    """The early arrival next morning is not the late shift's departure."""
    punches = [at(3, 14), at(3, 22, 5), at(4, 3, 55), at(4, 12)]
    assert settle([(3, at(3, 14), 14, 22), (4, at(4, 3, 55), 4, 12)], punches) == {
        3: (at(3, 14), at(3, 22, 5)), 4: (at(4, 3, 55), at(4, 12))}


def test_a_days_only_punch_can_close_the_day_before():
    assert settle([(3, at(3, 14), 14, 22), (4, at(4, 3, 55), 4, 12)], [at(3, 14), at(4, 3, 55)]) == {
        3: (at(3, 14), at(4, 3, 55)), 4: (None, None)}


def test_without_an_arrival_yesterdays_departure_is_not_taken_again():
    found = settle([(3, at(3, 8), 8, 17), (4, None, 8, 9)], [at(3, 8), at(3, 22)])
    assert found == {3: (at(3, 8), at(3, 22)), 4: (None, None)}


@pytest.mark.parametrize("out, tier", [((17, 30), 1), ((16, 30), 1), ((21, 0), 2), ((23, 30), 3)])
def test_departure_tiers(spark, out, tier):
    known = spark.createDataFrame([("A", D[2], 480, 1020, at(3, 8), at(3, 17))],
                                  "employee_id string, work_date date, ws int, we int, ws_ts timestamp_ntz, we_ts timestamp_ntz")
    known_in = spark.createDataFrame([("A", D[2], at(3, 8))], "employee_id string, work_date date, in_ts timestamp_ntz")
    bounds = known.select("employee_id", "work_date", F.lit(True).alias("pinned"),
                          F.lit(at(2, 22)).cast("timestamp_ntz").alias("lower_ts"),
                          F.lit(at(4, 9)).cast("timestamp_ntz").alias("upper_ts"))
    minutes = spark.createDataFrame([("A", D[2], h * 60 + m, at(3, h, m), True) for h, m in ((8, 0), out)],
                                    "employee_id string, work_date date, m int, first_kept timestamp_ntz, own boolean")
    row = neighbours.match_known_out(known, known_in, bounds, minutes).first()
    assert (row["out_ts"], row["tier"]) == (at(3, *out), tier)


def test_leave_is_drawn_once_and_in_order(spark):
    """90 minutes of start-side leave cover the first gaps, 30 of end-side leave part of a later one."""
    known = spark.createDataFrame([("A", D[2], 480, 720, 780)], "employee_id string, work_date date, ws int, bs int, be int")
    periods = spark.createDataFrame(
        [("A", D[2], 0, at(3, 8, 50), at(3, 11, 20)), ("A", D[2], 0, at(3, 8, 50), at(3, 11, 20)),
         ("A", D[2], 1, at(3, 13, 45), None)],
        "employee_id string, work_date date, period int, in_ts timestamp_ntz, out_ts timestamp_ntz")
    leave = spark.createDataFrame([("A", D[2], "AL", 1, 1.5, 1, 1.0), ("A", D[2], "AL", 5, 0.5, 1, 1.0)],
                                  "employee_id string, work_date date, leave_code string, leave_part int, hours double, "
                                  "category int, paid_rate double")
    got = sorted(tuple(r)[2:] for r in lateness.allocate_leave_to_periods(periods, known, leave).collect())
    assert got == [(0, 40, 50), (1, 0, 30)]


def test_habits_replace_the_shifts_edges(spark):
    matched = spark.createDataFrame(
        [("A", D[2], "DAY", False, at(3, 7, 20), at(3, 17, 40), 440, 1060, 480, 1020),
         ("B", D[2], "DAY", False, at(3, 7, 20), None, 440, None, 480, 1020)],
        "employee_id string, work_date date, shift_code string, is_office boolean, in_ts timestamp_ntz, "
        "out_ts timestamp_ntz, in_m int, out_m int, ws int, we int")
    normalized = spark.createDataFrame([("DAY", False, False)], "shift_code string, is_office boolean, is_night boolean")
    shifts = spark.createDataFrame([("day ", 1200)], "shift_code string, ot_after_end_min int")
    staff = spark.createDataFrame([("A", 1, 2, 3), ("B", 1, 2, 3)],
                                  "employee_id string, department_id int, section_id int, employee_type_id int")
    profiles = spark.createDataFrame(
        [("company", None, None, "day", 470, 1030, 9, True), ("employee", None, "A", "DAY", 445, 1033, 3, True),
         ("employee", None, "B", "DAY", 440, 1060, 1, True), ("section", 2, None, "DAY", 441, 1058, 20, True)],
        "scope string, unit_id int, employee_id string, shift_code string, in_min int, out_min int, times_seen int, is_top boolean")
    got = {r["employee_id"]: tuple(r)[4:10] for r in
           scoring.apply_habit_profiles(matched, normalized, shifts, staff, profiles).collect()}
    # A: 5 from the own arrival, 30 from the usual departure; the section's habit makes both on time
    assert got == {"A": (470, 1030, 445, 1030, 1, 1), "B": (470, 1030, 470, 1030, 30, 480)}


def test_late_punches_are_queued_once(spark):
    punches = spark.createDataFrame(
        [(1, " a", at(3, 8), None, at(3, 9)), (1, " a", at(3, 8), None, at(3, 9)), (2, "A", at(3, 17), None, at(5, 9)),
         (3, "A", at(4, 8), "meal", at(4, 9)), (4, "A", at(5, 8), None, at(5, 9)), (5, "A", at(1, 8), None, at(5, 9))],
        "punch_id long, employee_id string, ts timestamp_ntz, device_id string, received_at timestamp_ntz")
    devices = spark.createDataFrame([("meal", True)], "device_id string, is_meal boolean")
    staff = spark.createDataFrame([("A", D[1])], "employee_id string, hire_date date")
    written = spark.createDataFrame([("A", D[2], at(4, 0))], "employee_id string, work_date date, updated_at timestamp_ntz")
    none = spark.createDataFrame([], "employee_id string, work_date date")
    late = scope.queue_late_punches(punches, devices, staff, written, none, none)
    assert sorted(map(tuple, late.collect())) == [("A", D[2], 1, at(5, 9), True), ("A", D[4], 1, at(5, 9), False)]
    assert scope.queue_late_punches(punches, devices, staff, written, none, late.select("employee_id", "work_date")).isEmpty()


def test_outer_punches_serve_one_day_each(spark):
    """Made-up days of an 08:00-16:00 shift: times move out to the first and last punch, but not into the next day's."""
    times = [clock(0, "6:30"), clock(0, "8:00"), clock(0, "16:00"), clock(0, "18:30"), clock(1, "3:30"), clock(1, "8:01"), clock(1, "16:10"), clock(2, "8:00")]
    r = run_over(spark, {"employees": [employee("E")], "shifts": [shift(1, "DAY", 480, 960)], "punches": punches("E", *times)})
    rows = [("E", day(0), 480, 960, clock(0, "8:00"), clock(0, "16:00"), False), ("E", day(1), 480, 960, clock(1, "8:01"), clock(1, "16:10"), False),
            ("E", day(2), 480, 960, clock(2, "8:00"), None, False)]
    schema = "employee_id string, work_date date, ws int, we int, in_ts timestamp_ntz, out_ts timestamp_ntz, fixed boolean"
    days = spark.createDataFrame(rows, schema)
    found = [(x.in_ts, x.out_ts) for x in neighbours.widen_to_outer_punches(days, r.minutes, r.p).orderBy("work_date").collect()]
    # 03:30 lies in both days' reach and goes to the second, whose arrival moves first.
    assert found == [(clock(0, "6:30"), clock(0, "18:30")), (clock(1, "3:30"), clock(1, "16:10")), (clock(2, "8:00"), None)]
    fixed = neighbours.widen_to_outer_punches(days.withColumn("fixed", F.lit(True)), r.minutes, r.p)
    assert sorted(map(str, fixed.collect())) == sorted(map(str, days.withColumn("fixed", F.lit(True)).collect()))
