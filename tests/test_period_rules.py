"""Period adjustments on made-up days: maternity time moves, excused
punches, leave caps and overlapping periods."""

from datetime import date, datetime, timedelta

from shiftwise.config import Params
from shiftwise.operators import worked

D = date(2025, 3, 3)
SHIFTS = ("shift_id int, shift_code string, weekday int, start_min int, end_min int, "
          "break_start_min int, break_end_min int, ot_before_start_min int, ot_before_end_min int, "
          "ot_after_start_min int, ot_after_end_min int, paid_hours double, band_adjust_min int, "
          "is_office boolean, recognisable boolean, audit_only boolean")
PERIODS = ("employee_id string, work_date date, shift_id int, period int, in_ts timestamp_ntz, "
           "out_ts timestamp_ntz")
LEAVE = ("employee_id string, work_date date, leave_code string, leave_part int, hours double, "
         "category int, is_generated boolean")


def t(hour, minute=0):
    return datetime(2025, 3, 3, hour, minute)


def _shifts(spark):
    # 08:00-17:00 with a 12:00-13:00 break; made up for the test.
    return spark.createDataFrame(
        [(1, "DAY", 2, 480, 1020, 720, 780, None, None, None, None, 8.0, 0, True, True, False)], SHIFTS)


def test_maternity_shift_times(spark):
    periods = spark.createDataFrame([
        ("A", D, 1, 0, t(8, 20), t(17)),    # 20 late: forgiven under option 1
        ("B", D, 1, 0, t(9, 30), t(16)),    # 90 late, 60 early
        ("C", D, 1, 0, t(8), t(16)),        # 60 early
        ("Z", D, 1, 0, t(9, 30), t(16))],   # outside any window
        PERIODS)
    windows = spark.createDataFrame([(e, D, D) for e in "ABC"],
                                    "employee_id string, window_start date, window_end date")
    p = Params()

    def run(option):
        out = worked.maternity_shift_times(periods, _shifts(spark), windows, option, p).collect()
        return {r.employee_id: (r.in_ts, r.out_ts) for r in out}

    assert set(run(0)) == {"A", "B", "C"}
    assert run(0)["B"] == (t(9, 30), t(16))
    one = run(1)
    assert one["A"] == (t(8), t(17)) and one["B"] == (t(8, 30), t(16)) and one["C"] == (t(8), t(16))
    two = run(2)
    assert two["B"] == (t(9, 30), t(17)) and two["C"] == (t(8), t(17))
    three = run(3)
    assert three["B"] == (t(8, 30), t(16)) and three["C"] == (t(8), t(17))


def test_fill_excused_punches(spark):
    periods = spark.createDataFrame([("A", D, 1, 0, None, t(17)), ("B", D, 1, 0, t(8), None),
                                     ("C", D, 1, 0, None, None)], PERIODS)
    leave = spark.createDataFrame([("A", D, " fwc", 1, 4.0, 0, False), ("B", D, "FWC", 1, 4.0, 0, False),
                                   ("C", D, "FWC", 3, 8.0, 0, False)], LEAVE)
    out = {r.employee_id: r for r in
           worked.fill_excused_punches(periods, _shifts(spark), leave).collect()}
    assert (out["A"].in_ts, out["A"].filled) == (t(8), True)
    assert (out["B"].out_ts, out["B"].filled) == (None, False)
    assert (out["C"].in_ts, out["C"].out_ts) == (t(8), t(17))


def test_cap_by_leave(spark):
    w = spark.createDataFrame([("A", D, 1, 480, 480), ("B", D, 1, 480, 480), ("C", D, 1, 200, 480)],
                              "employee_id string, work_date date, shift_id int, worked int, std int")
    leave = spark.createDataFrame([("A", D, "SL", 1, 2.0, 1, False), ("A", D, "SL", 1, 2.0, 1, False),
                                   ("B", D, "HOL", 1, 4.0, 1, True), ("C", D, "UL", 5, 4.0, 1, False)],
                                  LEAVE)
    out = {r.employee_id: r.worked for r in worked.cap_by_leave(w, leave).collect()}
    assert out == {"A": 360, "B": 480, "C": 200}


def test_remove_overlaps(spark):
    periods = spark.createDataFrame([
        ("A", D, 1, 0, t(8), t(12)), ("A", D, 1, 1, t(11), t(13)), ("A", D, 1, 2, t(13), t(17)),
        ("A", D, 1, 3, t(18), None)], PERIODS)
    kept = sorted(r.period for r in worked.remove_overlaps(periods).collect())
    assert kept == [0, 3]
