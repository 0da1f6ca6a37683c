"""Double-shift matching on a made-up day: an early and a night shift in one
day, with a stray punch between them."""

from datetime import date, datetime, timedelta

from shiftwise.operators import matching, punches, shifts


def test_early_and_night_shift_in_one_day(spark):
    normalized = spark.createDataFrame(
        [("EARLY", False, 360, 840, 840, 840, 480, False),
         ("NIGHT", False, 1320, 1800, 1800, 1800, 480, True),
         ("DAY", True, 480, 1020, 720, 780, 480, False)],
        "shift_code string, is_office boolean, ws int, we int, bs int, be int, std_min int, "
        "is_night boolean")
    day = datetime(2025, 3, 3)
    at = [355, 845, 1000, 1310, 1802]   # 05:55, 14:05, 16:40 stray, 21:50, 06:02 next day
    rows = [("D", day + timedelta(minutes=m)) for m in at] + [("X", day + timedelta(minutes=355))]
    minutes = punches.punch_minutes(spark.createDataFrame(rows, "employee_id string, ts timestamp_ntz"))
    staff = spark.createDataFrame([("D",)], "employee_id string")
    out = matching.match_double_shifts(minutes, shifts.double_shift_pairs(normalized), normalized,
                                       staff).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.employee_id, r.work_date, r.style, r.first_code, r.second_code) == \
        ("D", date(2025, 3, 3), 1, "EARLY", "NIGHT")
    assert [r.in_ts, r.first_out_ts, r.second_in_ts, r.out_ts] == \
        [day + timedelta(minutes=m) for m in (355, 845, 1310, 1802)]
    assert r.rest_min == 1310 - 845
