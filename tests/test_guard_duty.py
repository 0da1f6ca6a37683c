"""24-hour guard matching on made-up days: a missing out is found near the
shift end, an incomplete day after a complete one is cleared, and in a
chain of days sharing punches every second day is cleared."""

from datetime import date, datetime, timedelta

from shiftwise.operators import matching, punches


def test_guard_days(spark):
    d = [date(2025, 3, 3) + timedelta(days=k) for k in range(6)]
    t = [datetime(2025, 3, 3) + timedelta(days=k) for k in range(7)]
    h8 = timedelta(hours=8)
    # Shift 08:00 to 07:59 next day (axis 480 to 1919); all rows made up for the test.
    days = spark.createDataFrame([("G", x, 7, 480, 1919) for x in d],
                                 "employee_id string, work_date date, shift_id int, ws int, we int")
    periods = spark.createDataFrame([
        ("G", d[0], 7, 0, t[0] + h8, t[1] + h8),             # chain: 1st, kept
        ("G", d[1], 7, 0, t[1] + h8, t[2] + h8),             # chain: 2nd, cleared
        ("G", d[2], 7, 0, t[2] + h8, t[3] + h8),             # chain: 3rd, kept
        ("G", d[3], 7, 0, t[3] + h8 + timedelta(minutes=5), None),  # no out: found near the end
        ("G", d[4], 7, 0, None, t[5] + h8 + timedelta(hours=3)),    # incomplete after complete
        ("G", d[5], 7, 0, t[5] + h8, None)],                 # after an incomplete day: stays
        "employee_id string, work_date date, shift_id int, period int, in_ts timestamp_ntz, "
        "out_ts timestamp_ntz")
    near = t[4] + h8 - timedelta(minutes=10)
    minutes = punches.punch_minutes(spark.createDataFrame(
        [("G", near), ("G", t[3] + h8 + timedelta(minutes=5))], "employee_id string, ts timestamp_ntz"))
    guards = spark.createDataFrame([("G",)], "employee_id string")
    out = {r.work_date: r for r in matching.match_guard_duty(days, periods, minutes, guards).collect()}
    assert [out[x].cleared for x in d] == [False, True, False, False, True, False]
    assert out[d[3]].out_ts == near
    assert out[d[1]].in_ts is None and out[d[0]].out_ts == t[1] + h8
