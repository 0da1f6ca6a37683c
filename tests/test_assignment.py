"""Greedy assignment: its Python scoring equals the native first round, it
never gives one punch to two adjacent days, and employees do not affect
each other."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftwise import jobs
from shiftwise.operators import assignment, scoring
from tests.conftest import data_dir


def test_unbounded_rescoring_equals_native_scores(spark):
    r = jobs.Run(spark, data_dir("sf0.001"))
    native = {(x.employee_id, x.work_date): x.score
              for x in jobs.daily_shift_and_hours(spark, data_dir("sf0.001")).collect()}
    shifts = [s.asDict() for s in assignment.shift_definitions(r.normalized)]
    days = scoring.with_context(assignment.day_punch_lists(r.minutes), *r.context).collect()
    assert days
    for d in days:
        best = assignment.best_candidate([(x.m, x.f, x.l) for x in d.punches], shifts, r.p,
                                         ctx=(d.sat_off, set(d.modal)))
        assert best[4] == native[(d.employee_id, d.work_date)]


def test_adjacent_days_never_share_a_punch(spark):
    for scale, job in (("sf0.001", jobs.assign_shifts), ("odd", jobs.assign_shifts),
                       ("sf0.001", jobs.reassign_suspect_days)):
        a = job(spark, data_dir(scale))
        w = Window.partitionBy("employee_id").orderBy("work_date")
        nxt = (a.withColumn("next_date", F.lead("work_date").over(w))
               .withColumn("next_in", F.lead("in_ts").over(w))
               .withColumn("next_out", F.lead("out_ts").over(w))
               .where(F.datediff("next_date", "work_date") == 1))
        last = F.coalesce("out_ts", "in_ts")
        first = F.coalesce("next_in", "next_out")
        assert nxt.where(last >= first).count() == 0
        assert a.groupBy("employee_id", "work_date").count().where("count > 1").count() == 0


def test_employees_are_independent(spark):
    r = jobs.Run(spark, data_dir("sf0.001"))
    full = assignment.assign_shifts(r.minutes, r.normalized, r.p, 0, *r.context)
    some = [x.employee_id for x in full.select("employee_id").distinct().orderBy("employee_id")
            .limit(5).collect()]
    alone = assignment.assign_shifts(r.minutes.where(F.col("employee_id").isin(some)),
                                     r.normalized, r.p, 0, *r.context)
    cols = ["employee_id", "work_date", "shift_code", "in_ts", "out_ts", "score"]
    a = sorted(tuple(x) for x in full.where(F.col("employee_id").isin(some)).select(cols).collect())
    b = sorted(tuple(x) for x in alone.select(cols).collect())
    assert a == b


def test_run_settles_best_days_first():
    # Two made-up days sharing a 06:00 punch: the first day's night shift could use it
    # as its out, the second day's morning shift as its in.  The morning day scores
    # higher, settles in round 1 and keeps the punch; the night day is rescored
    # without it in round 2.
    night = {"shift_code": "N", "is_office": False, "ws": 1320, "we": 1800, "bs": 1800, "be": 1800,
             "std_min": 480, "is_night": True}
    morning = {"shift_code": "M", "is_office": False, "ws": 360, "we": 840, "bs": 840, "be": 840,
               "std_min": 480, "is_night": False}
    us = 60_000_000
    day1 = [(1318, 1318 * us, 1318 * us), (1800, 1800 * us, 1800 * us)]
    day2 = [(360, 1800 * us, 1800 * us), (842, (1440 + 842) * us, (1440 + 842) * us)]
    p = assignment.Params()
    assert assignment.best_candidate(day1, [night, morning], p)[4] < \
        assignment.best_candidate(day2, [night, morning], p)[4]
    first, second = assignment.assign_run([day1, day2], [night, morning], p)
    assert second[0]["shift_code"] == "M" and second[1] == 1800 * us and second[5] == 1
    assert first[0]["shift_code"] == "N" and first[1] == 1318 * us and first[2] is None
    assert first[5] == 2


def test_stranded_punch_reopens_its_range():
    # Made-up run of three days on one 08:00-16:00 shift "D" or a 10:00-18:00 shift "L".
    # Day 2 has a lone 08:00 arrival, and an extra 20:30 punch sits between day 1
    # and day 2, more than an hour from both.
    d = {"shift_code": "D", "is_office": False, "ws": 480, "we": 960, "bs": 960, "be": 960,
         "std_min": 480, "is_night": False}
    late = {"shift_code": "L", "is_office": False, "ws": 600, "we": 1080, "bs": 1080, "be": 1080,
            "std_min": 480, "is_night": False}
    us, day = 60_000_000, 1440
    day1 = [(480, 480 * us, 480 * us), (960, 960 * us, 960 * us), (1230, 1230 * us, 1230 * us)]
    day2 = [(480, (day + 480) * us, (day + 480) * us)]
    day3 = [(480, (2 * day + 480) * us, (2 * day + 480) * us),
            (960, (2 * day + 960) * us, (2 * day + 960) * us)]
    midnights = [0, day * us, 2 * day * us]
    first = assignment.assign_run([day1, day2, day3], [d, late], assignment.Params())
    ranges = assignment.suspect_ranges([day1, day2, day3], midnights, first)
    assert ranges == [(0, 1)]
    settled, again = assignment.reassign_run([day1, day2, day3], midnights, [d, late],
                                             assignment.Params(), passes=1)
    assert again == [1, 1, 0]
    assert [s[0]["shift_code"] for s in settled[:2]] != [s[0]["shift_code"] for s in first[:2]]


def test_fixed_day_bounds_its_neighbour():
    # Made-up: a pinned day 1 ends with a 06:00 punch on day 2's axis; day 2's morning
    # shift may not reuse it.
    morning = {"shift_code": "M", "is_office": False, "ws": 360, "we": 840, "bs": 840, "be": 840,
               "std_min": 480, "is_night": False}
    us = 60_000_000
    day2 = [(360, 1800 * us, 1800 * us), (842, (1440 + 842) * us, (1440 + 842) * us)]
    pinned = ({"shift_code": None, "is_office": False, "we": 1800}, 1318 * us, 1800 * us, 0, 0, 0)
    out = assignment.assign_run([[], day2], [morning], assignment.Params(), preset=[pinned, None])
    assert out[0] is pinned
    assert out[1][1] is None and out[1][2] == (1440 + 842) * us
