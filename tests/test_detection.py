"""The complete score: one made-up day per term, whose best shift the term decides."""

import re

from pyspark.sql import functions as F

from shiftwise import jobs
from shiftwise.operators import detection, scoring
from tests.small import at, day, employee, leave, punches, roster, run_over, shift

NOON = (720, 780)
SHIFTS = [shift(11, "DAY", 480, 1020, NOON), shift(12, "LATE", 600, 1140, NOON), shift(13, "EARLY", 360, 840),
          shift(14, "NOON", 780, 1260), shift(15, "NIGHT12", 1200, 480), shift(16, "DAY12", 480, 1200), shift(17, "EVE", 1080, 120),
          shift(18, "MID", 550, 1037)]


def best(r: jobs.Run) -> dict:
    top = r.detection.groupBy("employee_id", "work_date").agg(
        F.max_by("shift_code", F.struct("score", "std_min", "shift_code")).alias("best"))
    return {(x.employee_id, x.work_date): x.best for x in top.collect()}


def unchanged(column: str):
    return lambda d, *_: d.withColumn(column, F.lit(False))


# Term: (day, best shift with the term, best shift without it); each has an employee of its own.
PLANTED = {"stranded": (1, "EARLY", "DAY"), "continuity": (6, "DAY", "EARLY"), "veto_and_rank": (1, "EVE", "NIGHT12"),
           "allow_for_leave": (1, "DAY", "NOON"), "allow_for_maternity": (1, "DAY", "MID")}
TABLES = {
    "employees": [employee(term.upper()) for term in PLANTED], "shifts": SHIFTS,
    # Leave the day before: 06:00 would be lost if the day began at 08:01.  Leave in the morning explains an arrival at noon.
    "leave_records": [leave("STRANDED", 0, 3, 8.0), leave("ALLOW_FOR_LEAVE", 1, 1, 4.0)],
    "rosters": [roster("CONTINUITY", 5, 11)],  # a Saturday; the day in question begins another week
    "status_history": [{"employee_id": "ALLOW_FOR_MATERNITY", "status_id": 10, "valid_from": day(-30), "suspends_tracking": False,
                        "changed_at": at(0, "0:00")}],
    "punches": (punches("STRANDED", at(1, "6:00"), at(1, "8:01"), at(1, "17:00"))
                + punches("CONTINUITY", at(5, "8:00"), at(5, "17:00"), at(6, "7:00"), at(6, "15:00"))
                + punches("VETO_AND_RANK", at(1, "18:00"), at(2, "8:05"))  # two hours early for a long night
                + punches("ALLOW_FOR_LEAVE", at(1, "13:00"), at(1, "17:00"))
                + punches("ALLOW_FOR_MATERNITY", at(1, "9:00"), at(1, "17:05"))),
}


def test_each_term_decides_a_shift(spark, monkeypatch):
    found = best(run_over(spark, TABLES))
    assert {t: found[t.upper(), day(n)] for t, (n, _, _) in PLANTED.items()} == {t: x[1] for t, x in PLANTED.items()}
    off = {"stranded": unchanged("stranded"), "continuity": unchanged("continuity"), "veto_and_rank": unchanged("vetoed")}
    for term in PLANTED:
        monkeypatch.setattr(detection, term, off.get(term, lambda d, *_: d))
    found = best(run_over(spark, TABLES))
    assert {t: found[t.upper(), day(n)] for t, (n, _, _) in PLANTED.items()} == {t: x[2] for t, x in PLANTED.items()}


def test_directions_decide_the_shift(spark):
    times = at(1, "7:55"), at(1, "20:05"), at(2, "7:55")
    tables = {"employees": [employee("E")], "shifts": SHIFTS, "punches": punches("E", *times, directions=(2, 1, 2))}
    assert best(run_over(spark, tables))["E", day(1)] == "DAY12"
    assert best(run_over(spark, tables, jobs.DEFAULT_RUN.with_(directed=True)))["E", day(1)] == "NIGHT12"


def scores(rows) -> list:
    return [r.score for r in rows.orderBy("n").collect()]


def test_direction_points(spark):
    rows = [(0, 1, 2), (1, 1, None), (2, None, 2), (3, 2, 2), (4, 0, None), (5, None, 1), (6, None, None)]
    d = spark.createDataFrame([(*r, 480, 1020, 100) for r in rows],
                              "n int, in_dir int, out_dir int, ws int, we int, score int")
    assert scores(detection.direction(d)) == [640, 200, 200, -440, -940, -940, 100]


def test_approved_shift_counts_for_a_week(spark):
    tables = {"employees": [employee("E")], "shifts": SHIFTS, "rosters": [roster("E", 0, 11), roster("E", 12, 12), roster("E", 14, 11)],
              "punches": [p for n in range(1, 24) for p in punches("E", at(n, "8:00"))]}
    r = run_over(spark, tables)
    settled = r.known.withColumns({"in_ts": F.lit(None).cast("timestamp_ntz"), "out_ts": F.lit(None).cast("timestamp_ntz")}
                                  ).withColumn("is_night", F.lit(False))
    facts = detection.day_facts(r.minutes, r.matched, settled, r.day_types, r.t.leave_records, r.p)
    found = {x.work_date: x.last_approved for x in facts.collect()}
    # Up to the next approved day, however far; after the last one for seven days.
    assert [found[day(n)] for n in (1, 11, 12, 13, 14, 15, 21, 22)] == ["DAY", "DAY", None, "LATE", None, "DAY", "DAY", None]


def test_only_the_first_of_a_run_of_long_days_is_spared(spark):
    # Made-up spans: 12 hours on days 1-3 and 5, 9 hours on day 7, which is planned and follows a day without punches.
    rows = [("E", day(n), 480, 480 + span, 660, 1000) for n, span in ((1, 720), (2, 720), (3, 720), (5, 720), (7, 540), (8, 540))]
    d = spark.createDataFrame(rows, "employee_id string, work_date date, in_m int, out_m int, std_min int, score int")
    planned = spark.createDataFrame([("E", day(7)), ("E", day(8))], "employee_id string, work_date date")
    found = detection.long_day_runs(d, planned).orderBy("work_date").collect()
    assert [r.score for r in found] == [1000, 800, 800, 1000, 1000, 1000]


def test_veto_limits(spark):
    # (a, b, std, vetoed) of a night shift after another shift
    rows = [(91, 14, 570, True), (90, 14, 570, False), (91, 15, 570, False), (91, 14, 569, False), (301, 0, 480, True),
            (300, 0, 480, False), (-91, 421, 480, True), (-90, 421, 480, False), (421, -91, 480, True), (420, -91, 480, False)]
    d = spark.createDataFrame(rows, "a int, b int, std_min int, expected boolean").select(
        "*", F.lit(1).alias("in_m"), F.lit(9).alias("out_m"), F.lit(True).alias("is_night"), F.lit("N").alias("shift_code"),
        F.struct(F.lit("D").alias("shift_code")).alias("yesterday"), F.lit(2).alias("rank"), F.lit(2000).alias("score"))
    for r in detection.veto_and_rank(d).collect():
        assert (r.vetoed, r.score) == (r.expected, -5998 if r.expected else 2010)


def test_score_without_neighbours_is_closeness_coverage_and_habit(spark):
    tables = {"employees": [employee("E")], "shifts": SHIFTS[:1], "punches": punches("E", at(1, "7:59"), at(1, "17:01"))}
    r = run_over(spark, tables)
    found = r.detection.first()
    covered = scoring.coverage_score(r.matched, r.normalized, r.p).first().score
    assert (found.a, found.b, found.coverage, found.worked) == (1, 1, covered, 480)
    assert found.score == covered + 10  # complete


def test_candidates_are_not_sorted_for_what_joins_them(spark):
    """There is a candidate for every day and shift, far more than days or habits."""
    r = run_over(spark, {"employees": [employee("E")], "shifts": SHIFTS[:2], "punches": punches("E", at(1, "7:59"), at(1, "17:01"))})
    text = r.detection._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[employee_id#\d+, shift_code", text)
    assert not re.search(r"SortMergeJoin \[employee_id#\d+, shift_code", text)
    assert r.detection.count() == 2
