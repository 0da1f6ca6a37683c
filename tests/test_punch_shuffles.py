"""Punches are dealt by employee once; matching and scoring work on them where they are."""

from datetime import date, datetime

import pytest

from shiftwise.operators import matching, punches, scoring

DAY = date(2025, 3, 3)


@pytest.fixture
def minutes(spark):
    """Made-up swipes of one badge: one before midnight, a repeated one, and a departure."""
    times = [datetime(2025, 3, 2, 23, 59, 30), datetime(2025, 3, 3, 0, 0, 40), datetime(2025, 3, 3, 7, 50), datetime(2025, 3, 3, 16, 5)]
    clean = spark.createDataFrame([("A", t, 0) for t in times], "employee_id string, ts timestamp_ntz, direction int")
    return punches.punch_minutes(punches.mark_debounced(clean))


@pytest.fixture
def day_shift(spark):
    return spark.createDataFrame([("DAY", False, 480, 960, 720, 780, 420, False)], "shift_code string, is_office boolean, "
                                 "ws int, we int, bs int, be int, std_min int, is_night boolean")


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_minutes_move_once(minutes):
    assert exchanges(minutes) == 1
    own = {r["m"]: r["first_kept"] for r in minutes.where("own").collect() if r["work_date"] == DAY}
    assert own == {0: None, 470: datetime(2025, 3, 3, 7, 50), 965: datetime(2025, 3, 3, 16, 5)}


def test_candidates_are_matched_in_place(minutes, day_shift):
    matched = matching.match_candidate_punches(minutes, day_shift)
    assert exchanges(matched) == 1
    assert [tuple(r) for r in matched.where(matched.work_date == DAY).collect()] == [
        ("A", DAY, "DAY", False, datetime(2025, 3, 3, 7, 50), datetime(2025, 3, 3, 16, 5), 470, 965, 480, 960)]


def test_scoring_leaves_candidates_in_place(spark, minutes, day_shift):
    """Only the Saturdays off and the usual shifts of the weeks move to the candidates."""
    matched = matching.match_candidate_punches(minutes, day_shift)
    off = spark.createDataFrame([("A", True)], "employee_id string, sat_off boolean")
    usual = spark.createDataFrame([("A", date(2025, 3, 2), ["DAY"])], "employee_id string, week_start date, modal array<string>")
    best = scoring.best_shift(scoring.candidate_scores(matched, day_shift, saturday_off=off, modal=usual))
    assert exchanges(best) == 3
    plain = scoring.best_shift(scoring.candidate_scores(matched, day_shift)).where("work_date = '2025-03-03'").first()
    assert best.where("work_date = '2025-03-03'").first()["score"] == plain["score"] + scoring.WEEKLY_MODAL_BONUS
