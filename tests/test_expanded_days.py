"""Days expanded from intervals stay spread over the cluster when they are joined."""

from datetime import date, datetime

import pytest

from shiftwise.config import Params
from shiftwise.operators import calendar, closing, reports, scope
from shiftwise.sources.tables import SCHEMAS

P = Params(window_start=date(2025, 3, 1), window_end=date(2025, 3, 4))


def table(spark, name, *rows):
    """Rows of one of the tables, from dictionaries; columns left out are null."""
    columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


@pytest.fixture
def staff(spark):
    return table(spark, "employees", {"employee_id": "A", "employee_type_id": 1, "department_id": 7, "hire_date": date(2025, 3, 2),
                                      "saturday_off": True, "sunday_off": True})


@pytest.fixture
def history(spark):
    return table(spark, "status_history", {"employee_id": "A", "status_id": 5, "valid_from": date(2025, 3, 4), "suspends_tracking": True})


def expanded_days_sent_whole(df):
    """Whether any join by employee and day sends one of its sides to every executor."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return any("BroadcastHashJoin" in line and "employee_id" in line and "work_date" in line for line in plan.splitlines())


def test_status_on_day_joins_by_sorting(spark, staff, history):
    status = scope.status_on_day(staff, history, P)
    assert not expanded_days_sent_whole(status)
    assert sorted(map(tuple, status.collect())) == [
        ("A", date(2025, 3, 2), None, True), ("A", date(2025, 3, 3), None, True), ("A", date(2025, 3, 4), 5, False)]


def test_absence_rate_joins_by_sorting(spark, staff, history):
    status = scope.status_on_day(staff, history, P)
    types = calendar.classify_days(staff, table(spark, "rosters"), table(spark, "holidays"), history, P)
    clean = spark.createDataFrame([("A", datetime(2025, 3, 9, 8))], "employee_id string, ts timestamp_ntz")
    rate = reports.absence_rate_by_department(types, status, staff, clean, table(spark, "leave_records"))
    assert not expanded_days_sent_whole(rate)
    assert [tuple(r) for r in rate.collect()] == [(7, date(2025, 3, 1), 1, 1, 1.0)]


def test_period_days_join_by_sorting(spark, staff, history):
    status = scope.status_on_day(staff, history, P)
    types = calendar.classify_days(staff, table(spark, "rosters"), table(spark, "holidays"), history, P)
    days = closing.period_days(types, status, staff, staff.where("punch_exempt"), table(spark, "leave_records"),
                               table(spark, "attendance"), table(spark, "pending"), table(spark, "locks"))
    assert not expanded_days_sent_whole(days)
    assert sorted((r["work_date"].day, r["absent"]) for r in days.collect()) == [(2, False), (3, True), (4, False)]
