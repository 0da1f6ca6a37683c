"""What a task or the driver holds doesn't grow with the tables."""

import pytest

from shiftwise import jobs
from shiftwise.operators import punches
from tests.small import at, employee, roster, run_over, shift
from tests.small import punches as swipes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def run(spark):
    """A made-up employee with two planned days."""
    return run_over(spark, {"employees": [employee("E")], "shifts": [shift(1, "DAY", 480, 960)], "rosters": [roster("E", 0, 1), roster("E", 1, 1)],
                            "punches": swipes("E", at(0, "8:00"), at(0, "16:00"), at(1, "8:05"), at(1, "16:10"))})


def test_shuffles_grow_with_the_punches(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(punches, "PUNCHES_PER_TASK", 10)
    try:
        punches.fit_partitions(spark.range(205))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
        punches.fit_partitions(spark.range(5))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_days_are_not_sent_through_the_driver(run):
    """Only rule tables are broadcast, however small the files of the others are."""
    assert "BroadcastHashJoin [employee_id" not in plan(run.late_early)


def test_punches_stay_where_they_are_when_days_join_them(run):
    """Minute rows are several times the punches, so they aren't dealt by employee and day."""
    text = plan(run.filo)
    moved = [line for line in text.splitlines() if "Exchange hashpartitioning(employee_id" in line and "work_date" in line.split("),")[0]]
    assert not any("first_ts" in line for line in moved)
    assert run.filo.count() == 2


def test_a_job_leaves_only_rule_tables_to_the_driver(spark):
    jobs.Run(spark, "unused")
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
