"""Typed reads of the attendance tables.

Every table is read with its declared schema, so a file that lacks an
optional column yields typed nulls instead of a failed or mistyped read, and
clock columns are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "punches": "punch_id bigint, employee_id string, ts timestamp_ntz, direction int, "
               "device_id string, source string, received_at timestamp_ntz",
    "devices": "device_id string, site_code string, is_meal boolean, direction int, "
               "description string, installed_date date",
    "employees": "employee_id string, full_name string, employee_type_id int, position_id int, "
                 "division_id int, department_id int, section_id int, group_id int, status_id int, "
                 "hire_date date, terminate_date date, punch_exempt boolean, saturday_off boolean, "
                 "sunday_off boolean, site_code string",
    "org_units": "unit_id int, level string, unit_name string, late_grace_min int, "
                 "early_grace_min int, punch_exempt boolean, double_shift boolean, guard_24h boolean, "
                 "overtime_enabled boolean",
    "shifts": "shift_id int, shift_code string, weekday int, start_min int, end_min int, "
              "break_start_min int, break_end_min int, ot_before_start_min int, ot_before_end_min int, "
              "ot_after_start_min int, ot_after_end_min int, paid_hours double, band_adjust_min int, "
              "is_office boolean, recognisable boolean, audit_only boolean",
    "rosters": "employee_id string, work_date date, shift_id int, day_type int, date_status int, "
               "approved boolean, day_type_approved boolean, updated_at timestamp_ntz",
    "leave_records": "employee_id string, work_date date, leave_code string, leave_part int, "
                     "hours double, category int, paid_rate double, is_generated boolean, "
                     "entered_at timestamp_ntz, note string",
    "holidays": "holiday_date date, employee_type_id int, day_type int, leave_code string, "
                "leave_part int, holiday_name string",
    "status_history": "employee_id string, status_id int, valid_from date, valid_to date, "
                      "suspends_tracking boolean, changed_at timestamp_ntz",
    "locks": "employee_id string, work_date date, locked_at timestamp_ntz, locked_by string",
    "pending": "employee_id string, work_date date, queued_at timestamp_ntz, reason string",
    "overtime_bands": "day_type int, kind int, range_no int, from_min int, to_min int",
    "attendance": "employee_id string, work_date date, period int, in_ts timestamp_ntz, out_ts timestamp_ntz, "
                  "manual_edit int, approved_hours double, updated_at timestamp_ntz",
    "habit_profiles": "scope string, unit_id int, employee_id string, shift_code string, in_min int, out_min int, "
                      "times_seen int, is_top boolean",
}

def table_path(location: str, name: str) -> str:
    """Path of a table under a location: ``<location>/<name>.parquet`` when
    that exists, else ``<location>/<name>`` (a directory of Parquet files)."""
    single = os.path.join(location, f"{name}.parquet")
    if "://" in location or os.path.exists(single):
        return single
    return os.path.join(location, name)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(table_path(location, name))


JOINS = {
    # Files are small beside the days made of them, so their size is no reason to send a
    # table whole through the driver.  Rule tables are marked for it where they are joined.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    # Rows that lie together by employee stay where they are in joins by employee and day.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A shuffled punch takes under 20 bytes, but a task makes many rows of it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}


class Tables:
    """Lazy, typed access to the tables of one location.

    Sets the session's way to join them (``JOINS``)."""

    def __init__(self, spark: SparkSession, location: str):
        for name, value in JOINS.items():
            spark.conf.set(name, value)
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            self.__dict__[name] = read_table(self.spark, self.location, name)
            return self.__dict__[name]
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)
