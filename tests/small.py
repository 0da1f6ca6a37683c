"""Small made-up attendance tables for tests that plant single days."""

from datetime import date, datetime, timedelta

from shiftwise import jobs
from shiftwise.config import Params
from shiftwise.sources.tables import SCHEMAS

MONDAY = date(2025, 3, 10)


def day(n: int) -> date:
    """The n-th day from a Monday."""
    return MONDAY + timedelta(days=n)


def at(n: int, clock: str) -> datetime:
    """A clock time of the n-th day; hours may go past 24."""
    hours, minutes = clock.split(":")
    return datetime.combine(day(n), datetime.min.time()) + timedelta(hours=int(hours), minutes=int(minutes))


def table(spark, name: str, rows: list[dict]):
    """Rows of a table; columns that a row leaves out are null."""
    columns = [c.strip().split()[0] for c in SCHEMAS[name].split(",")]
    assert all(set(r) <= set(columns) for r in rows)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def run_over(spark, tables: dict[str, list[dict]], params: Params | None = None) -> jobs.Run:
    """A run over these tables; the others are empty."""
    r = jobs.Run(spark, "unused", params or jobs.DEFAULT_RUN)
    for name in SCHEMAS:
        r.t.__dict__[name] = table(spark, name, tables.get(name, []))
    return r


def employee(key: str, **columns) -> dict:
    return {"employee_id": key, "full_name": key, "employee_type_id": 1, "position_id": 2, "division_id": 3, "department_id": 4,
            "section_id": 5, "group_id": 6, "status_id": 1, "hire_date": date(2020, 1, 1), "saturday_off": False,
            "sunday_off": False, "site_code": "A"} | columns


def shift(number: int, code: str, start: int, end: int, rest: tuple[int, int] | None = None, **columns) -> dict:
    length = (end - start) % 1440 - (rest[1] - rest[0] if rest else 0)
    return {"shift_id": number, "shift_code": code, "weekday": 2, "start_min": start, "end_min": end % 1440,
            "break_start_min": rest and rest[0], "break_end_min": rest and rest[1], "paid_hours": length / 60,
            "band_adjust_min": 0, "is_office": False, "recognisable": True, "audit_only": False} | columns


def punches(key: str, *times: datetime, directions: tuple | None = None) -> list[dict]:
    return [{"punch_id": abs(hash((key, t))) >> 8, "employee_id": key, "ts": t, "source": "device", "received_at": t,
             "direction": directions[i] if directions else 0} for i, t in enumerate(times)]


def roster(key: str, n: int, shift_id: int, **columns) -> dict:
    return {"employee_id": key, "work_date": day(n), "shift_id": shift_id, "date_status": 0, "approved": True,
            "day_type_approved": False, "updated_at": at(0, "00:00")} | columns


def leave(key: str, n: int, part: int, hours: float, code: str = "AL", **columns) -> dict:
    return {"employee_id": key, "work_date": day(n), "leave_code": code, "leave_part": part, "hours": hours, "category": 1,
            "paid_rate": 1.0, "is_generated": False, "entered_at": at(0, "00:00")} | columns
