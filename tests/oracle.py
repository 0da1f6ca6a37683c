"""Comparison of a Spark query with its SQL statement run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["punches", "devices", "employees", "org_units", "shifts", "rosters", "leave_records",
          "holidays", "status_history", "locks", "pending", "overtime_bands", "attendance",
          "habit_profiles"]


DUCK_TO_SPARK = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double",
                 "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp_ntz"}


def duckdb_result(sql: str, location: str):
    """(column names, DuckDB type names, rows) of the statement."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _sorted(data):
    return sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return cols, _sorted(data)


def compare(spark_df, sql: str, location: str, show: int = 5) -> str | None:
    """None when both give the same rows (order aside), else a report."""
    cols, got = spark_rows(spark_df)
    names, types, data = duckdb_result(sql, location)
    if names != cols:
        return f"columns differ: spark {cols} sql {names}"
    stypes = [f.dataType.simpleString() for f in spark_df.schema.fields]
    dtypes = [DUCK_TO_SPARK.get(t, t) for t in types]
    if stypes != dtypes:
        return f"types differ: spark {stypes} sql {dtypes}"
    exp = _sorted([tuple(_norm(x) for x in r) for r in data])
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_g = sorted(gs - es, key=str)[:show]
    only_e = sorted(es - gs, key=str)[:show]
    return (f"rows: spark {len(got)} sql {len(exp)}; only spark {len(gs - es)}: {only_g}; "
            f"only sql {len(es - gs)}: {only_e}")
