"""DataFrame operators of the detector and the calculator.

Each operator takes DataFrames (and a ``Params``) and returns a DataFrame.
Queries whose result can be stated in plain SQL carry that statement as a
``.sql`` file beside their module; ``reference_sql(name)`` returns it, ready to
run in DuckDB over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL statement stating what query ``name`` returns.

    Files hold the query's own common table expressions followed by its
    final SELECT; the shared base relations (cleaned punches, normalised
    shifts, status in force, ...) come from ``common.sql``.
    """
    return with_common((resources.files(__package__) / "sql" / f"{name}.sql").read_text())


def with_common(statement: str) -> str:
    """A statement (its own common table expressions, then SELECT) over the shared base relations."""
    common = (resources.files(__package__) / "sql" / "common.sql").read_text().strip().rstrip(",")
    return f"WITH {common},\n{statement}"


def has_reference_sql(name: str) -> bool:
    return (resources.files(__package__) / "sql" / f"{name}.sql").is_file()
