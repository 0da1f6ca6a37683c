"""Habitual arrival and departure minutes per shift.

Detection can prefer the times people usually keep.  Profiles count the
(shift, in minute, out minute) combinations of attendance at five scopes:
the whole company, each department, section and employee type, and each
employee, and flag the most frequent combination of each scope and shift.

All five scopes come from one grouping-sets aggregation (partial
aggregation before the shuffle, so a huge department costs no more than a
small one), and the most frequent combination is a ``max`` of a (count,
in, out) struct per scope and shift, not a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.worked import in_minute, out_minute

SCOPES = ("company", "department", "section", "employee_type", "employee")


def build_habit_profiles(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Profile rows: scope, scope_id (null for the company), shift_code,
    in_min, out_min, days (how often) and is_top.  ``attendance`` holds
    complete periods with ``shift_code``."""
    e = employees.select("employee_id", F.col("department_id").cast("string").alias("department"),
                         F.col("section_id").cast("string").alias("section"),
                         F.col("employee_type_id").cast("string").alias("employee_type"))
    a = (attendance.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull())
         .select("employee_id", "shift_code", in_minute().alias("in_min"),
                 out_minute().alias("out_min"))
         .join(e, "employee_id")
         .withColumn("employee", F.col("employee_id")))
    keys = ["shift_code", "in_min", "out_min"]
    sets = [keys] + [[s] + keys for s in SCOPES[1:]]
    g = a.groupingSets(sets, *keys, *SCOPES[1:]).agg(
        F.count("*").alias("days"), *[F.grouping(s).alias(f"_g_{s}") for s in SCOPES[1:]])
    scope = F.lit("company")
    scope_id = F.lit(None).cast("string")
    for s in SCOPES[1:]:
        present = F.col(f"_g_{s}") == 0
        scope = F.when(present, F.lit(s)).otherwise(scope)
        scope_id = F.when(present, F.col(s)).otherwise(scope_id)
    g = g.select(scope.alias("scope"), scope_id.alias("scope_id"), *keys, "days")
    top = (g.groupBy("scope", "scope_id", "shift_code")
           .agg(F.max(F.struct("days", "in_min", "out_min")).alias("_t"))
           .select(F.col("scope").alias("_scope"), F.col("scope_id").alias("_sid"),
                   F.col("shift_code").alias("_code"), F.col("_t.in_min").alias("_in"),
                   F.col("_t.out_min").alias("_out")))
    on = ((g["scope"] == top["_scope"]) & g["scope_id"].eqNullSafe(top["_sid"])
          & (g["shift_code"] == top["_code"]) & (g["in_min"] == top["_in"])
          & (g["out_min"] == top["_out"]))
    return (g.join(top, on, "left")
            .select("scope", "scope_id", *keys, "days",
                    F.col("_scope").isNotNull().alias("is_top")))
