"""Shift definitions on the minute axis.

``shifts`` holds one row per code and weekday.  The detector compares days
against one clean definition per (code, office flag); the known-shift path
reads the roster's own shift row.  Both put overnight ends, and break edges
that fall after midnight, above 1440.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import clean_code

# Start-minute classes of the double-shift regime, inclusive bounds.
DOUBLE_SHIFT_CLASSES = {"morning": (300, 420), "office": (421, 540),
                        "afternoon": (780, 900), "night": (1260, 1380)}
# Styles: 1 morning+night, 2 morning+afternoon, 3 afternoon+night, 4 office+night.
DOUBLE_SHIFT_STYLES = {1: ("morning", "night"), 2: ("morning", "afternoon"),
                       3: ("afternoon", "night"), 4: ("office", "night")}


def normalize_shifts(shifts: DataFrame) -> DataFrame:
    """One definition per (shift_code, is_office) on the minute axis.

    Keeps recognisable, non-audit rows with shift_id > 1, weekday > 0 and
    different start and end hours; takes the max of every time per code and
    office flag.  An end at or before the start gains 1440, a break edge
    below the start gains 1440, and a break edge that is missing or outside
    the shift becomes the end.  The standard is the paid hours if over two
    hours, else the span less the break, else 480.
    """
    s = shifts.where(
        F.col("recognisable") & ~F.col("audit_only") & (F.col("shift_id") > 1)
        & (F.col("weekday") > 0)
        & (F.floor(F.col("start_min") / 60) != F.floor(F.col("end_min") / 60)))
    g = (s.groupBy(clean_code("shift_code").alias("shift_code"), "is_office")
         .agg(F.max("start_min").alias("ws"), F.max("end_min").alias("_we"),
              F.max("break_start_min").alias("_bs"), F.max("break_end_min").alias("_be"),
              F.max("paid_hours").alias("_paid")))
    we = F.when(F.col("_we") <= F.col("ws"), F.col("_we") + 1440).otherwise(F.col("_we"))
    g = g.withColumn("we", we)

    def edge(c):
        e = F.when(F.col(c) < F.col("ws"), F.col(c) + 1440).otherwise(F.col(c))
        return F.when(e.isNull() | (e < F.col("ws")) | (e > F.col("we")), F.col("we")).otherwise(e)

    g = g.withColumn("bs", edge("_bs")).withColumn("be", edge("_be"))
    span = F.col("we") - F.col("ws") - (F.col("be") - F.col("bs"))
    paid = F.col("_paid") * 60
    std = F.when(paid > 120, paid.cast("int")).when(span > 0, span).otherwise(F.lit(480))
    return g.select("shift_code", "is_office", F.col("ws").cast("int"), F.col("we").cast("int"),
                    F.col("bs").cast("int"), F.col("be").cast("int"),
                    std.cast("int").alias("std_min"), (F.col("we") > 1440).alias("is_night"))


def shift_axis(shifts: DataFrame) -> DataFrame:
    """Each shift row by ``shift_id`` on its work date's axis.

    ``ws`` is the start; ``we`` the end, plus 1440 at or before the start;
    ``bs``/``be`` the break edges, plus 1440 at or before the start, null
    without a break.  Also carries the cleaned code and the rule columns.
    """
    def nxt(c):
        return F.when(F.col(c) <= F.col("start_min"), F.col(c) + 1440).otherwise(F.col(c))

    return shifts.select(
        "shift_id", clean_code("shift_code").alias("shift_code"), "weekday",
        F.col("start_min").alias("ws"), nxt("end_min").alias("we"),
        nxt("break_start_min").alias("bs"), nxt("break_end_min").alias("be"),
        "ot_before_start_min", "ot_before_end_min", "ot_after_start_min", "ot_after_end_min",
        "paid_hours", "band_adjust_min", "is_office", "end_min", "start_min",
        "break_start_min", "break_end_min")


def shift_definitions(normalized: DataFrame) -> list:
    """The normalised shifts as driver-side rows, for expanding candidates
    with a literal array instead of a join; one per shift code and office
    flag, however many rows the shift table has."""
    rows = normalized.collect()
    return sorted(rows, key=lambda r: (r["shift_code"], r["is_office"]))


def shift_array(rows: list):
    """Literal array of shift structs for ``explode``."""
    return F.array(*[
        F.struct(F.lit(r["shift_code"]).alias("shift_code"),
                 F.lit(r["is_office"]).alias("is_office"),
                 F.lit(r["ws"]).alias("ws"), F.lit(r["we"]).alias("we"),
                 F.lit(r["bs"]).alias("bs"), F.lit(r["be"]).alias("be"),
                 F.lit(r["std_min"]).alias("std_min"), F.lit(r["is_night"]).alias("is_night"))
        for r in rows])


def double_shift_pairs(normalized: DataFrame) -> DataFrame:
    """Allowed (first, second) shift pairs of the double-shift regime, by style.

    Shifts are classed by start minute; a style pairs every shift of its
    first class with every shift of its second.  Both sides join on the
    class, so the plan is two equi-joins over the fixed shift table.
    """
    cls = None
    for name, (lo, hi) in DOUBLE_SHIFT_CLASSES.items():
        cls = (F.when(F.col("ws").between(lo, hi), F.lit(name)) if cls is None
               else cls.when(F.col("ws").between(lo, hi), F.lit(name)))
    classed = normalized.select("shift_code", "is_office", cls.alias("cls")).where("cls is not null")
    spark = normalized.sparkSession
    styles = spark.createDataFrame(
        [(k, a, b) for k, (a, b) in DOUBLE_SHIFT_STYLES.items()],
        "style int, first_cls string, second_cls string")
    first = classed.select(F.col("cls").alias("first_cls"), F.col("shift_code").alias("first_code"),
                           F.col("is_office").alias("first_is_office"))
    second = classed.select(F.col("cls").alias("second_cls"),
                            F.col("shift_code").alias("second_code"),
                            F.col("is_office").alias("second_is_office"))
    return (styles.join(F.broadcast(first), "first_cls").join(F.broadcast(second), "second_cls")
            .select("style", "first_code", "first_is_office", "second_code", "second_is_office"))


def weekday_shift_ids(days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Adds ``shift_id`` to days carrying a detected ``shift_code`` and
    ``is_office``: the row of that code for the date's weekday (Sunday = 1),
    else the code's lowest id with the same office flag, else its lowest id."""
    s = shifts.select("shift_id", clean_code("shift_code").alias("shift_code"), "weekday", "is_office")
    exact = F.broadcast(s.groupBy("shift_code", "is_office", "weekday")
                        .agg(F.min("shift_id").alias("_exact")))
    same_flag = F.broadcast(s.groupBy("shift_code", "is_office").agg(F.min("shift_id").alias("_flag")))
    any_flag = F.broadcast(s.groupBy("shift_code").agg(F.min("shift_id").alias("_any")))
    j = (days.withColumn("weekday", F.dayofweek("work_date"))
         .join(exact, ["shift_code", "is_office", "weekday"], "left")
         .join(same_flag, ["shift_code", "is_office"], "left")
         .join(any_flag, "shift_code", "left"))
    return (j.withColumn("shift_id", F.coalesce("_exact", "_flag", "_any").cast("int"))
            .drop("_exact", "_flag", "_any", "weekday"))
