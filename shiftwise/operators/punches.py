"""Punch preparation: cleaning, debouncing and the minute axis.

The raw log is dirty: re-sent copies, lower-cased or padded badge ids, bursts
of the same swipe, canteen readers and unknown badges.  ``clean_punches``
keeps punches fit for matching; ``mark_debounced`` flags repeated swipes; and
``punch_minutes`` reduces punches to one row per (employee, work date,
minute), the shape every matching rule consumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import clean_id, epoch_us, round_to_second

# Span of the minute axis that punch matching reads: from 12 h before a work
# date's midnight to 06:00 two days later (an overnight shift ending at 23:59
# plus a six-hour reach).
AXIS_LO = -720
AXIS_HI = 3240

PUNCHES_PER_TASK = 100_000   # a task holds the minute rows of so many punches in memory


def fit_partitions(punches: DataFrame) -> DataFrame:
    """``punches``, after fitting the session's shuffles to their number.

    The number of shuffle partitions rises with the table, so that a task's share
    doesn't; adaptive execution joins partitions that turn out small.
    """
    conf = punches.sparkSession.conf
    needed = -(-punches.count() // PUNCHES_PER_TASK)  # Parquet footers hold the count
    if needed > int(conf.get("spark.sql.shuffle.partitions")):
        conf.set("spark.sql.shuffle.partitions", str(needed))
    return punches


def known_punches(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Punches whose cleaned badge id belongs to a listed employee."""
    p = punches.withColumn("employee_id", clean_id("employee_id"))
    staff = employees.select("employee_id")
    return p.where(F.col("employee_id").isNotNull()).join(staff, "employee_id", "left_semi")


def clean_punches(punches: DataFrame, devices: DataFrame, employees: DataFrame,
                  params: Params = Params()) -> DataFrame:
    """Punches fit for matching, one row per (employee, second, direction).

    Drops null clock values, unknown badges and canteen readers (a null meal
    flag or an unlisted device is kept).  Outside directed mode every punch
    is direction 0 and unforced.  In directed mode the device's direction,
    else the punch's, decides it, and a non-zero direction is forced.
    Copies collapse to one row that keeps the least device id (taken from
    the set of a group's devices, which aggregates in a hash table; a plain
    ``min`` of a string would force a sort-based aggregation).
    """
    dev = F.broadcast(devices.select(
        "device_id", F.col("is_meal").alias("_meal"), F.col("direction").alias("_dev_dir")))
    p = (known_punches(punches, employees)
         .where(F.col("ts").isNotNull())
         .join(dev, "device_id", "left")
         .where(~F.coalesce(F.col("_meal"), F.lit(False))))
    if params.directed:
        direction = (F.when(F.coalesce(F.col("_dev_dir"), F.lit(0)) != 0, F.col("_dev_dir"))
                     .otherwise(F.coalesce(F.col("direction"), F.lit(0))))
    else:
        direction = F.lit(0)
    p = (p.select("employee_id", round_to_second("ts").alias("ts"),
                  direction.cast("int").alias("direction"), "device_id")
         .groupBy("employee_id", "ts", "direction")
         .agg(F.array_min(F.collect_set("device_id")).alias("device_id")))
    forced = (F.col("direction") != 0) if params.directed else F.lit(False)
    return (p.withColumn("forced", forced)
            .withColumn("in_eligible", ~F.col("forced") | (F.col("direction") == 1))
            .withColumn("out_eligible", ~F.col("forced") | (F.col("direction") == 2)))


def mark_debounced(clean: DataFrame, params: Params = Params()) -> DataFrame:
    """Adds ``kept``: false when a punch of the same employee and direction
    lies 1 to ``debounce_s`` seconds before it, kept or not.

    Input rows are distinct per (employee, second, direction), so the
    nearest earlier punch decides.  The rows are dealt by employee, which
    serves every later grouping by employee and day without moving them
    again.  The number of partitions is fixed because matching makes many
    candidates of each row.
    """
    gap_us = params.debounce_s * 1_000_000
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = clean.repartition(parts, "employee_id").withColumn("_us", epoch_us("ts"))
    prev = F.lag("_us").over(Window.partitionBy("employee_id", "direction").orderBy("_us"))
    p = p.withColumn("_prev", prev)
    kept = F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap_us)
    return p.withColumn("kept", kept).drop("_us", "_prev")


def debounce_punches(clean: DataFrame, params: Params = Params()) -> DataFrame:
    """The first punch of every burst of repeated swipes."""
    return (mark_debounced(clean, params).where("kept")
            .select("employee_id", "ts", "direction"))


def to_minute_axis(clean: DataFrame, params: Params = Params()) -> DataFrame:
    """Each punch on its work date's minute axis.

    ``in_min`` drops the seconds, ``out_min`` rounds up from 30 s.  A punch
    before the next-day cutoff also appears on the previous work date, 1440
    minutes later, where it can close an overnight shift.
    """
    base = clean.select(
        "employee_id", "ts", F.to_date("ts").alias("work_date"),
        (F.hour("ts") * 60 + F.minute("ts")).alias("in_min"),
        (F.hour("ts") * 60 + F.minute("ts") + F.when(F.second("ts") >= 30, 1).otherwise(0))
        .alias("out_min"))
    early = (base.where(F.col("in_min") < params.next_day_cutoff_min)
             .select("employee_id", "ts", F.date_sub("work_date", 1).alias("work_date"),
                     (F.col("in_min") + 1440).alias("in_min"),
                     (F.col("out_min") + 1440).alias("out_min")))
    out = base.unionByName(early)
    if params.directed:
        # Directed mode can hold one second twice, once per direction.
        out = out.dropDuplicates(["employee_id", "ts", "work_date"])
    return (out.select("employee_id", "ts", "work_date",
                    F.col("in_min").cast("int"), F.col("out_min").cast("int")))


def punch_minutes(punches: DataFrame, lo: int = AXIS_LO, hi: int = AXIS_HI) -> DataFrame:
    """One row per (employee, work date, axis minute) holding punches.

    Punches are reduced to the minute: ``first_ts``/``last_ts`` over all
    punches, ``first_kept``/``last_kept`` over punches with ``kept`` (all if
    the column is absent).  Each minute is then copied to every work date
    whose axis range [lo, hi] reaches it; ``own`` marks the minutes of the
    work date itself.  A badge with millions of swipes leaves at most one row
    per minute, and matching joins see a bounded number of rows per
    employee-day.
    """
    if "kept" not in punches.columns:
        punches = punches.withColumn("kept", F.lit(True))
    minutes = (punches.groupBy("employee_id", F.to_date("ts").alias("_d"), (F.hour("ts") * 60 + F.minute("ts")).alias("_t"))
               .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                    F.min(F.when(F.col("kept"), F.col("ts"))).alias("first_kept"),
                    F.max(F.when(F.col("kept"), F.col("ts"))).alias("last_kept")))
    offsets = F.array(*[F.lit(j) for j in range(lo // 1440, hi // 1440 + 1)])
    m = (F.col("_j") * 1440 + F.col("_t")).cast("int")
    return (minutes.withColumn("_j", F.explode(offsets))
            .select("employee_id", F.date_sub("_d", F.col("_j")).alias("work_date"), m.alias("m"),
                    "first_ts", "last_ts", "first_kept", "last_kept")
            .where(F.col("m").between(lo, hi))
            .withColumn("own", F.col("m").between(0, 1439)))
