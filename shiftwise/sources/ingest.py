"""Batch load of raw punch files into the clean punch table.

Raw files are read with the declared schema.  A row is bad when its badge,
once trimmed and upper-cased, is missing or not on the roster, when its
clock value is missing, before ``valid_since`` or after its arrival in the
log.  Bad rows go to a quarantine table with a reason; good rows keep one
row per ``punch_id`` (re-sent copies count once) and are written
partitioned by work date.  A rerun replaces the previous output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import clean_id

CLEAN_COLUMNS = ["punch_id", "employee_id", "ts", "direction", "device_id", "source",
                 "received_at", "work_date"]


def reject_reason(params: Params = Params()) -> Column:
    """Why a cleaned punch row is bad, null when it is good.  Expects
    ``employee_id`` cleaned and ``_known`` true for roster badges."""
    since = F.lit(params.valid_since).cast("timestamp_ntz")
    return (F.when(F.col("employee_id").isNull(), "null_employee")
            .when(~F.coalesce(F.col("_known"), F.lit(False)), "unknown_employee")
            .when(F.col("ts").isNull(), "null_ts")
            .when(F.col("ts") < since, "ts_before_valid_range")
            .when(F.col("ts") > F.col("received_at"), "ts_after_received"))


def validate_punches(raw: DataFrame, employees: DataFrame, params: Params = Params()) -> DataFrame:
    """Raw punches with the cleaned badge, ``work_date`` and ``reason``."""
    staff = employees.select("employee_id").distinct().withColumn("_known", F.lit(True))
    cleaned = raw.withColumn("employee_id", clean_id("employee_id"))
    # Rows without a badge would all meet in one task of the join.
    p = (cleaned.where(F.col("employee_id").isNotNull()).join(staff, "employee_id", "left")
         .unionByName(cleaned.where(F.col("employee_id").isNull()).withColumn("_known", F.lit(False))))
    return (p.withColumn("reason", reject_reason(params))
            .withColumn("work_date", F.to_date("ts")).drop("_known"))


def split_punches(raw: DataFrame, employees: DataFrame,
                  params: Params = Params()) -> tuple[DataFrame, DataFrame]:
    """(good, bad): good rows one per punch_id, bad rows with a reason."""
    v = validate_punches(raw, employees, params)
    good = v.where(F.col("reason").isNull()).dropDuplicates(["punch_id"]).select(*CLEAN_COLUMNS)
    bad = v.where(F.col("reason").isNotNull()).dropDuplicates(["punch_id"]) \
        .select(*CLEAN_COLUMNS, "reason")
    return good, bad


def ingest_punches(raw: DataFrame, employees: DataFrame, clean_path: str, quarantine_path: str,
                   params: Params = Params()) -> tuple[DataFrame, DataFrame]:
    """Writes the clean table (partitioned by work date) and the quarantine
    table, replacing earlier output; returns both read back.

    Rows are rebalanced on the work date before the write, so a busy day
    is split across tasks by adaptive execution while each task writes few
    date folders.
    """
    good, bad = split_punches(raw, employees, params)
    spark = raw.sparkSession
    (good.hint("rebalance", "work_date").write.mode("overwrite")
     .partitionBy("work_date").parquet(clean_path))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return (spark.read.schema(good.schema).parquet(clean_path).select(*CLEAN_COLUMNS),
            spark.read.schema(bad.schema).parquet(quarantine_path))
