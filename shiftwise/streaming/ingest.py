"""Streaming punch ingest: the batch load's validation on a live feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.sources.ingest import CLEAN_COLUMNS, split_punches
from shiftwise.streaming.common import on_dates_of, punch_stream, read_batches, run_available, write_batch


def stream_punch_ingest(spark: SparkSession, source: str, employees: DataFrame, out_dir: str,
                        checkpoint: str, params: Params = Params(),
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Runs the ingest stream over everything available and returns the clean
    and quarantine tables.

    Each micro-batch validates its rows, drops copies of punches that an
    earlier batch already stored (matched on work date and punch id, so
    only those date partitions are read) and appends the rest under its
    batch id.  Re-running stops at once when nothing new has arrived.
    """
    clean_path = os.path.join(out_dir, "clean")
    bad_path = os.path.join(out_dir, "quarantine")
    schemas = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = split_punches(batch, employees, params)
        schemas["good"], schemas["bad"] = good.schema, bad.schema
        prior = read_batches(spark, clean_path, good.schema, before=batch_id)
        if prior is not None:
            good = good.join(on_dates_of(prior, good).select("work_date", "punch_id"), ["work_date", "punch_id"],
                             "left_anti").select(*CLEAN_COLUMNS)
        prior_bad = read_batches(spark, bad_path, bad.schema, before=batch_id)
        if prior_bad is not None:
            bad = bad.join(prior_bad.select("punch_id"), "punch_id", "left_anti") \
                .select(*CLEAN_COLUMNS, "reason")
        write_batch(good, clean_path, batch_id, ["work_date"])
        write_batch(bad, bad_path, batch_id)
        batch.unpersist()

    stream = punch_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    good_s, bad_s = split_punches(spark.createDataFrame([], stream.schema), employees, params)
    clean = read_batches(spark, clean_path, good_s.schema)
    bad = read_batches(spark, bad_path, bad_s.schema)
    if clean is None:
        clean = spark.createDataFrame([], good_s.schema)
    if bad is None:
        bad = spark.createDataFrame([], bad_s.schema)
    return clean.select(*CLEAN_COLUMNS), bad
