"""Shared pieces of the streaming jobs: the punch stream and batch folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise.sinks import table_dir
from shiftwise.sources.tables import SCHEMAS


def punch_source(location: str) -> str:
    """Stream source path of the punch log under a location: a directory of
    files ``<location>/punches`` or the single file ``punches.parquet``
    (as a glob, which the file source accepts)."""
    folder = os.path.join(location, "punches")
    if os.path.isdir(folder):
        return folder
    return os.path.join(location, "punches.par[q]uet")


def punch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The punch log as a stream, files taken in arrival order."""
    r = spark.readStream.schema(StructType.fromDDL(SCHEMAS["punches"])).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def stream_dirs(spark: SparkSession, job: str, location: str) -> dict[str, str]:
    """Output and checkpoint folders of a streaming job over one source."""
    key = hashlib.sha1(os.path.abspath(location).encode()).hexdigest()[:12]
    base = table_dir(spark, "streams", job, key)
    return {"base": base, "checkpoint": os.path.join(base, "_checkpoint")}


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one batch's rows to ``path/batch_id=N``, replacing a retried
    batch's earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all batches when ``before`` is None)."""
    if not exists(spark, path):
        return None
    full = StructType(schema.fields + StructType.fromDDL("batch_id long").fields)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.drop("batch_id")


def on_dates_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of the work dates that the batch has; a batch has few
    dates, and the condition prunes the table's folders."""
    dates = [r[0] for r in batch.select("work_date").where("work_date is not null").distinct().collect()]
    return stored.where(F.col("work_date").isin(dates)) if dates else stored.limit(0)


def run_available(query_builder) -> None:
    """Starts a stream that processes everything available, then stops."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
