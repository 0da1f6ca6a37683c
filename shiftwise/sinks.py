"""Where jobs write: snapshots and tables under the cluster's shared folder.

Plain Parquet tables cannot be updated in place, so a merge or a queue
update writes a new snapshot directory and leaves the previous one
readable; a retried task or job rewrites only its own snapshot.

The shared folder is ``spark.checkpoint.dir``.  Only a local session with
no such setting gets a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    d = spark.conf.get(_CONF, None)
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="shiftwise-")
    spark.conf.set(_CONF, d)
    spark.sparkContext.setCheckpointDir(os.path.join(d, "rdd"))
    return d


def table_dir(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_dir(spark), "shiftwise", *parts)


def new_snapshot_path(spark: SparkSession, name: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return table_dir(spark, name, f"snapshot={stamp}-{uuid.uuid4().hex[:8]}")


def write_snapshot(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Writes df as a new snapshot of table ``name`` and returns it read back."""
    path = new_snapshot_path(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the table at ``path`` with df and returns it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_snapshot(spark: SparkSession, name: str) -> str | None:
    """Path of the newest snapshot of table ``name``, or None."""
    base = table_dir(spark, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(path)
                   if st.isDirectory() and st.getPath().getName().startswith("snapshot=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    return os.path.join(base, names[-1]) if names else None
