"""Shared helpers: table access, Arrow-batch columns and bounded training samples."""

from __future__ import annotations

import ctypes
import gc
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.sinks import shared_dir


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from training: a quarter of all keys, chosen by checksum."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 4 == 2


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """df less the columns whose name equals one of ``names`` in any case."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


M_MMAP_THRESHOLD = -3  # of the C library; it rises with the arrays freed, unless set

_kept: dict[str, object] = {}


def worker_object(key: str, build: Callable[[], object]) -> object:
    """An object that a worker process keeps from task to task."""
    if key not in _kept:
        _kept[key] = build()
    return _kept[key]


def drop_worker_objects(but: str | None = None) -> None:
    """Frees what earlier tasks of other kinds left in this worker process."""
    for key in [k for k in _kept if k != but]:
        del _kept[key]
        gc.collect()
    return_memory()


def return_memory() -> None:
    """Gives freed memory back to the system, now and, for arrays of over 1 MB, as soon as they are freed."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):  # else the process keeps what it has freed
        libc.mallopt(M_MMAP_THRESHOLD, 1 << 20)
        libc.malloc_trim(0)


def parts(batch: pa.RecordBatch, size: int | None) -> Iterator[pa.RecordBatch]:
    """The batch's rows in parts of about ``size`` bytes (in one, without); none of an empty batch."""
    if size is None or batch.nbytes <= size:
        if batch.num_rows:
            yield batch
        return
    first, held = 0, 0
    for row in range(batch.num_rows):
        held += batch.slice(row, 1).nbytes
        if held >= size or row == batch.num_rows - 1:
            yield batch.slice(first, row + 1 - first)
            first, held = row + 1, 0


def add_columns(df: DataFrame, fields: list[T.StructField],
                start: Callable[[], Callable[[pa.RecordBatch], dict[str, list | pa.Array]]],
                keeps: str | None = None, at_once: int | None = None) -> DataFrame:
    """Adds ``fields``, computed from Arrow batches in Python workers.

    ``start`` runs once a task and returns the function of a batch.  Columns
    of df travel through unchanged; one that has a new field's name (in any
    case) is replaced.  ``keeps`` names the worker object that the function uses.
    With ``at_once``, batches are cut into parts of about so many bytes, so
    that large results are never held for a whole batch.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]
    types = [T.StructType([f]) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = [to_arrow_schema(t).field(0).type for t in types]
        drop_worker_objects(keeps)
        compute = start()
        for b in (part for whole in batches for part in parts(whole, at_once)):
            out = compute(b)
            arrays = [b.column(b.schema.get_field_index(n)) for n in names]
            for f, t in zip(fields, arrow):
                v = out[f.name]
                arrays.append(v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v, type=t))
            yield pa.RecordBatch.from_arrays(arrays, names + [f.name for f in fields])
            del out, arrays, v
        return_memory()  # the worker may idle while others work

    return df.mapInArrow(run, T.StructType(kept + fields))


def texts(batch: pa.RecordBatch, column: str) -> Iterator[str | None]:
    """The column's values one by one, so that a batch is never held twice."""
    for v in batch.column(batch.schema.get_field_index(column)):
        yield v.as_py()


def bounded_sample(df: DataFrame, key: str, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``by`` (all, if there are fewer),
    chosen by a hash of ``key``, so the same rows are chosen in every run."""
    counts = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    chosen = F.lit(False)
    spot = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    for value, n in counts.items():
        if value is not None:
            chosen = chosen | ((F.col(by) == F.lit(value)) & (spot < F.lit(min(1.0, rows / n))))
    return df.where(chosen)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared folder."""
    return os.path.join(shared_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to the shared folder and read back: a short lineage that
    survives lost executors."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
