"""Streams over a punch log split into files in arrival order: a run over
the first files, then a restart from the checkpoint after more files
arrive, ends with the same rows as the batch jobs over the whole log, with
nothing lost or repeated."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftwise.sources import Tables
from shiftwise.sources.ingest import split_punches
from shiftwise.streaming.debounce import bursts, feed_rows
from shiftwise.streaming.debounce import stream_debounce
from shiftwise.streaming.device_counts import device_counts_batch, stream_device_counts
from shiftwise.streaming.ingest import stream_punch_ingest
from tests.conftest import data_dir

PARTS = 3


@pytest.fixture(scope="module")
def split_log(spark):
    """A copy of the small punch log as PARTS files by arrival time, plus a
    folder to hold the first files only."""
    root = tempfile.mkdtemp(prefix="punch-log-")
    src = Tables(spark, data_dir("odd")).punches
    ranked = src.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("received_at", "punch_id")))
    files = []
    for k in range(1, PARTS + 1):
        path = os.path.join(root, f"part-{k}.parquet")
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return root, files, src


def _run_in_two_steps(spark, files, run):
    """Runs ``run(source)`` over the first file, then over all files with the
    same checkpoint; returns the final result."""
    live = tempfile.mkdtemp(prefix="feed-")
    for i, f in enumerate(files):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(live, f"p{i}-{name}"))
        if i == 0:
            run(live)
    return run(live)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingest_stream_restart(spark, split_log):
    _, files, src = split_log
    emp = Tables(spark, data_dir("odd")).employees
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    got = _run_in_two_steps(spark, files, lambda s: stream_punch_ingest(
        spark, s, emp, out, ck, max_files_per_trigger=1)[0])
    good, _ = split_punches(src, emp)
    cols = good.columns
    assert _rows(got, cols) == _rows(good, cols)
    assert got.groupBy("punch_id").count().where("count > 1").count() == 0


def test_debounce_stream_restart(spark, split_log):
    _, files, src = split_log
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    got = _run_in_two_steps(spark, files, lambda s: stream_debounce(
        spark, s, out, ck, max_files_per_trigger=1))
    exp = bursts(feed_rows(src, 8))
    cols = ["employee_id", "direction", "first_ts", "last_ts", "punch_count"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_device_count_stream_restart(spark, split_log):
    _, files, src = split_log
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    got = _run_in_two_steps(spark, files, lambda s: stream_device_counts(
        spark, s, out, ck, max_files_per_trigger=1))
    exp = device_counts_batch(src)
    cols = ["device_id", "hour", "punches"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_a_batch_of_copies_only_changes_nothing(spark, split_log):
    """The same file sent again as a batch of its own."""
    _, files, src = split_log
    emp = Tables(spark, data_dir("odd")).employees
    for run, cols in (
            (lambda s, out, ck: stream_punch_ingest(spark, s, emp, out, ck, max_files_per_trigger=1)[0], ["punch_id"]),
            (lambda s, out, ck: stream_debounce(spark, s, out, ck, max_files_per_trigger=1),
             ["employee_id", "direction", "first_ts", "punch_count"])):
        once, twice = (_run_in_two_steps(spark, f, lambda s, out=tempfile.mkdtemp(prefix="out-"),
                                         ck=tempfile.mkdtemp(prefix="ck-"): run(s, out, ck))
                       for f in (files[:1], [files[0], files[0]]))
        assert _rows(once, cols) == _rows(twice, cols)
