"""Text quality by compression against dictionaries of good and bad text.

Text that resembles the good examples shrinks more with their zstandard
dictionary than with the one built from bad examples.  The difference of the
two compressed sizes, relative to the text's length, is calibrated to a probability by
logistic regression on labelled texts that the dictionaries have not seen.
Long texts are compressed in pieces, each against the fresh dictionaries, as
they would otherwise match their own beginning instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.llm.common import add_columns, bounded_sample, held_out, table, texts

ACCEPT = 0.7  # lowest score of a text that counts as good
PIECE = 2000  # bytes of the pieces that dictionaries are trained on and texts compressed in
SHORT = 100   # bytes at which a text's evidence counts half; shorter texts lean to the share of good texts


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weight: float
    bias: float
    prior: float  # log-odds of good text
    level: int = 3


def _sizer(model: CompressionModel):
    """Function of a text's bytes: its size difference, positive for good text, and its length,
    the one relative to the length, both shrunk for short texts."""
    packers = []
    for raw in (model.good, model.bad):
        d = zstandard.ZstdCompressionDict(raw)
        params = zstandard.ZstdCompressionParameters.from_level(
            model.level, write_content_size=False, write_checksum=False, write_dict_id=False)
        d.precompute_compress(compression_params=params)
        packers.append(zstandard.ZstdCompressor(dict_data=d, compression_params=params))
    good, bad = packers

    def difference(data: bytes) -> tuple[float, float]:
        pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        gap = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
        return gap / (len(data) + SHORT), len(data) / (len(data) + SHORT)

    return difference


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Trained dictionary; a plain one of the texts' beginnings if they are too few to train on."""
    pieces = [s[i:i + PIECE] for s in samples for i in range(0, len(s), PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-size:]


def train(labelled: DataFrame, text: str = "text", label: str = "label", good_share: float | None = None,
          dictionary_bytes: int = 110_000, level: int = 3) -> CompressionModel:
    """Model from labelled texts (label 1 good, 0 bad).

    ``good_share`` is the share of good texts among all that will be scored,
    where the sample's own share differs from it.

    The rows are collected, so pass a bounded sample (``bounded_sample``).
    Half of them fill the dictionaries, the other half calibrates the score.
    Null texts and labels are left out.  With no example of one kind the
    score is constant: the share of good texts.
    """
    rows = (labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
            .select(F.col(text).alias("t"), F.col(label).cast("int").alias("y"))
            .orderBy(F.xxhash64("t"), "y").collect())
    data = [(r["t"].encode("utf-8", "replace"), r["y"]) for r in rows if r["t"]]
    fit, check = data[::2], data[1::2]
    kinds = [[t for t, y in fit if y == k] for k in (1, 0)]
    share = (sum(y for _, y in data) + 1) / (len(data) + 2)
    shift = 0.0
    if good_share is not None:
        real = min(0.999, max(0.001, good_share))
        shift = math.log(real / (1 - real)) - math.log(share / (1 - share))
    prior = math.log(share / (1 - share))
    if not all(kinds) or len({y for _, y in check}) < 2:
        return CompressionModel(b"good text", b"bad text", 0.0, 0.0, prior + shift, level)
    raw = CompressionModel(_dictionary(kinds[0], dictionary_bytes), _dictionary(kinds[1], dictionary_bytes),
                           0.0, 0.0, prior, level)
    difference = _sizer(raw)
    x = np.array([difference(t) for t, _ in check])
    y = np.array([y for _, y in check], dtype=float)
    weight, bias = _logistic(x, y, prior)
    return CompressionModel(raw.good, raw.bad, weight, bias, prior + shift, level)


def _logistic(x: np.ndarray, y: np.ndarray, prior: float) -> tuple[float, float]:
    """Weights of both inputs beside the fixed log-odds ``prior``, by Newton's
    method with a slight pull to zero."""
    scale = np.maximum(x.std(axis=0), 1e-9)
    scale[1] = 1.0
    z, w = x / scale, np.zeros(2)
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w + prior, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale[0]), float(w[1])


def score(docs: DataFrame, model: CompressionModel, text: str = "text", accept: float = ACCEPT) -> DataFrame:
    """Adds ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from ``accept`` up).

    Every piece of a text counts.  A null text scores like an empty one: both get
    the share of good texts.
    """
    def start():
        difference = _sizer(model)

        def compute(batch: pa.RecordBatch):
            scores = []
            for t in texts(batch, text):
                gap, size = difference(t.encode("utf-8", "replace")) if t else (0.0, 0.0)
                odds = model.prior + model.weight * gap + model.bias * size
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
            return {"score": scores, "predicted": [int(s >= accept) for s in scores]}

        return compute

    return add_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())],
                       start)


def labelled_documents(spark: SparkSession, location: str, label: str, rows: int) -> DataFrame:
    """Texts of about ``rows`` labelled training documents of each value of ``label``.

    The sampled ids are few whatever the size of the tables, so they are
    broadcast and the documents are only scanned.
    """
    ids = bounded_sample(training_labels(spark, location, label), "doc_id", "label", rows)
    return (table(spark, location, "documents").select("doc_id", "text")
            .join(F.broadcast(ids), "doc_id").select("text", "label"))


def training_labels(spark: SparkSession, location: str, label: str) -> DataFrame:
    return (table(spark, location, "labels").where(F.col(label).isNotNull() & ~held_out())
            .select("doc_id", F.col(label).cast("int").alias("label")))


def train_on_labels(spark: SparkSession, location: str, rows: int = 1500) -> CompressionModel:
    share = training_labels(spark, location, "quality").agg(F.avg("label")).first()[0]
    return train(labelled_documents(spark, location, "quality", rows), good_share=share)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    return score(docs, train_on_labels(spark, location)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
