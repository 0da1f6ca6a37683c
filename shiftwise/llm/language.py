"""Language identification for texts that may mix languages.

Each language has a distribution over hashed letter n-grams.  For a text,
expectation-maximisation finds the shares of the languages under which its
n-grams are likeliest.  Languages join the set one by one, as long as each
raises the likelihood by more than its penalty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.llm.common import add_columns, bounded_sample, held_out, table, texts

UNKNOWN = "und"
PIECE = 1 << 20  # bytes hashed at a time

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32                                              # A-Z to a-z
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32     # the rest of ASCII separates words


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_p: np.ndarray  # (buckets, languages) log-probability of an n-gram


def profile(text: str, buckets: int) -> np.ndarray:
    """Counts of the text's hashed byte 4-grams, case folded; blanks only between words."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", dtype=np.uint8)
    out = np.zeros(buckets, dtype=np.int64)
    for at in range(0, len(data), PIECE):
        c = _FOLD[data[at:at + PIECE + 3]]
        if len(c) < 4:
            break
        keys = c[:-3] | (c[1:-2] << np.uint64(8)) | (c[2:-1] << np.uint64(16)) | (c[3:] << np.uint64(24))
        keys = keys[(c[1:-2] != 32) | (c[2:-1] != 32)]
        slots = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        out += np.bincount((slots % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return out


def train(examples: DataFrame, text: str = "text", lang: str = "lang", buckets: int = 1 << 15) -> LanguageModel:
    """Model from texts with a known language; n-grams are counted in the
    tasks, which return one profile a language each.  Null texts and
    languages are left out."""
    rows = examples.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("t"), F.col(lang).alias("l"))

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for t, name in zip(texts(b, "t"), b.column(1).to_pylist()):
                sums[name] = sums.get(name, 0) + profile(t, buckets)
        if sums:
            yield pa.RecordBatch.from_pydict({"l": list(sums), "counts": [v.tobytes() for v in sums.values()]})

    totals: dict[str, np.ndarray] = {}
    for r in rows.mapInArrow(count, "l string, counts binary").toLocalIterator():
        totals[r["l"]] = totals.get(r["l"], 0) + np.frombuffer(r["counts"], dtype=np.int64)
    names = tuple(sorted(totals))
    if not names:
        return LanguageModel((), np.zeros((buckets, 0)))
    counts = np.stack([totals[n] for n in names], axis=1) + 0.5
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)))


def mixture(counts: np.ndarray, model: LanguageModel, rounds: int = 30) -> dict[int, float]:
    """Shares of the languages in a text, by index; the set with the best
    penalised likelihood.  Empty for a text without n-grams."""
    at = np.flatnonzero(counts)
    if not len(at) or not model.languages:
        return {}
    n = counts[at].astype(float)
    log_p = model.log_p[at]
    log_p = log_p - log_p.max(axis=1, keepdims=True)
    p = np.exp(log_p)
    alone = n @ log_p
    chosen = [int(np.argmax(alone))]
    shares, best = np.ones(1), float(alone[chosen[0]])
    penalty = 0.02 * n.sum() + 2 * math.log(n.sum() + 1)
    while len(chosen) < len(model.languages):
        # the language that explains most where the present mix explains little
        left = p / np.maximum(p[:, chosen] @ shares, 1e-12)[:, None]
        gain = n @ np.minimum(left, 50.0)
        gain[chosen] = -1
        trial = [*chosen, int(np.argmax(gain))]
        w, q = np.append(shares * 0.8, 0.2), p[:, trial]
        for _ in range(rounds):
            mix = np.maximum(q @ w, 1e-300)
            new = w * ((n / mix) @ q) / n.sum()
            done = np.abs(new - w).max() < 1e-3
            w = new
            if done:
                break
        value = float(n @ np.log(np.maximum(q @ w, 1e-300)))
        if value - best <= penalty:
            break
        chosen, shares, best = trial, w, value
    return dict(zip(chosen, shares / shares.sum()))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds lang_pred (the largest share), score (that share) and languages
    (every language found, with its share).

    Whole texts are read.  A text that is null or has no letter is ``und``
    with score 0.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))]

    def start():
        buckets = len(model.log_p)

        def compute(batch: pa.RecordBatch):
            best, score, found = [], [], []
            for t in texts(batch, text):
                mix = mixture(profile(t, buckets), model) if t and any(map(str.isalpha, t)) else {}
                top = max(mix, key=lambda i: (mix[i], -i)) if mix else None
                best.append(UNKNOWN if top is None else model.languages[top])
                score.append(0.0 if top is None else min(1.0, float(mix[top])))
                found.append([(model.languages[i], float(s)) for i, s in mix.items()])
            return {"lang_pred": best, "score": score, "languages": found}

        return compute

    return add_columns(docs, fields, start)


def document_languages(spark: SparkSession, location: str, rows: int = 1000) -> DataFrame:
    """Language of every document, learnt from about ``rows`` documents of each language."""
    docs = table(spark, location, "documents")
    known = bounded_sample(docs.where(~held_out() & F.col("lang").isNotNull()), "doc_id", "lang", rows)
    return identify(docs.select("doc_id", "text"), train(known)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
