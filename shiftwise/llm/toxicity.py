"""Toxicity by a chain of linear classifiers.

Each category has a logistic model over the words and word beginnings of a text.  The models form
a chain: a later one also sees the probabilities of the earlier categories.
In training these come from models that did not see the text (out-of-fold),
so that a later model learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.llm.common import add_columns, bounded_sample, held_out, table, texts

WORD = re.compile(r"[^\W\d_]+")
FLAGGED = 0.5  # lowest probability that flags a text
STEMS = (3, 4, 5, 6, 7)  # letters of word beginnings that count as inputs, for inflected and compound terms

# Terms that tell the kinds of abuse apart among texts labelled toxic.
KINDS = {
    "insult": ("idiot", "moron", "loser", "clown", "scum", "stupid"),
    "contempt": ("worthless", "pathetic", "disgusting", "trash"),
}


@dataclass(frozen=True)
class ToxicityChain:
    categories: tuple[str, ...]
    words: dict[str, int]
    weights: tuple[np.ndarray, ...]  # per category: words, earlier categories, constant


def word_set(text: str) -> set[str]:
    """The text's words, and their beginnings marked with a hyphen."""
    words = set(WORD.findall(text.lower()))
    out = set(words)
    for n in STEMS:
        out.update([w[:n] + "-" for w in words if len(w) > n])
    return out


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last column is the constant."""
    w = np.zeros(x.shape[1])
    if y.min() == y.max():
        w[-1] = 6.0 if y[0] else -6.0
        return w
    v = np.ones(x.shape[1])
    for _ in range(20):  # largest curvature
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (0.25 * np.linalg.norm(x.T @ (x @ v)) + ridge)
    pull = np.full(x.shape[1], ridge)
    pull[-1] = 0.0
    ahead = w
    for k in range(steps):
        new = ahead - rate * (x.T @ (_sigmoid(x @ ahead) - y) + pull * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def train(examples: DataFrame, categories: list[str], text: str = "text", words: int = 400,
          folds: int = 3) -> ToxicityChain:
    """Chain over 0/1 columns ``categories``, in their order.

    The rows are collected, so pass a bounded sample.  Its ``words`` most
    telling words become inputs.  Null texts count as empty, null labels as 0.
    """
    rows = examples.select(F.coalesce(F.col(text), F.lit("")).alias("t"),
                           *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"c{i}")
                             for i, c in enumerate(categories)]).orderBy(F.xxhash64("t"), "t").collect()
    if not rows:
        return ToxicityChain(tuple(categories), {}, tuple(np.append(np.zeros(i), -6.0)
                                                          for i in range(len(categories))))
    labels = np.array([[r[f"c{i}"] for i in range(len(categories))] for r in rows], dtype=float)
    chosen = _telling([r["t"] for r in rows], labels.max(axis=1), words)
    x = np.zeros((len(rows), len(chosen)))
    for i, r in enumerate(rows):
        x[i, [chosen[w] for w in word_set(r["t"]) if w in chosen]] = 1.0
    fold = np.arange(len(rows)) % folds
    one, earlier, weights = np.ones((len(rows), 1)), np.zeros((len(rows), 0)), []
    for c in range(len(categories)):
        inputs = np.hstack([x, earlier, one])
        unseen = np.zeros(len(rows))
        for k in range(folds):
            train_on = fold != k
            if train_on.any():
                unseen[~train_on] = _sigmoid(inputs[~train_on] @ _fit(inputs[train_on], labels[train_on, c]))
        weights.append(_fit(inputs, labels[:, c]))
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityChain(tuple(categories), chosen, tuple(weights))


def _telling(examples: list[str], toxic: np.ndarray, words: int) -> dict[str, int]:
    """Words whose presence differs most between toxic and other texts."""
    inside, outside = Counter(), Counter()
    for t, y in zip(examples, toxic):
        (inside if y else outside).update(word_set(t))
    n1, n0 = max(1.0, toxic.sum()), max(1.0, len(examples) - toxic.sum())

    def weight(w: str) -> float:
        a, b = inside[w], outside[w]
        p = (a + b) / (n1 + n0)
        return abs(a / n1 - b / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0) + 1e-9)

    often = [w for w in inside.keys() | outside.keys() if inside[w] + outside[w] >= 5]
    return {w: i for i, w in enumerate(sorted(often, key=lambda w: (-weight(w), w))[:words])}


def score(docs: DataFrame, chain: ToxicityChain, text: str = "text", flagged: float = FLAGGED) -> DataFrame:
    """Adds a probability per category (p_<category>) and ``toxic`` (1 if the
    last category's probability reaches ``flagged``).

    Whole texts are read.  Null and empty texts hold no words and get the
    chain's constant.
    """
    fields = [*[T.StructField(f"p_{c}", T.DoubleType()) for c in chain.categories],
              T.StructField("toxic", T.IntegerType())]

    def start():
        index, n = chain.words, len(chain.words)

        def compute(batch: pa.RecordBatch):
            out = {f.name: [] for f in fields}
            for t in texts(batch, text):
                at = [index[w] for w in word_set(t or "") if w in index]
                earlier: list[float] = []
                for c, w in zip(chain.categories, chain.weights):
                    z = w[at].sum() + w[n:-1] @ np.array(earlier) + w[-1]
                    earlier.append(float(_sigmoid(z)))
                    out[f"p_{c}"].append(earlier[-1])
                out["toxic"].append(int(earlier[-1] >= flagged))
            return out

        return compute

    return add_columns(docs, fields, start)


def labelled_kinds(spark: SparkSession, location: str, rows: int) -> DataFrame:
    """About ``rows`` labelled training texts of either toxic label, with a 0/1 column per kind of abuse.

    The sampled ids are few whatever the size of the tables and are broadcast.
    """
    ids = table(spark, location, "labels").where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    found = (table(spark, location, "documents").select("doc_id", "text")
             .join(F.broadcast(bounded_sample(ids, "doc_id", "toxic", rows)), "doc_id"))
    return found.select("text", "toxic", *[
        ((F.col("toxic") == 1) & F.lower("text").rlike(r"\b(" + "|".join(terms) + r")\b")).cast("int").alias(kind)
        for kind, terms in KINDS.items()])


def document_toxicity(spark: SparkSession, location: str, rows: int = 1500) -> DataFrame:
    """Toxicity of every document, kinds of abuse first, then the overall label."""
    chain = train(labelled_kinds(spark, location, rows), [*KINDS, "toxic"])
    docs = table(spark, location, "documents").select("doc_id", "text")
    return score(docs, chain).drop("text").withColumn("held_out", held_out())
