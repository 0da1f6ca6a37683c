"""Groups spelling variants: words that are one edit away from a far commoner one.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer word's length less one.  Blocks of words, as matrices
of code points padded to one width, are compared pair by pair with that test.

One of the two, prefix or suffix, then covers half of the longer word, so only
words that share such a half meet.  A half that very many words share is dealt
to blocks of bounded size, and each pair of its blocks is a cell of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.common import drop_worker_objects, stored, table, texts

SHORTEST = 7        # code points of a word
RARE = 2            # occurrences from which on a run counts as a word
COMMONER = 10       # how many times as often a word's form occurs
DROPPED = 31        # one in so many runs loses a code point
FLUSH = 500_000     # distinct words that a task counts before it passes them on
BLOCK = 2048        # words of a half in one block
TILE = 256          # rows compared with as many others at once

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SHARED = ["longer", "side", "half"]


def thinned_runs(text: str, key: object, shortest: int = SHORTEST) -> Counter:
    """Lower-cased letter runs (in Latin-1) of ``shortest`` letters or more.

    A run whose checksum with the row's key is divisible by ``DROPPED`` loses the
    letter at the checksum's place, as a typist would drop it."""
    start = crc32(f"{'' if key is None else key}:".encode())
    # All letters looked for are in Latin-1; other characters become question marks.
    letters = text.encode("latin-1", "replace").translate(_LOWER)
    found: Counter = Counter()
    for run, n in Counter(re.findall(b"[a-z\xc0-\xff]{%d,}" % shortest, letters)).items():
        h = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if h % DROPPED == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
        if len(run) >= shortest:
            found[run] += n
    return found


def vocabulary(docs: DataFrame, text: str = "text", key: str = "doc_id", shortest: int = SHORTEST,
               rare: int = RARE) -> DataFrame:
    """(word, n) of the words that occur ``rare`` times or more in all texts."""
    def run(batches):
        drop_worker_objects()
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], type=pa.string())
            rows = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), type=pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for b in batches:
            for k, t in zip(b.column(0).to_pylist(), texts(b, "body")):
                counts.update(thinned_runs(t or "", k, shortest))
                if len(counts) >= FLUSH:
                    yield flush()
        yield flush()

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("body")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rare))


def cells(words: DataFrame) -> DataFrame:
    """Rows (cell, block, lone, longer, side, word, n), in which any two words that
    share a half meet in a cell of one block (``lone``) or of two.

    ``longer`` is the length of the longer word of the pairs looked for."""
    size = F.length("word")
    half = F.floor(F.col("longer") / 2).cast("int")
    rows = (words.withColumn("longer", F.explode(F.array(size, size + 1)))
            .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("half", F.when(F.col("side") == 0, F.left("word", half)).otherwise(F.right("word", half))))
    shared = (rows.groupBy(*_SHARED).agg(F.count("*").alias("_n")).where("_n > 1")
              .withColumn("blocks", F.ceil(F.col("_n") / BLOCK).cast("int")).drop("_n"))
    rows = (rows.join(shared, _SHARED).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pair = F.least("block", "other"), F.greatest("block", "other")
    return rows.select(F.concat_ws("/", *_SHARED, *pair).alias("cell"), "block",
                       (F.col("block") == F.col("other")).alias("lone"), "longer", "side", "word", "n")


def common_ends(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``left`` with every row of
    ``right``: matrices of equal width, padded with different values."""
    alike = np.ones((len(left), len(right)), dtype=bool)
    length = np.zeros(alike.shape, dtype=np.int32)
    for a, b in zip(left.T, right.T):
        alike &= a[:, None] == b[None, :]
        if not alike.any():
            break
        length += alike
    return length


class CodePoints:
    """Words as two matrices of code points, from their beginnings and from their ends."""

    def __init__(self, words: list[str], pad: int, width: int):
        self.sizes = np.array([len(w) for w in words])
        self.sides = []
        for step in (1, -1):
            rows = "".join([w[::step].ljust(width, chr(pad)) for w in words]).encode("latin-1")
            self.sides.append(np.frombuffer(rows, dtype=np.uint8).reshape(len(words), width))


def single_edits(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of the words that are one inserted, deleted or replaced code
    point apart, and the length of their common prefix."""
    width = max(map(len, left + right))
    a, b = CodePoints(left, 0, width), CodePoints(right, 1, width)
    prefix, suffix = (common_ends(x, y) for x, y in zip(a.sides, b.sides))
    longer = np.maximum(a.sizes[:, None], b.sizes)
    i, j = np.nonzero((prefix + suffix >= longer - 1) & (prefix < longer)
                      & (np.abs(a.sizes[:, None] - b.sizes) <= 1))
    return i, j, prefix[i, j]


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Near words of whole cells, whose rows stand together."""
    words = rows["word"].to_pylist()
    cell = rows["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
    block, longer, side = (rows[c].to_numpy() for c in ("block", "longer", "side"))
    lone = rows["lone"].to_numpy(zero_copy_only=False)
    sizes = np.array([len(w) for w in words])
    starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    ends, at = [0], 0
    while at < len(words):  # tiles end where a cell does, if that cell fits in
        start = starts[np.searchsorted(starts, at + TILE, "right") - 1] if at + TILE < len(words) else len(words)
        at = start if start > at else at + TILE
        ends.append(int(at))
    found = []
    for t, (a, a_end) in enumerate(zip(ends, ends[1:])):
        for b, b_end in zip(ends[t:], ends[t + 1:]):
            if b > a and cell[b] != cell[a_end - 1]:
                break
            x, y, prefix = single_edits(words[a:a_end], words[b:b_end])
            x, y = x + a, y + b
            keep = ((x < y) & (cell[x] == cell[y]) & (lone[x] | (block[x] != block[y]))
                    & (np.maximum(sizes[x], sizes[y]) == longer[x])
                    & ((side[x] == 0) | (prefix < longer[x] // 2)))  # else the words also meet by their prefix
            found.append((x[keep], y[keep]))
    x, y = (np.concatenate(side) for side in zip(*found))
    one, other = pa.array(np.concatenate([x, y])), pa.array(np.concatenate([y, x]))
    columns = rows["word"].take(one), rows["word"].take(other), rows["n"].take(other)
    return pa.RecordBatch.from_arrays([c.combine_chunks() for c in columns], ["word", "other", "other_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words one edit apart, once from each side."""
    def run(batches):
        drop_worker_objects()
        waiting = None
        for b in batches:
            rows = pa.Table.from_batches([b])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            # The last cell may go on in the next batch.
            whole = pc.index(waiting["cell"], waiting["cell"][-1]).as_py()
            if whole:
                yield _compare(waiting.slice(0, whole).combine_chunks())
                waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield _compare(waiting.combine_chunks())

    return (cells(words).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "word string, other string, other_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead in the end.

    A form is far commoner than its word, so chains are short; each round
    halves them."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("at"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, F.col("root") == F.col("at"), "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "forms")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        steps = longer.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    ``form`` is the commonest word one edit away, if it occurs ten times as often
    (of equals the first in code-point order), ``root`` the form that forms lead
    to.  Null and empty texts have no words; very long texts and words are
    compared whole; repeated rows count each time; other columns are ignored.
    """
    words = stored(vocabulary(docs, text, key), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.n")).alias("form_n"))
    near = stored(words.join(near, "word", "left"), "near")
    is_form = F.coalesce(F.col("form_n") >= COMMONER * F.col("n"), F.lit(False))
    near = near.withColumns({c: F.when(is_form, F.col(c)) for c in ("form", "form_n")})
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def document_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(table(spark, location, "documents"))
