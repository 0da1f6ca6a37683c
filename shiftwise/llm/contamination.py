"""Finds benchmark text in documents with a Wu-Manber search.

Benchmark items are cut into windows of consecutive words; a document word is
hit if it lies in an occurrence of a window.  The search looks at a short
block of bytes at a time: a shift table tells how far it may jump without
missing a window, a bucket per final block names the windows that may end
there, and a direct comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.llm.common import add_columns, stored, table, texts

WINDOW = 10            # words
BLOCK_BYTES = 16 << 20  # benchmark text searched for in one pass over the documents

# Digits, letters and everything beyond ASCII belong to words; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))

SPANS = T.StructField("hit_spans", T.ArrayType(T.StructType([
    T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])))
FIELDS = [T.StructField("n_words", T.LongType()), SPANS, T.StructField("items", T.ArrayType(T.StringType()))]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class WindowSearch:
    """Search for byte strings of similar length (at least half the longest)."""

    def __init__(self, windows: dict[bytes, tuple[int, frozenset]]):
        self.least = min(map(len, windows))
        self.block = max(1, min(8, self.least // 2))
        self.jump = self.least - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for w, found in windows.items():
            head = w[:self.least]
            for end in range(self.block, self.least + 1):
                b = head[end - self.block:end]
                self.shift[b] = min(self.shift.get(b, self.jump), self.least - end)
            self.buckets[head[-self.block:]][head].append((w, *found))

    def find(self, text: bytes):
        """(start byte, words in the window, items) of every occurrence, in order."""
        shift, jump, block, least = self.shift.get, self.jump, self.block, self.least
        end, last = least, len(text)
        while end <= last:
            step = shift(text[end - block:end], jump)
            if step:
                end += step
                continue
            start = end - least
            for w, n, items in self.buckets[text[end - block:end]].get(text[start:end], ()):
                if text.startswith(w, start):
                    yield start, n, items
            end += 1


def build(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """Searches for the windows of (item_id, text), one for each class of length."""
    found: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            found.setdefault(b" " + b" ".join(part) + b" ", (len(part), set()))[1].add(item)
    classes: dict[int, dict] = defaultdict(dict)
    for w, (n, ids) in found.items():
        classes[len(w).bit_length()][w] = (n, frozenset(i for i in ids if i is not None))
    return [WindowSearch(c) for _, c in sorted(classes.items())]


def search(searches: list[WindowSearch], text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(words, hit word spans, items found) of one text."""
    w = words(text)
    line = b" " + b" ".join(w) + b" "
    spans, items = [], set()
    for s in searches:
        at = before = 0
        for start, n, ids in s.find(line):
            before += line.count(b" ", at, start)
            at = start
            spans.append((before, before + n))
            items |= ids
    return len(w), merge(spans), items


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Adds n_words, hit_spans (hit words, as ranges from 0) and items (ids of
    the items found, sorted as strings).

    The benchmark is searched for in blocks of bounded size, each with its own
    pass over the documents, so it may be of any size.  An item of fewer than
    ``window`` words is one window; null and wordless items and documents
    match nothing.  An item without an id marks words but isn't listed.
    """
    source = benchmark.select(F.col(item).cast("string").alias("i"), F.col(item_text).alias("t")).where("t is not null")
    size = source.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        part = source.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == k).collect()
        found = build([(r["i"], r["t"]) for r in part], window)
        docs = _search_block(docs if k == 0 else stored(docs, "hits"), found, text, first=k == 0)
    return docs


def _search_block(docs: DataFrame, searches: list[WindowSearch], text: str, first: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast([(s.least, s.block, s.jump, s.shift,
                                                        {k: dict(v) for k, v in s.buckets.items()})
                                                       for s in searches])

    def start():
        ready = []
        for least, block, jump, shift, buckets in shared.value:
            s = WindowSearch.__new__(WindowSearch)
            s.least, s.block, s.jump, s.shift, s.buckets = least, block, jump, shift, buckets
            ready.append(s)

        def compute(batch: pa.RecordBatch):
            out = {f.name: [] for f in FIELDS}
            earlier = None if first else list(zip(batch.column("hit_spans").to_pylist(),
                                                  batch.column("items").to_pylist()))
            for row, t in enumerate(texts(batch, text)):
                n, spans, items = search(ready, t)
                if earlier:
                    spans = merge(spans + [(s["first"], s["end"]) for s in earlier[row][0]])
                    items |= set(earlier[row][1])
                out["n_words"].append(n)
                out["hit_spans"].append([{"first": a, "end": b} for a, b in spans])
                out["items"].append(sorted(items))
            return out

        return compute

    return add_columns(docs, FIELDS, start)


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words and items of the benchmark found in each document."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    found = find_benchmark(docs, table(spark, location, "benchmark"))
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))
