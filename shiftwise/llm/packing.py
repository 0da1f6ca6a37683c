"""Packs documents into training windows of several context lengths.

A document's full windows of the longest context stand alone.  What remains is
routed to the shortest context that holds it.  From the longest context down,
each window takes one such remainder and fills its gap with shorter ones: the
longest that fits, or a cut one where none does.  So every window is full but
the last of a task; those last ones are packed once more, together.

Windows are dealt to training steps so that each step has equally many of every
context length, and with them as many tokens and as much attention work.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shiftwise.llm.common import drop_worker_objects, stored, table, texts, worker_object

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 19   # tokens of a training step
WAITING = 1 << 22       # tokens that wait in a task for a window, 4 bytes each
TOGETHER = 256          # tasks whose last windows are packed together
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of a byte-level vocabulary, given as a tokenizers file and as ranks."""

    def __init__(self, vocabulary: str, ranks: str):
        self.library = Tokenizer.from_file(vocabulary)
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        text = text.encode("utf-8", "replace").decode()
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it cannot take very long runs of blanks
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def fill_windows(waiting: list[tuple[int, int, int]], contexts: tuple[int, ...]):
    """Yields (context, pieces, gap) from ``waiting`` pieces (length, document, start), which it uses up.

    Pieces are at most as long as the longest context.  Only the last window may have a gap."""
    waiting.sort()
    for shorter, context in sorted(zip((0, *contexts), contexts), reverse=True):
        while waiting and waiting[-1][0] > shorter:
            pieces = [waiting.pop()]
            gap = context - pieces[0][0]
            while gap and waiting:
                fits = bisect_left(waiting, (gap + 1,))
                if fits:
                    piece = waiting.pop(fits - 1)
                else:
                    length, document, start = waiting.pop(0)
                    piece = (gap, document, start)
                    insort(waiting, (length - gap, document, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            yield context, pieces, gap


def cut_to_contexts(pieces: list[tuple[int, int, int]], contexts: tuple[int, ...]):
    """Yields (context, pieces) of full windows, and of one with padding at the end."""
    left = sum(p[0] for p in pieces)
    pieces = pieces[::-1]
    while left:
        context = next((c for c in reversed(contexts) if c <= left), contexts[0])
        window, room = [], min(context, left)
        left -= room
        while room:
            length, document, start = pieces.pop()
            taken = min(length, room)
            window.append((taken, document, start))
            if taken < length:
                pieces.append((length - taken, document, start + taken))
            room -= taken
        yield context, window


class _Packer:
    """Windows of one task, as rows."""

    def __init__(self, task: int, contexts: tuple[int, ...], schema: pa.Schema):
        self.task, self.contexts, self.schema = task, contexts, schema
        self.documents: dict[int, tuple] = {}  # number: (key, ids, first id held, tokens)
        self.waiting: list[tuple[int, int, int]] = []
        self.held = self.sequences = self.seen = 0
        self.ordinals = dict.fromkeys(contexts, 0)
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray, first: int, tokens: int) -> None:
        """Takes ids ``first`` and on of a document of ``tokens`` ids."""
        number, longest = self.seen, self.contexts[-1]
        self.seen += 1
        self.documents[number] = key, ids, first, tokens
        rest = first + len(ids) - len(ids) % longest
        for start in range(first, rest, longest):
            self.window(longest, [(longest, number, start)])
        if rest < first + len(ids):
            self.documents[number] = key, ids[rest - first:].copy(), rest, tokens
            self.waiting.append((first + len(ids) - rest, number, rest))
            self.held += first + len(ids) - rest
        else:
            del self.documents[number]

    def row(self, piece: tuple[int, int, int], sequence, offset, context, ordinal) -> None:
        length, number, start = piece
        key, ids, first, tokens = self.documents[number]
        self.rows.append((key, start, length, ids[start - first:start - first + length].tobytes(), tokens,
                          sequence, offset, context, self.task, ordinal))

    def window(self, context: int, pieces: list[tuple[int, int, int]]) -> None:
        offset = 0
        for piece in pieces:
            self.row(piece, (self.task << 32) | self.sequences, offset, context, self.ordinals[context])
            offset += piece[0]
        self.sequences += 1
        self.ordinals[context] += 1

    def pack(self) -> list[tuple[int, int, int]]:
        """Packs what waits; returns the pieces of the window left with a gap."""
        rest = []
        for context, pieces, gap in fill_windows(self.waiting, self.contexts):
            if gap:
                rest = pieces
            else:
                self.window(context, pieces)
        self.documents = {n: self.documents[n] for _, n, _ in rest}
        self.held = sum(p[0] for p in rest)
        return rest

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(self.schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, self.schema)],
                                          schema=self.schema)


def pack(docs: DataFrame, vocabulary: str, ranks: str, text: str = "text", key: str = "doc_id",
         contexts: tuple[int, ...] = CONTEXTS, end_id: int = 1, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: the key, start, length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id, offset, context
    (the window's length) and step.

    Each document is its ids and ``end_id``; null and empty texts are the end id
    alone.  Every id lies in exactly one piece.  Very long texts fill windows of
    their own.  Repeated rows are packed each for itself, other columns are left
    out, and an empty table has no pieces.  The files must exist on every worker.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)] + T.StructType.fromDDL(
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, "
        "task long, ordinal long").fields)
    contexts = tuple(sorted(contexts))

    def run(batches):
        drop_worker_objects(vocabulary)
        tokenizer = worker_object(vocabulary, lambda: ByteTokenizer(vocabulary, ranks))
        packer = _Packer(TaskContext.get().partitionId(), contexts, to_arrow_schema(schema))
        for b in batches:
            for k, t in zip(b.column(0), texts(b, text)):
                ids = np.append(tokenizer.encode(t or ""), np.uint32(end_id)).astype("<u4")
                packer.add(k.as_py(), ids, 0, len(ids))
                if packer.held >= WAITING:
                    packer.waiting = packer.pack()
                if len(packer.rows) >= 4096:
                    yield packer.batch()
        for piece in packer.pack():
            packer.row(piece, None, None, None, None)
        yield packer.batch()

    def finish(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        packer = _Packer((1 << 30) + group[0].as_py(), contexts, to_arrow_schema(schema))
        for r in rows.to_pylist():
            packer.add(r[key], np.frombuffer(r["ids"], dtype="<u4"), r["start"], r["doc_tokens"])
        for context, pieces in cut_to_contexts(packer.pack(), contexts):
            packer.window(context, pieces)
        return pa.Table.from_batches([packer.batch()])

    first = stored(docs.select(key, text).mapInArrow(run, schema), "windows")
    last = stored(first.where("sequence_id is null").groupBy(F.floor(F.col("task") / TOGETHER))
                  .applyInArrow(finish, schema), "last-windows")
    pieces = first.where("sequence_id is not null").unionByName(last)

    # One row per task and context: its windows are numbered after those of the tasks before.
    windows = (pieces.where("offset = 0").groupBy("task", "context").agg(F.count("*").alias("n"))
               .withColumn("before", F.sum("n").over(Window.partitionBy("context").orderBy("task")) - F.col("n")))
    total = windows.agg(F.sum(F.col("n") * F.col("context"))).first()[0] or 0
    steps = max(1, round(total / step_tokens))
    return (pieces.join(F.broadcast(windows.drop("n")), ["task", "context"])
            .withColumn("step", (F.col("before") + F.col("ordinal")) % steps)
            .select(key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"))


def packed_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in windows of up to 2,048 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack(table(spark, location, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                  os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step")
