"""Encodes text with merge-type SentencePiece vocabularies and decodes it again.

A text's symbols merge pair by pair: an agenda holds every adjacent pair that
is in the vocabulary, the best score first and the leftmost of equals.  No
merge crosses the start of a word in such vocabularies, so each distinct word
is merged once and remembered.  Every word that enters the memory is checked
against the sentencepiece library, all new words of a batch at once.
"""

from __future__ import annotations

import os
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.llm.common import add_columns, table, worker_object

BLANK = "▁"
REMEMBERED = 330_000  # new words after which a worker forgets those it has not met since as many before
SHORT_WORD = 40       # symbols up to which a plain list is the faster agenda
SLICE = 1 << 20       # bytes of rows encoded at a time
NEVER = float("inf")


class MergeTokenizer:
    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        p = self.library
        plain = [i for i in range(p.vocab_size())
                 if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.scores = {piece: -p.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in range(p.vocab_size()) if p.is_byte(i)}
        self.pieces = {i: piece.replace(BLANK, " ").encode() for piece, i in self.ids.items()}
        self.pieces |= {i: bytes([b]) for b, i in self.bytes.items()}
        crossing = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.ids)
        self.word = re.compile("(?s).+" if crossing else " *[^ ]+| +")
        self.memory: dict[str, bytes] = {}  # word, with plain spaces, as these take less room: int32 ids
        self.older: dict[str, bytes] = {}
        self.altered: dict[str, str] = {}  # words met whose ids decode to something else

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by the agenda."""
        out = []
        for s in self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word):
            if s in self.ids:
                out.append(self.ids[s])
            elif self.bytes:
                out.extend([self.bytes[b] for b in s.encode()])
            else:
                out.append(self.library.unk_id())
        return out

    def _merge_short(self, word: str) -> list[str]:
        symbols, scores = list(word), self.scores.get
        agenda = [scores(a + b, NEVER) for a, b in zip(word, word[1:])]  # score of each symbol with the next
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            pair = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = scores(pair + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = scores(symbols[i - 1] + pair, NEVER)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        symbols = list(word)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        scores = self.scores
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in scores:
                agenda.append((scores[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue  # one side has merged otherwise meanwhile
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            before[k] = i
            if k < n and (new := pair + symbols[k]) in scores:
                heappush(agenda, (scores[new], i, new))
            h = before[i]
            if h >= 0 and (new := symbols[h] + pair) in scores:
                heappush(agenda, (scores[new], h, new))
        return [s for s in symbols if s]

    def decode(self, ids: list[int]) -> str:
        """Text of a word's ids, its leading blank included."""
        return b"".join([self.pieces.get(i, b"") for i in ids]).decode("utf-8", "replace")

    def learn(self, words: set[str]) -> int:
        """Remembers new words; returns how many the library encodes otherwise
        (its ids are the ones kept)."""
        for w in words & self.older.keys():
            self.memory[w] = self.older[w]
        words = words - self.older.keys()
        new = [w for w in words if w != " "]
        wrong = 0
        for w, theirs in zip(new, self.library.encode([w[1:] for w in new], num_threads=1)):
            ids = self.merge(w.replace(" ", BLANK))
            if ids != theirs:
                ids, wrong = theirs, wrong + 1
            self.keep(w, ids)
        if " " in words:  # the library cannot be given a lone blank: it puts one before every text
            self.keep(" ", self.merge(BLANK))
        return wrong

    def keep(self, word: str, ids: list[int]) -> None:
        self.memory[word] = array("i", ids).tobytes()
        if (text := self.decode(ids)) != word:
            self.altered[word] = text

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str], int]:
        """(int32 ids, decoded text) of each text, and the number of words corrected."""
        if len(self.memory) > REMEMBERED:
            self.older, self.memory = self.memory, {}
            self.altered = {w: t for w, t in self.altered.items() if w in self.older}
        split = [self.word.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        memory = self.memory
        wrong = self.learn({w for s in split for w in s if w not in memory})
        ids, decoded, altered = [], [], self.altered
        for text, s in zip(texts, split):
            ids.append(b"".join([memory[w] for w in s]))
            if altered.keys().isdisjoint(s):
                decoded.append(text.replace(BLANK, " "))
            else:
                decoded.append("".join([altered.get(w, w) for w in s])[1:])
        return ids, decoded, wrong


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Adds ids (the text's tokens and the end token), decoded (the text of
    these ids) and n_corrected (words whose merges the library did otherwise;
    its ids are used).

    Null texts count as empty: they get the end token alone.  ``model_file``
    must exist on every worker.
    """
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType()),
              T.StructField("n_corrected", T.LongType())]

    def start():
        tokenizer = worker_object(model_file, lambda: MergeTokenizer(model_file))  # with its memory
        end = np.array([tokenizer.library.eos_id()], dtype=np.int32).tobytes()

        def compute(batch: pa.RecordBatch):
            column = batch.column(batch.schema.get_field_index(text))
            ids, decoded, wrong = tokenizer.encode([t or "" for t in column.to_pylist()])
            ids = [x + end for x in ids]
            offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            return {"ids": pa.ListArray.from_arrays(pa.array(offsets), values),
                    "decoded": decoded, "n_corrected": [wrong] + [0] * (len(ids) - 1)}

        return compute

    return add_columns(docs, fields, start, keeps=model_file, at_once=SLICE)


def document_tokens(spark: SparkSession, location: str, model_file: str | None = None) -> DataFrame:
    """Length and digests of every document's tokens and of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = encode(table(spark, location, "documents").select("doc_id", "text"), model_file)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"), "n_corrected")
