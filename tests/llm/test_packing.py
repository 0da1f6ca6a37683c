import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftwise.llm import packing

from .rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")]


def pieces_by_document(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["doc_id"]].append((r["start"], r["ids"]))
    return {k: np.frombuffer(b"".join(ids for _, ids in sorted(v)), dtype="<u4").tolist() for k, v in found.items()}


def check_windows(rows, contexts):
    windows = defaultdict(list)
    for r in rows:
        windows[r["sequence_id"]].append(r)
    for parts in windows.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == [sum(p["length"] for p in parts[:i]) for i in range(len(parts))]
        assert len({(r["context"], r["step"]) for r in parts}) == 1
        assert all(len(r["ids"]) == 4 * r["length"] > 0 for r in parts)
    full = [sum(r["length"] for r in parts) == parts[0]["context"] for parts in windows.values()]
    assert all(parts[0]["context"] in contexts for parts in windows.values())
    return full.count(False)


def test_ids_equal_the_library(files):
    own, library = packing.ByteTokenizer(*files), Tokenizer.from_file(files[0])
    r = random.Random(7)
    parts = ["a", "Zé", " ", "  ", "\n", "\t", "\x1c", "\xa0", "!", "12", "½", "中", "🙂", "'s", "<|endoftext|>", "\0"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(3000)]
    texts += ["", " " * 1_000_000 + "a", "x" * 50_000]
    for text, theirs in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == theirs.ids


def test_documents_are_packed_whole(spark, files):
    library = Tokenizer.from_file(files[0])
    docs = odd_documents(spark)
    rows = packing.pack(docs, *files).collect()
    whole = pieces_by_document(rows)
    for d in docs.collect():
        assert whole[d["doc_id"]] == library.encode(d["text"] or "", add_special_tokens=False).ids + [1]
    assert check_windows(rows, packing.CONTEXTS) <= 1
    assert packing.pack(no_documents(spark), *files).count() == 0


def test_repeated_rows_and_other_contexts(spark, files):
    docs = spark.createDataFrame([(1, "one two three " * 9)] * 30 + [(None, "null key")], "doc_id int, text string")
    rows = packing.pack(docs.repartition(3), *files, contexts=(64, 16), step_tokens=100).collect()
    assert check_windows(rows, (16, 64)) <= 1
    tokens = 30 * rows[0]["doc_tokens"] if rows[0]["doc_id"] else None
    assert tokens is None or sum(r["length"] for r in rows if r["doc_id"] == 1) == tokens
    per_step = defaultdict(set)  # steps have equally many windows of a context, give or take one
    for r in rows:
        per_step[r["context"], r["step"]].add(r["sequence_id"])
    for context in (16, 64):
        sizes = [len(per_step[context, s]) for s in range(max(r["step"] for r in rows) + 1)]
        assert max(sizes) - min(sizes) <= 1


def test_gaps_are_filled_with_the_longest_piece_that_fits():
    waiting = [(90, 0, 0), (30, 1, 0), (9, 2, 0), (8, 3, 0), (40, 4, 0)]
    windows = list(packing.fill_windows(waiting, (50, 100)))
    assert windows == [(100, [(90, 0, 0), (9, 2, 0), (1, 3, 0)], 0), (50, [(40, 4, 0), (7, 3, 1), (3, 1, 0)], 0),
                       (50, [(27, 1, 3)], 23)]
    assert [(c, sum(p[0] for p in w)) for c, w in packing.cut_to_contexts([(70, 0, 0), (19, 1, 0)], (16, 64))] == [
        (64, 64), (16, 16), (16, 9)]
