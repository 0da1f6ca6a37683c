import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from shiftwise.llm import common, tokens

from .rows import no_documents, odd_documents


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_equal_the_library():
    own, library = tokens.MergeTokenizer(model_file()), sentencepiece.SentencePieceProcessor(model_file=model_file())
    r = random.Random(3)
    parts = ["a", "the", " ", "   ", "▁", "é", "\n", "中", "🙂", "\0", "<s>", "<0x41>", "‍", "Å", "１", "ing", "x" * 50]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(5000)] + ["", " ", "a "]
    ids, decoded, corrected = own.encode(texts)
    theirs = library.encode(texts)
    assert [np.frombuffer(i, np.int32).tolist() for i in ids] == theirs
    assert decoded == library.decode(theirs) and corrected == 0


def test_short_and_long_agenda_agree():
    own, r = tokens.MergeTokenizer(model_file()), random.Random(5)
    for _ in range(2000):
        word = "▁" + "".join(r.choice("thea nd▁é") for _ in range(r.randrange(60)))
        assert own._merge_short(word) == own._merge_long(word)


def test_odd_documents(spark):
    rows = {r["doc_id"]: r for r in tokens.encode(odd_documents(spark), model_file()).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    for r in rows.values():
        assert r["ids"] == library.encode(r["text"] or "", add_eos=True)
        assert r["decoded"] == (r["text"] or "")
    assert tokens.encode(no_documents(spark), model_file()).count() == 0


def test_large_batches_are_encoded_in_parts():
    """Made-up rows of 1 KB: no part is much larger than asked, and no row is lost."""
    batch = pa.RecordBatch.from_pydict({"text": [f"{i:01000}" for i in range(1000)]})
    parts = list(common.parts(batch, 100_000))
    assert max(p.nbytes for p in parts) < 110_000 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert list(common.parts(batch.slice(0, 0), 100_000)) == list(common.parts(batch.slice(0, 0), None)) == []
