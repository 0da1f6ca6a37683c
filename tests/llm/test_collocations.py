import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shiftwise.llm import collocations

from .rows import no_documents, odd_documents


def plain_collocations(rows, max_words, min_count):
    """(language, phrase, a, l, r, n, score) of made-up rows (text, lang), counted one by one."""
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    found = set()
    for lang, c in counts.items():
        phrases = {p: n for p, n in c.items() if len(p) > 1 and n >= min_count}
        for p, a in phrases.items():
            if any(len(q) > len(p) and 2 * n >= a and f" {' '.join(p)} " in f" {' '.join(q)} " for q, n in phrases.items()):
                continue
            score, cut = min((a * a * 1_000_000 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            found.add((lang, " ".join(p), a, c[p[:cut]], c[p[cut:]], words_of[lang], score))
    return found


def test_phrases_equal_a_plain_count(spark):
    r = random.Random(11)
    parts = ["new", "york", "City", "the", "of", "é", "-", "\x1c", "a", "\t", ".", ",", "\n", "  "]
    rows = [(" ".join(r.choices(parts, weights=[9, 9, 7] + [2] * 11, k=r.randrange(80))), r.choice(["en", "fr", None]))
            for _ in range(300)] + [(None, "en"), ("", None), ("new york city " * 3000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for max_words, min_count in ((3, 10), (4, 3), (2, 1)):
        found = collocations.collocations(docs, max_words=max_words, min_count=min_count).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == plain_collocations(rows, max_words, min_count)


def test_small_blocks_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([("one two three four. " * 5, "en"), ("one two five " * 9, "de")] * 9,
                                 "text string, lang string").coalesce(1)
    whole = set(collocations.collocations(docs).collect())
    run = collocations.occurrences
    monkeypatch.setattr(collocations, "BLOCK", 7)
    assert run(docs).count() > 2
    assert set(collocations.collocations(docs).collect()) == whole != set()


def test_odd_documents(spark):
    docs = odd_documents(spark)
    found = set(map(tuple, collocations.collocations(docs).collect()))
    assert found == plain_collocations([(d["text"], d["lang"]) for d in docs.collect()], 3, 10)
    assert collocations.collocations(no_documents(spark)).count() == 0


def test_phrases_that_share_a_key_stay_apart():
    block = collocations.Block.__new__(collocations.Block)
    block.words, block.vocabulary = np.array([0, 1, 2, 1, 0, 1]), pa.array(["a", "b", "c"])
    for numbers, expected in (([0, 1, 0], {"a b": 2, "c b": 1}), ([0, 0, 0], {"a b": 2, "c b": 1})):
        phrases, counts = block.phrases(np.array([0, 2, 4]), np.array(numbers), 2)
        assert dict(zip(phrases.to_pylist(), counts.tolist())) == expected
