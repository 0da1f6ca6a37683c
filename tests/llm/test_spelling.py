import random
import re
from collections import Counter
from zlib import crc32

from shiftwise.llm import spelling

from .rows import no_documents, odd_documents


def one_edit(a: str, b: str) -> bool:
    """Whether b comes from a by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:i] + b[i + 1:] for i in range(len(b))}
    return a != b and (a in cut if len(a) < len(b) else any(
        a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(b))))


def plain_words(rows):
    found = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{key}:{run}".encode())
            found[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def plain_variants(words):
    near = {w: sorted((x for x in words if one_edit(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: x[0] for w, x in near.items() if x and words[x[0]] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_equal_a_plain_comparison(spark, monkeypatch):
    r = random.Random(13)
    bases = ["Algorithm", "receive", "séparément", "ÉCLAIRAGE", "abababab", "aaaaaaaa", "straße×y"]

    def typo(w):
        for _ in range(r.choice([0, 0, 0, 1, 1, 2])):
            i = r.randrange(len(w))
            w = r.choice([w[:i] + w[i + 1:], w[:i] + r.choice("abé") + w[i:], w[:i] + r.choice("abé") + w[i + 1:]])
        return w

    # Made-up misspellings; the first words are far commoner than the others.
    rows = [(i, " ".join(typo(r.choice(bases[:1 + i % 7])) for _ in range(40)) + ", 中 receive1receive") for i in range(150)]
    rows += [(900, "algorithm " * 4000), (901, "algorith " * 300), (902, "algorit " * 20)]
    # More words share this half than are compared at once.
    rows += [(1000 + i, " ".join("prefix" + a + b + c for a in "abcdefg" for b in "abcdefg" for c in "abcdefg")) for i in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(4)
    words = plain_words(rows)
    expected = plain_variants(words)
    assert len(expected) > 300 and any(x[1] not in (None, x[2]) for x in expected)
    for block in (spelling.BLOCK, 50):  # small blocks: every pair of blocks has its cell
        monkeypatch.setattr(spelling, "BLOCK", block)
        found = spelling.spelling_variants(docs).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_single_edits_in_matrices():
    r = random.Random(17)
    words = sorted({"".join(r.choice("abé") for _ in range(r.randrange(1, 7))) for _ in range(300)})
    i, j, _ = spelling.single_edits(words[:150], words[100:])
    assert set(zip(i, j)) == {(a, b) for a, x in enumerate(words[:150]) for b, y in enumerate(words[100:]) if one_edit(x, y)}


def test_odd_documents(spark):
    docs = odd_documents(spark).unionByName(odd_documents(spark))  # rows twice, a run of 50,000 letters among them
    expected = plain_variants(plain_words([(d["doc_id"], d["text"]) for d in docs.collect()]))
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == expected
    assert spelling.spelling_variants(no_documents(spark)).count() == 0
