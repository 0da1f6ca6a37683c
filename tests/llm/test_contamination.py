import random
import re

from shiftwise.llm import contamination as c

from .rows import no_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text, items, window=10):
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, t in items:
        own = WORD.findall((t or "").translate(LOWER))
        for k in range(max(1, len(own) - window + 1) if own else 0):
            part = own[k:k + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_search_equals_plain_comparison(spark, monkeypatch):
    r = random.Random(2)
    make = lambda n: "".join(r.choice(["a", "B", "é ", "1", " ", "-", "ab ", ". "]) for _ in range(n))
    items = [(str(i), make(r.choice([3, 20, 60, 90]))) for i in range(30)] + [("100", None), ("101", "--"), ("102", "a")]
    texts = [make(40) + " " + (r.choice(items)[1] or "") + " " + make(40) for _ in range(150)] + [None, "", "A"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (1 << 20, 400):  # one pass, and several
        monkeypatch.setattr(c, "BLOCK_BYTES", block)
        for row in c.find_benchmark(docs, benchmark).collect():
            hits = sum(s["end"] - s["first"] for s in row["hit_spans"])
            assert (row["n_words"], hits, row["items"]) == plain(row["text"], items), repr(row["text"])


def test_odd_documents_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "word"), (None, "###"), (None, "end")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in c.find_benchmark(odd_documents(spark), benchmark).collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["items"] == []
    assert rows[3]["items"] == rows[4]["items"] == ["1"]
    assert rows[5]["items"] == [] and len(rows[5]["hit_spans"]) == 1  # an item without an id
    assert c.find_benchmark(no_documents(spark), benchmark).count() == 0
    assert all(not r["hit_spans"] for r in c.find_benchmark(odd_documents(spark), benchmark.limit(0)).collect())
