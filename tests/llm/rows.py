"""Small document tables for the tests; all texts are made up."""

import random

# A column named like one that an operator adds, in other letters; such columns give way to the new ones.
SCHEMA = "doc_id long, text string, lang string, source string, Score string, kept string, IDS int"


def odd_documents(spark):
    """Null, blank, one-word, repeated, foreign and very long texts, and null columns."""
    texts = [None, "", " \n\t ", "word", "word", "Ünïcode 中文 🙂 \u0000 end", "###", "a b c d " * 20_000,
             "one line\none line\none line", "x" * 50_000]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "web", "s", "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def sentences(n: int, words: str, seed: int = 1, length: int = 60) -> list[str]:
    r = random.Random(seed)
    vocabulary = words.split()
    return [" ".join(r.choice(vocabulary) for _ in range(length)) for _ in range(n)]
