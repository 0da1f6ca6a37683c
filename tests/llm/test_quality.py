import random

from pyspark.sql import functions as F

from shiftwise.llm import quality, rules

from .rows import no_documents, odd_documents, sentences

GOOD = "the river runs past old mills and quiet farms while people walk along its banks every morning"
CODE = "if|x <y> &z #define value* return% while for| <int> &ref #include size* next% else do| <char> &buf list* free%"
BAD = "BUY!! NOW### $$$ click|here FREE%%% WIN&&& *** cash!! deal###"


def labelled(spark, seed):
    rows = [(t, 1) for t in sentences(120, GOOD, seed)] + [(t, 0) for t in sentences(120, BAD, seed)]
    return spark.createDataFrame([*rows, (None, 1), ("no label", None)], "text string, label int")


def test_unseen_texts_are_told_apart(spark):
    model = quality.train(labelled(spark, 1))
    scored = quality.score(labelled(spark, 2).where("text is not null and label is not null"), model)
    right = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.95


def test_long_texts_are_judged_whole(spark):
    model = quality.train(labelled(spark, 1))
    good, bad = (" ".join(sentences(6000, words, 5)) for words in (GOOD, BAD))
    half = len(good) // 2
    rows = [("good", good), ("bad", bad), ("bad end", good[:half // 4] + bad[:half])]
    found = {r["name"]: r["predicted"] for r in quality.score(
        spark.createDataFrame(rows, "name string, text string"), model).collect()}
    assert found == {"good": 1, "bad": 0, "bad end": 0}


def test_odd_texts_score_between_0_and_1(spark):
    model = quality.train(labelled(spark, 1), good_share=0.9)
    rows = quality.score(odd_documents(spark), model).collect()
    assert len(rows) == 10 and all(0 <= r["score"] <= 1 for r in rows)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[0]["score"] == by_id[1]["score"]  # null like empty
    assert abs(by_id[0]["score"] - 0.9) < 1e-6 and by_id[0]["predicted"] == 1
    assert by_id[0]["kept"] == "k"
    assert quality.score(no_documents(spark), model).count() == 0


def test_one_kind_of_example_gives_its_share(spark):
    only_good = labelled(spark, 1).where("label = 1")
    assert quality.train(only_good).weight == 0.0
    assert quality.train(only_good.limit(0)).prior == 0.0


def measures(text):
    """The five counts, the plain way."""
    words = [w for w in (text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counted = {w: windows.count(w) for w in set(windows)}
    repeated = {i + k for i, w in enumerate(windows) if counted[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    r = random.Random(4)
    texts = ["".join(r.choice(["a ", "b ", "é", "#", "\n", "\t", "|", "a b\n"]) for _ in range(r.randrange(60)))
             for _ in range(300)] + [None, "", " ", "a b c a b c", "    x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rules.measure(docs).collect():
        assert tuple(row)[2:] == measures(row["text"]), repr(row["text"])


def test_limits_follow_the_group(spark):
    """Symbols are usual in one source and drop a text in another."""
    prose, code = sentences(250, GOOD, 3), sentences(250, CODE, 3)
    rows = [(i, t, "en", "prose") for i, t in enumerate(prose)] + [(1000 + i, t, "en", "code") for i, t in enumerate(code)]
    rows.append((5000, code[0], "en", "prose"))
    kept = {r["doc_id"]: r["kept"] for r in rules.judge(rules.measure(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert not kept.pop(5000)
    assert sum(kept.values()) > 0.98 * len(kept)


def test_rules_on_odd_and_no_documents(spark):
    rows = rules.judge(rules.measure(odd_documents(spark))).collect()
    assert len(rows) == 10 and all(r["base_failed"] and r["kept"] is False for r in rows)
    assert rules.judge(rules.measure(no_documents(spark))).count() == 0
