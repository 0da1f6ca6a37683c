from pyspark.sql import functions as F

from shiftwise.llm import language, toxicity, urls

from .rows import no_documents, odd_documents, sentences

PLAIN = "people walk by the river and talk about the weather on a quiet morning in spring"


def abuse(spark, seed):
    """Made-up texts; 'grolk' and 'snarp' stand for terms of abuse."""
    rows = []
    for i, t in enumerate(sentences(300, PLAIN, seed)):
        kind = i % 3
        rows.append((t + (" you grolk" if kind == 1 else " total snarps" if kind == 2 else ""),
                     int(kind == 1), int(kind == 2), int(kind > 0)))
    return spark.createDataFrame(rows, "text string, insult int, contempt int, toxic int")


def test_chain_tells_kinds_and_the_whole_apart(spark):
    chain = toxicity.train(abuse(spark, 1), ["insult", "contempt", "toxic"])
    seen = abuse(spark, 2).withColumnsRenamed({"toxic": "label"})
    for r in toxicity.score(seen, chain).collect():
        assert r["toxic"] == r["label"]
        assert (r["p_insult"] > 0.5) == (r["insult"] == 1) and (r["p_contempt"] > 0.5) == (r["contempt"] == 1)


def test_toxicity_of_odd_documents(spark):
    chain = toxicity.train(abuse(spark, 1), ["toxic"])
    assert [r["toxic"] for r in toxicity.score(odd_documents(spark), chain).collect()] == [0] * 10
    assert toxicity.score(no_documents(spark), chain).count() == 0
    untrained = toxicity.train(abuse(spark, 1).limit(0), ["insult", "toxic"])
    assert toxicity.score(odd_documents(spark), untrained).agg(F.max("toxic")).first()[0] == 0


ENGLISH = "the and of that with which from where they this would there were been people through"
GERMAN = "der und nicht schon auch wird eine durch zwischen über können müssen größer werden straße"


def known_languages(spark):
    rows = [(t, "en") for t in sentences(40, ENGLISH)] + [(t, "de") for t in sentences(40, GERMAN)]
    return spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string")


def test_single_and_mixed_languages(spark):
    model = language.train(known_languages(spark))
    english, german = sentences(1, ENGLISH, 9, 300)[0], sentences(1, GERMAN, 9, 100)[0]
    docs = spark.createDataFrame([(1, english), (2, german), (3, english + " " + german)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert (rows[1]["lang_pred"], rows[2]["lang_pred"], rows[3]["lang_pred"]) == ("en", "de", "en")
    assert set(rows[1]["languages"]) == {"en"} and set(rows[2]["languages"]) == {"de"}
    assert set(rows[3]["languages"]) == {"en", "de"} and 0.5 < rows[3]["score"] < 0.85


def test_languages_of_odd_documents(spark):
    model = language.train(known_languages(spark))
    rows = {r["doc_id"]: r for r in language.identify(odd_documents(spark), model).collect()}
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (0, 1, 2, 6))
    assert all(rows[i]["lang_pred"] in ("en", "de") for i in (3, 5, 7, 9))
    assert language.identify(no_documents(spark), model).count() == 0
    untrained = language.train(known_languages(spark).limit(0))
    assert {r["lang_pred"] for r in language.identify(odd_documents(spark), untrained).collect()} == {"und"}


def judged(spark, addresses, outcomes=()):
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    known = urls.reputation(spark.createDataFrame(list(outcomes), "host string, good int"))
    return [tuple(r)[2:] for r in urls.filter_urls(pages, known).orderBy("page_id").collect()]


def test_rules_of_urls(spark):
    assert judged(spark, ["HTTP://WWW.Example.COM/en/a?b#c", "http://a.example.com/en/", "https://x.com/", "http://x.com",
                          "http://y.net/es/1", "http://ynet/es/1", "http://h.org?u=http://x.com/", "nothing", None, ""]) == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("x.com", "/", "com/", "allow"), ("x.com", "", None, "allow"), ("y.net", "/es/1", "net/es/", "block"),
        ("ynet", "/es/1", None, "allow"), ("h.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow")]


def test_reputation_shrinks_and_blocks(spark):
    """A host with many bad pages goes, one with a single bad page among good neighbours stays."""
    outcomes = ([("bad.one.org", 0)] * 60 + [("good.one.org", 1)] * 60 + [("new.two.org", 0)]
                + [(f"h{i}.two.org", 1) for i in range(40)] + [(None, 1), ("x.org", None)])
    verdicts = judged(spark, ["http://bad.one.org/", "http://good.one.org/", "http://new.two.org/", "http://unseen.org/"], outcomes)
    assert [v[3] for v in verdicts] == ["block", "allow", "allow", "allow"]


def test_domains(spark):
    row = spark.createDataFrame([("a.b.co.uk",), ("b.org",), ("org",), ("",)], "h string")
    suffix = urls.suffix_of(F.col("h"), ("co.uk",))
    assert [tuple(r) for r in row.select(suffix, urls.domain_of(F.col("h"), suffix)).collect()] == [
        ("co.uk", "b.co.uk"), ("org", "b.org"), ("org", "org"), ("", "")]
