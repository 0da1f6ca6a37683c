"""Quality rules whose limits adapt to each language and source.

Every text gets four measures: letters a word, symbols a word, the share of
repeated lines and the share of words in repeated phrases.  Mergeable quantile
sketches hold how a measure is distributed in each language and source; a text
that lies far outside its own group's middle half is dropped.  Two plain
rules on length and repetition stand before that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.common import stored, table, without

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[^#*$%&|<>]+"  # all but symbols

# measure: (both sides checked, narrowest middle half assumed)
MEASURES = {
    "letters_per_word": (True, 0.3),
    "symbols_per_word": (False, 0.02),
    "repeated_lines": (False, 0.1),
    "repeated_phrases": (False, 0.12),
}
REACH = 2.5       # how many middle halves beyond it a measure may lie
LEAST_ROWS = 200  # smaller groups take the limits of their language, or of all texts


def _bind(value: Column, use) -> Column:
    """use(value) with value computed once a row."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    A window's hash carries its position in the low bits, so one sort of plain
    longs brings equal windows together.  The hash keeps at least 40 bits in
    texts of up to 16 million words.
    """
    windows = F.size(words) - 2

    def marked(bits: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        keys = F.transform(F.slice(words, 3, F.greatest(windows, F.lit(0))), lambda w, i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), w).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        return _bind(F.sort_array(keys), lambda s: F.sort_array(F.filter(
            F.transform(s, lambda k, t: F.when(
                (k.bitwiseXOR(F.coalesce(F.get(s, t - 1), F.bitwise_not(k))).bitwiseAND(F.bitwise_not(low)) == 0)
                | (k.bitwiseXOR(F.coalesce(F.get(s, t + 1), F.bitwise_not(k))).bitwiseAND(F.bitwise_not(low)) == 0),
                k.bitwiseAND(low))), lambda p: p.isNotNull())))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, t: F.least(F.lit(3).cast("long"),
                                                         p - F.coalesce(F.get(places, t - 1), p - 3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    bits = F.ceil(F.log2(F.greatest(windows, F.lit(1)) + 1.0)).cast("int")
    return F.when(windows > 1, _bind(_bind(bits, marked), covered)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text has no words.  Columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(t, SYMBOLS, "")).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    words = F.filter(F.split(t, SPACE), lambda w: w != "")
    kept = without(docs, names + ["_counts"])
    return (kept.withColumn("_counts", F.explode(F.transform(F.array(words), counts)))
            .select(*[F.col(f"`{c}`") for c in kept.columns], "_counts.*"))


def judge(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Adds base_failed and kept to measured texts.

    Limits come from all rows that pass the base rules.  Null languages and
    sources form groups of their own.  ``measured`` is read twice, so pass a
    stored table.
    """
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    shares = {
        "letters_per_word": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_lines": F.col("n_dup_lines") / n * 10.0,  # a line has about ten words
        "repeated_phrases": F.col("n_repeat_words") / n,
    }
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = without(measured, ["base_failed", "kept"]).withColumn("base_failed", base)
    limits = _limits(rows.where(~F.col("base_failed")), groups, shares)
    inside = []
    for m, (both, floor) in MEASURES.items():
        low, high = F.col("_limits")[m][0], F.col("_limits")[m][1]
        spread = F.greatest(high - low, F.lit(floor)) * REACH
        inside.append(shares[m] <= high + spread)
        if both:
            inside.append(shares[m] >= low - spread)
    fits = reduce(lambda a, b: a & b, inside)
    joined = rows.join(limits, [F.col(f"`{g}`").eqNullSafe(F.col(f"_{i}")) for i, g in enumerate(groups)], "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns],
                         (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"))


def _limits(rows: DataFrame, groups: tuple[str, str], shares: dict[str, Column]) -> DataFrame:
    """Middle half of each measure by group: (_0, _1, _limits)."""
    first, second = (F.col(f"`{g}`") for g in groups)
    own = rows.groupBy(first.alias("_0"), second.alias("_1")).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(m) for m, c in shares.items()])
    merged = [F.kll_merge_agg_double(m).alias(m) for m in shares]
    wide = own.groupBy(F.col("_0").alias("_k")).agg(F.sum("n").alias("n"), *merged)
    every = own.groupBy(F.lit(1)).agg(*merged)  # no row, rather than an empty sketch, without texts

    def halves(df: DataFrame, name: str, *keys: str) -> DataFrame:
        ranks = F.array(F.lit(0.25), F.lit(0.75))
        return df.select(*keys, F.struct(*[F.kll_sketch_get_quantile_double(m, ranks).alias(m)
                                           for m in shares]).alias(name))

    return (halves(own, "_own", "_0", "_1", "n")
            .join(halves(wide, "_wide", "_k", F.col("n").alias("_n")), F.col("_0").eqNullSafe(F.col("_k")))
            .crossJoin(F.broadcast(halves(every, "_every")))  # one row
            .select("_0", "_1", F.when(F.col("n") >= LEAST_ROWS, F.col("_own"))
                    .when(F.col("_n") >= LEAST_ROWS, F.col("_wide")).otherwise(F.col("_every")).alias("_limits")))


def document_rules(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, location, "documents").select("doc_id", "text", "lang", "source")
    return judge(stored(measure(docs).drop("text"), "measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
