"""URL filter: explicit rules first, then the reputation of the host.

A host's share of good pages is known only as well as its labelled pages
allow.  Beta-binomial priors shrink it towards its registered domain, the
domain towards its suffix and the suffix towards all pages; how strongly
follows from how much the shares differ at each level.  A host is blocked when
even a favourable bound of its posterior share stays low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.common import stored, table, without

# verdict, host, path
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_SHARE = 0.5  # share of good pages that a host must be able to have
BOUND = 1.64       # standard deviations above the posterior mean


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): the host's A-Z in lower case, no query or fragment; empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule whose host is the url's or a parent
    domain of it and whose path starts the url's; null where none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2]) for r in ordered]
    return (F.coalesce(F.lit(None).cast("string"), *[F.when(f, F.lit(r[1] + r[2])) for f, r in zip(fits, ordered)]),
            F.coalesce(F.lit(None).cast("string"), *[F.when(f, F.lit(r[0])) for f, r in zip(fits, ordered)]))


def suffix_of(host: Column, suffixes: tuple[str, ...] = ()) -> Column:
    """The host's last label, or the longest of ``suffixes`` (such as ``co.uk``) that it ends in."""
    suffix = F.element_at(F.split(host, r"\."), -1)
    for s in sorted(suffixes, key=len):
        suffix = F.when((host == s) | host.endswith("." + s), F.lit(s)).otherwise(suffix)
    return suffix


def domain_of(host: Column, suffix: Column) -> Column:
    """The suffix and the label before it; the host itself if it is only a suffix."""
    own = F.substring_index(F.substr(host, F.lit(1), F.length(host) - F.length(suffix) - 1), ".", -1)
    return F.when(own == "", suffix).otherwise(F.concat_ws(".", own, suffix))


def reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Posterior of each host from labelled pages (host, good 0/1).

    Returns host, pages, share (posterior mean) and bound (the favourable end
    of it).  Null hosts and outcomes are left out.
    """
    hosts = (outcomes.where(F.col("host").isNotNull() & F.col("good").isNotNull())
             .groupBy("host").agg(F.count("*").alias("n"), F.sum("good").cast("double").alias("k")))
    hosts = hosts.withColumn("suffix", suffix_of(F.col("host"), suffixes))
    hosts = stored(hosts.withColumn("domain", domain_of(F.col("host"), F.col("suffix"))), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    tops = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    mean = tops.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("prior"))  # one row

    def shrink(level: DataFrame, parent: DataFrame, key: list[str], out: str) -> DataFrame:
        """Posterior mean and weight of each row under its parent's mean."""
        with_prior = level.join(parent, key) if key else level.crossJoin(F.broadcast(parent))
        strength = _strength(with_prior)
        a = F.col("k") + F.col("strength") * F.col("prior")
        b = F.col("n") + F.col("strength")
        return with_prior.crossJoin(F.broadcast(strength)).withColumn(out, a / b).withColumn("weight", b)

    top = shrink(tops, mean, [], "p").select("suffix", F.col("p").alias("prior"))
    mid = shrink(domains, top, ["suffix"], "p").select("domain", F.col("p").alias("prior"))
    low = shrink(hosts, mid, ["domain"], "share")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return low.select("host", F.col("n").alias("pages"), "share",
                      F.least(F.lit(1.0), F.col("share") + BOUND * spread).alias("bound"))


def _strength(rows: DataFrame) -> DataFrame:
    """One row: how many pages the prior counts for, by the method of moments.

    Rates that differ more than chance explains make a weak prior, rates that
    don't a strong one; it stays between 1 and 1000 pages.
    """
    chance = F.greatest(F.col("prior") * (1 - F.col("prior")), F.lit(1e-6))
    rate = F.col("k") / F.col("n")
    sums = rows.agg(F.sum(F.col("n") * (rate - F.col("prior")) ** 2 / chance).alias("s"),
                    F.sum("n").alias("n"), F.count("*").alias("c"))
    alike = F.least(F.lit(0.5), F.greatest(F.lit(0.001), (F.col("s") - F.col("c"))
                                           / F.greatest(F.col("n") - F.col("c"), F.lit(1))))
    return sums.select(F.coalesce(1 / alike - 1, F.lit(1.0)).alias("strength"))


def filter_urls(pages: DataFrame, reputations: DataFrame, url: str = "url", rules=RULES,
                least_share: float = LEAST_SHARE) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block).

    The longest fitting rule decides; other urls are blocked if their host's
    bound is below ``least_share``.  Hosts without labelled pages and rows
    without a url are allowed.
    """
    host, path = split_url(F.coalesce(F.col(f"`{url}`"), F.lit("")))
    rows = without(pages, ["host", "path", "rule", "verdict", "_by_rule", "_host", "_bound"])
    if url not in rows.columns:
        raise ValueError(f"the url column cannot be named {url}")
    names = rows.columns
    rows = rows.withColumn("host", host).withColumn("path", path)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = reputations.select(F.col("host").alias("_host"), F.col("bound").alias("_bound"))
    return (rows.withColumn("rule", rule).withColumn("_by_rule", verdict)
            .join(known, F.col("host") == F.col("_host"), "left")
            .select(*[F.col(f"`{c}`") for c in names], "host", "path", "rule",
                    F.coalesce(F.col("_by_rule"), F.when(F.col("_bound") < least_share, F.lit("block")),
                               F.lit("allow")).alias("verdict")))


def page_outcomes(pages: DataFrame, least_words: int = 50) -> DataFrame:
    """Labels pages by their content: good (1) with at least ``least_words``
    words outside scripts, styles and tags."""
    text = F.regexp_replace(F.coalesce(F.col("html"), F.lit("")),
                            r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ")
    return pages.select(split_url(F.col("url"))[0].alias("host"),
                        (F.size(F.split(F.trim(text), r"\s+")) >= least_words).cast("int").alias("good"))


def page_urls(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the url of every page; hosts are judged by what their pages hold."""
    pages = table(spark, location, "pages")
    return filter_urls(pages.select("page_id", "url"), reputation(page_outcomes(pages))).select(
        "page_id", "host", "path", "rule", "verdict")
