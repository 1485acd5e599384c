"""URL filter from allow and block rules, and host reputations where no rule fits.

Reputation is the share of bad pages among a host's labelled ones, shrunk
twice: a host leans on its registered domain, the domain on its public suffix,
the suffix on all pages. How hard each level leans is estimated from how much
the groups of that level differ (a beta-binomial fit by moments). A host is
blocked only if even the lower bound of its posterior is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.llm.page_text import article_digest, text_digest
from cornerstat.llm.urls import host_of, path_of
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

#: Rules as (verdict, host, path prefix).
RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)
#: Public suffixes of two labels; any other suffix is the last label.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
MAX_BAD = 0.5
Z = 1.645


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    out = None
    for verdict, name, prefix in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        then = F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, then) if out is None else out.when(fits, then)
    return out


def suffix_of(host: Column) -> Column:
    """The public suffix; an address in numbers is its own."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    return F.when(name.rlike(r"^[0-9.]+$"), name).when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(
        F.substring_index(name, ".", -1))


def domain_of(host: Column) -> Column:
    """The public suffix and one label more."""
    name, suffix = F.regexp_replace(host, ":[0-9]*$", ""), suffix_of(host)
    return F.when(name == suffix, name).when(suffix.contains("."), F.substring_index(name, ".", -3)).otherwise(
        F.substring_index(name, ".", -2))


def strength(groups: DataFrame) -> float:
    """How many observations the prior of a level is worth, from groups with ``n`` labelled pages, ``k`` of them bad."""
    t = groups.where("n > 0").agg(
        F.count("n").alias("g"), F.sum("n").alias("n"), F.sum("k").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk")).first()
    if not t.n or t.g < 2 or t.k in (0, t.n):
        return 10.0
    p = t.k / t.n
    spread, free = t.kk - t.n * p * p, t.n - t.nn / t.n - (t.g - 1)
    alike = (spread / (p * (1 - p)) - (t.g - 1)) / free if free > 0 else 0.1
    return 1 / min(max(alike, 0.001), 0.9) - 1


def reputations(outcomes: DataFrame) -> DataFrame:
    """Per host: ``bad`` (posterior mean) and ``bad_low`` (its lower bound), from rows of ``host`` and ``bad``.

    ``bad`` is 0, 1, or null for pages without a label, whose hosts take over
    what their domain or suffix is known for. Without any label all hosts get
    one half, with a bound near zero.
    """
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
                   .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    total = suffixes.agg(F.sum("n"), F.sum("k")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)

    def lean(prior, weight: float) -> Column:
        return (F.col("k") + prior * weight) / (F.col("n") + weight)

    by_suffix = suffixes.select("suffix", lean(F.lit(overall), strength(suffixes)).alias("prior"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", lean(F.col("prior"), strength(domains)).alias("prior"))
    weight = strength(hosts)
    mean = lean(F.col("prior"), weight)
    spread = F.sqrt(F.col("bad") * (1 - F.col("bad")) / (F.col("n") + weight + 1))
    return hosts.join(by_domain, "domain").withColumn("bad", mean).select(
        "host", "bad", F.greatest(F.lit(0.0), F.col("bad") - Z * spread).alias("bad_low"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules=RULES, max_bad: float = MAX_BAD) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): host, path, the longest fitting rule, the verdict and ``bad``.

    ``labels`` has ``page_id`` and ``bad``; a page labelled more than once
    counts as bad if any label says so. Null urls and urls without ``://`` have
    an empty host, which has a reputation like any other. Repeated rows get equal verdicts.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    scores = stored(reputations(rows.join(known, "page_id", "left").select("host", "bad")), "reputations")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("bad_low") > max_bad, "block").otherwise("allow")
    return rows.join(scores, "host").withColumn("fits", rule).select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", method).alias("verdict"), "bad", "bad_low")


def page_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` and ``bad`` for the pages whose article is the text of a labelled document.

    Page ids and document ids are unrelated, so texts are compared by digest,
    white space aside. A text that several documents share is bad if any label says so.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))  # before the join, which then moves no text
    marked = digests.join(labels.where("quality IS NOT NULL"), "doc_id").select("digest", (1 - F.col("quality")).alias("bad"))
    known = stored(marked.groupBy("digest").agg(F.max("bad").alias("bad")), "labelled-texts")
    return article_digest(pages).join(known, "digest").select("page_id", "bad")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all crawled pages; pages with a text labelled as of low quality count as bad."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    labels = page_labels(pages, read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return filter_urls(pages, labels)
