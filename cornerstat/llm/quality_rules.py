"""Rule-based quality filter as a short-circuit cascade.

Each rule is a condition that rejects a document. A sample shows what a rule
costs and how much it rejects. Rules then run in the order of rejections per
second, and a document's first rejection ends its evaluation, so costly rules
see only what cheap ones let through. The order changes the work, never the
verdict. Everything runs as Spark expressions, one pass and no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.llm.words import let, words
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named condition on a text and its words; true rejects the document."""

    name: str
    rejects: Callable[[Column, Column], Column]


def word_chars(w: Column) -> Column:
    """Characters (code points) inside words."""
    return F.length(F.array_join(w, "")).cast("long")


def n_symbols(text: Column) -> Column:
    """How many of the characters ``# * $ % & | < >`` there are."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(w: Column, window: int = 5) -> Column:
    """Words inside a run of ``window`` words that the text holds twice or more.

    Windows are compared by 64-bit hash. Most texts have no repeated window and
    are done after one distinct count. The rest sort (hash, position) packed
    into one number, so long and highly repetitive texts stay at n log n.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[w[i + k] for k in range(window)]))

    def covered(h: Column) -> Column:
        span = F.pow(F.lit(2), F.ceil(F.log2(F.size(h)))).cast("long")
        packed = let(span, lambda n: F.sort_array(F.transform(h, lambda x, i: x - F.pmod(x, n) + i)))
        starts = let(F.struct(span.alias("span"), packed.alias("all")), lambda p: F.filter(
            F.transform(p["all"], lambda x, i: F.when(
                (i > 0) & x.bitwiseXOR(p["all"][F.greatest(i - 1, F.lit(0))]).between(0, p["span"] - 1)
                | (i < F.size(p["all"]) - 1)
                & x.bitwiseXOR(p["all"][F.least(i + 1, F.size(p["all"]) - 1)]).between(0, p["span"] - 1),
                F.pmod(x, p["span"]))), lambda x: x.isNotNull()))
        return F.aggregate(F.sort_array(starts), F.struct(F.lit(-window).cast("long").alias("last"),
                                                          F.lit(0).cast("long").alias("n")),
                           lambda a, at: F.struct(at.alias("last"),
                                                  (a["n"] + F.least(F.lit(window), at - a["last"])).alias("n")),
                           lambda a: a["n"])

    each = F.transform(w, lambda x: F.xxhash64(x))
    return F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(let(let(each, hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))))


#: Very short texts, texts made of repeats, symbol-laden texts, lists of the same lines, and run-together words.
#: The limits leave ordinary prose well inside.
RULES = (
    Rule("too_short", lambda t, w: F.size(w) < 10),
    Rule("repeats_itself", lambda t, w: 100 * n_repeat_words(w) > 20 * F.size(w)),
    Rule("symbols", lambda t, w: 10 * n_symbols(t) > F.size(w)),
    Rule("same_lines", lambda t, w: 2 * n_dup_lines(t) > F.size(F.split(t, "\n"))),
    Rule("long_words", lambda t, w: word_chars(w) > 12 * F.size(w)),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[Rule]:
    """Rules by rejections per second on a seeded sample of about ``sample_rows`` texts.

    An empty sample leaves the order as given.
    """
    total = docs.select(F.lit(1)).count()
    if not total:
        return list(rules)
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).sample(min(1.0, sample_rows / total), seed)
    sample = stored(texts.withColumn("words", words(F.col("text"))).coalesce(4), "rule-sample")
    sample.agg(F.count("text"), F.count("words")).collect()
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col("words")))).first()[0]
        worth[rule.name] = (rejected + 0.5) / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -worth[r.name])


def rejected_by(text: Column, w: Column, rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the text, null if none does. Later rules aren't worked out."""
    first, *rest = rules
    out = F.when(first.rejects(text, w), first.name)
    for rule in rest:
        out = out.when(rule.rejects(text, w), rule.name)
    return out


def filter_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows that no rule rejects, with all their columns.

    Null and empty texts have no words and go. Repeated rows share a verdict;
    an empty table stays empty; other columns are never read.
    """
    text, order = F.coalesce(text_col, F.lit("")), order_rules(docs, rules, text_col)
    return docs.where(let(words(text), lambda w: rejected_by(text, w, order)).isNull())


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the cascade's verdict for every document.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated five-word runs; ``kept`` needs every rule passed.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    others = tuple(r for r in RULES if r.name not in ("too_short", "repeats_itself"))
    text, w = F.col("text"), F.col("words")
    measured = docs.withColumn("words", words(text)).select(
        "doc_id", F.size(w).cast("long").alias("n_words"), word_chars(w).alias("word_chars"),
        n_symbols(text).alias("n_symbols"), n_dup_lines(text).alias("n_dup_lines"),
        n_repeat_words(w).alias("n_repeat_words"), rejected_by(text, w, order_rules(docs, others)).alias("rule"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed.alias("base_failed"), (~base_failed & F.col("rule").isNull()).alias("kept"))
