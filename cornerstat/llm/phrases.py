"""Collocations: phrases whose words stand together far more often than by chance.

A phrase scores as its weakest cut: its count against the counts of the two
parts. No phrase can score above 1000 * n / f, where n is the number of words of
its language and f how often its first word occurs. So the search is best
first: phrases grow to the right from the rarest first words, word by word and
only while they stay frequent. Once a language has enough settled phrases, first
words whose bound is below the last of them are never expanded, which spares the
most frequent words and with them most of the text.

Every pass counts exactly. Which phrases a pass looks at is told to the tasks by
a bitmap of fixed size; a false hit costs some work and is dropped afterwards.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerstat.session import stored
from cornerstat.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
#: First words of the first round occur up to this many times as often as a phrase must; then the span is squared.
FIRST_SPAN = 8
#: A bitmap's rows of 32,768 bits each, and distinct words that a task counts before it hands them on.
BITMAP_ROWS = 1_024
HELD_WORDS = 200_000
#: Words in which a task looks for phrases at a time; its arrays are a few dozen times as many bytes.
PART_WORDS = 500_000

_TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0a-\x0d]+|[.,;:!?\x0a-\x0d]+")
_ENDS = frozenset(b".,;:!?\n\x0b\x0c\r")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``f`` from ``lang`` and ``text`` (binary); punctuation counts apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def rows():
            for lang, own in held.items():
                for ends in [w for w in own if w[0] in _ENDS]:
                    del own[ends]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(
                    [w.decode() for w in own], pa.string()), pa.array(own.values(), pa.int64())], ["lang", "word", "f"])
            held.clear()

        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                held[lang.as_py()].update(_TOKEN.findall((text.as_py() or b"").lower()))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    return docs.mapInArrow(run, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def word_number(lang: str, word: bytes) -> int:
    """A word of a language as a number: the XXH64 of both, as Spark's ``xxhash64`` gives it."""
    h = xxhash.xxh64_intdigest(lang.encode() + b"\t" + word, 42)
    return h - (h >> 63 << 64)


def bitmap(phrases: DataFrame, phrase: str | Column = "phrase") -> np.ndarray:
    """Bits of the hashes of an array column's phrases, in a table of fixed size."""
    h = F.aggregate(phrase, F.lit(0).cast("long"), lambda h, w: F.shiftleft(h, 13).bitwiseOR(
        F.shiftrightunsigned(h, 51)).bitwiseXOR(w))
    rows = phrases.select(h.alias("h")).select(F.col("h").bitwiseAND(F.lit(BITMAP_ROWS - 1)).alias("row"), F.shiftrightunsigned(
        "h", 32).bitwiseAND(F.lit(32_767)).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros((BITMAP_ROWS, 4_096), np.uint8)
    for r in rows.collect():
        out[r.row] = np.frombuffer(r.bits, np.uint8)
    return out


def has(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether the bitmap may hold each hash."""
    bit = (h >> np.uint64(32)).astype(np.int32) & 32_767
    at = ((h & np.uint64(BITMAP_ROWS - 1)).astype(np.int32) << 12) + (bit >> 3)
    return (bits.ravel()[at] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def number_texts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each text as numbers of its frequent words (``words``), with 0 wherever a piece ends or another word stood."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    class Numbers(dict):
        def __init__(self, lang: str):
            super().__init__()
            self.lang = lang

        def __missing__(self, word: bytes) -> int:
            self[word] = number = 0 if word[0] in _ENDS else word_number(self.lang, word)
            return number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Numbers] = {}
        for b in batches:
            out = []
            for lang, text in zip(b["lang"].to_pylist(), b["text"]):
                own = known.get(lang)
                if own is None or len(own) > HELD_WORDS:
                    own = known[lang] = Numbers(lang)
                words = np.fromiter(map(own.__getitem__, _TOKEN.findall((text.as_py() or b"").lower())), np.int64)
                words[~has(shared.value, words.view(np.uint64))] = 0
                zero = np.concatenate([[True], words == 0, [True]])
                out.append(np.append(words, 0)[~(zero[1:] & zero[:-1])])  # one 0 after each run of frequent words
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], ["words"])

    return docs.mapInArrow(run, "words array<bigint>")


def parts(texts: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of whole texts in a row, about ``PART_WORDS`` at a time."""
    words, ends = texts.flatten().to_numpy(zero_copy_only=False), texts.offsets.to_numpy() - texts.offsets[0].as_py()
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], PART_WORDS)), len(ends) - 1))
    for a, z in zip(cuts, cuts[1:]):
        yield words[ends[a]:ends[z]]


def phrase_counts(texts: DataFrame, lengths: range, first: np.ndarray | None = None, prefix: np.ndarray | None = None,
                  whole: np.ndarray | None = None, suffix: np.ndarray | None = None) -> DataFrame:
    """Frequent phrases and their counts ``a``, of those that the bitmaps let through.

    A phrase is counted if the phrase without its last word is in ``prefix``,
    or it is itself in ``whole``, or without its first word in ``suffix``. With
    ``first``, only phrases that begin with one of its words are looked at.
    """
    shared = texts.sparkSession.sparkContext.broadcast((first, prefix, whole, suffix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, prefix, whole, suffix = shared.value
        for w in (part for b in batches for part in parts(b["words"])):
            at = np.flatnonzero(w if first is None else has(first, w.view(np.uint64)) & (w != 0))
            h = w[at].view(np.uint64)
            for n in range(2, lengths[-1] + 1):
                # Every text ends in 0, so no phrase passes the end of the part.
                more = w[at + n - 1] != 0
                at, shorter = at[more], h[more]
                h = (shorter << np.uint64(13) | shorter >> np.uint64(51)) ^ w[at + n - 1].view(np.uint64)
                if n not in lengths:
                    continue
                take = np.zeros(len(at), bool) if whole is None else has(whole, h)
                if prefix is not None:
                    take |= has(prefix, shorter)
                if suffix is not None:
                    tail = np.zeros(len(at), np.uint64)
                    for k in range(1, n):
                        tail = (tail << np.uint64(13) | tail >> np.uint64(51)) ^ w[at + k].view(np.uint64)
                    take |= has(suffix, tail)
                if not take.any():
                    continue
                order = np.argsort(h[take])
                rows = w[at[take][order][:, None] + np.arange(n)]
                new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array(np.arange(len(new) + 1) * n, pa.int32()), pa.array(rows[new].ravel())),
                    pa.array(np.diff(np.append(new, len(rows))))], ["phrase", "a"])

    counted = texts.mapInArrow(run, "phrase array<bigint>, a long").groupBy("phrase").agg(F.sum("a").alias("a"))
    return counted.where(F.col("a") >= MIN_COUNT)


def cut_scores(grown: DataFrame, counts: DataFrame) -> DataFrame:
    """``grown`` with the weakest cut of each phrase as ``cut`` (score, k, l, r); ``counts`` has all parts."""
    parts = grown.select("phrase", "parts", "n", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "phrase", "n", "k", F.col("parts")[F.col("k") - 1].alias("l"), F.element_at("parts", -1).alias("a"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("rest"))
    r = counts.select(F.col("phrase").alias("rest"), F.col("a").alias("r"))
    # Whole-number division of exact decimals: the products may have more than 64 bits.
    score = F.expr("(1000 * CAST(a AS decimal(18,0)) * CAST(n AS decimal(18,0))) div (CAST(l AS decimal(18,0)) * r)")
    cuts = parts.join(r, "rest").select("phrase", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    return grown.join(cuts.groupBy("phrase").agg(F.min("cut").alias("cut")), "phrase")


def expand(texts: DataFrame, words: DataFrame, first: DataFrame) -> DataFrame:
    """All settled phrases that begin with one of the words ``first``: those that no longer phrase with the same count holds.

    ``words`` and ``first`` have ``phrase`` (one word number), its count ``a``, ``lang`` and ``n``.
    """
    starts = bitmap(first)
    grown, level = [], first.select("phrase", "lang", "n", F.array("a").alias("parts"))
    for n in range(2, MAX_WORDS + 1):
        longer = phrase_counts(texts, range(n, n + 1), starts, bitmap(level)).withColumn("prefix", F.slice("phrase", 1, n - 1))
        level = stored(longer.join(level.withColumnRenamed("phrase", "prefix"), "prefix").select(
            "phrase", "lang", "n", F.concat("parts", F.array("a")).alias("parts")), "phrases")
        grown.append(level)
    found = reduce(DataFrame.union, grown)
    rests = found.where(F.size("phrase") > 2).select(F.explode(F.transform(
        F.sequence(F.lit(2), F.size("phrase") - 1), lambda i: F.slice("phrase", i, F.size("phrase")))).alias("phrase"))
    counts = stored(phrase_counts(texts, range(2, MAX_WORDS + 1), whole=bitmap(rests), suffix=bitmap(found)), "parts")
    same = found.select(F.slice("phrase", 1, F.size("phrase") - 1).alias("phrase"), F.element_at("parts", -1).alias("a")).union(
        counts.select(F.slice("phrase", 2, F.size("phrase")).alias("phrase"), "a"))
    settled = found.withColumn("a", F.element_at("parts", -1)).join(same, ["phrase", "a"], "left_anti")
    return cut_scores(settled, counts.union(words.select("phrase", "a"))).select("phrase", "lang", "n", "a", "cut")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language. Equal scores rank by count, then by text.
    Rows without a language are one language, ``und``. Null and empty texts have
    no words, repeated rows count each time, and an empty table has no phrases.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counted = stored(word_counts(docs), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    number = F.array(F.xxhash64(F.concat_ws("\t", "lang", "word")))
    words = stored(counted.where(F.col("f") >= MIN_COUNT).join(F.broadcast(totals), "lang").select(
        number.alias("phrase"), F.col("f").alias("a"), "lang", "n", "word"), "frequent-words")
    texts = stored(number_texts(docs, bitmap(words)), "numbered-texts")
    span, low, found = FIRST_SPAN, MIN_COUNT, None
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"))
    left = words
    while not left.isEmpty():
        high = low * span
        first = left.where(F.col("a").between(low, high - 1))
        if not first.isEmpty():
            more = expand(texts, words, first)
            found = stored(more if found is None else found.union(more), "settled")
            found = found.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place")
            # A language is settled down to this score, once it has enough phrases.
            bars = stored(found.groupBy("lang").agg(F.min("cut.score").alias("bar"), F.count("a").alias("held")).where(
                F.col("held") >= top), "bars")
            left = words.join(F.broadcast(bars), "lang", "left").where(
                F.expr("bar IS NULL OR (1000 * CAST(n AS decimal(18,0))) div a >= bar")).select(words.columns)
        span, low = span * span, high
        left = left.where(F.col("a") >= low)
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    spelled = found.select("*", F.posexplode("phrase").alias("at", "number")).join(
        words.select(F.col("phrase")[0].alias("number"), "word"), "number").groupBy("phrase").agg(F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")
    return found.join(spelled, "phrase").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of every language of the corpus."""
    return collocations(read_table(spark, root, "documents"))
