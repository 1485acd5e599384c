"""Ranked full-text search of a set of queries, by term owners in a row.

The index is split by term: rare terms belong to the first owner, the most
frequent ones to the last, and each owner holds an equal share of the postings.
A bundle per query and range of documents visits the owners one after another.
It carries the scores so far as a sparse list of documents; every owner adds
what its terms contribute, in whole numbers. A document leaves the bundle once
the terms still to come can't lift it into the first places any more. After the
rare terms few documents are left, so frequent terms cost little. Owners are cut
into ranges of documents, so no term is held in one place.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.llm.decontaminate import split_words
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

OWNERS = 4
#: Documents of one range, and query text that is searched for at a time.
RANGE_DOCS = 20_000
BLOCK_BYTES = 8_000_000

COUNTS = StructType([StructField("n", LongType()), StructField("terms", ArrayType(IntegerType())),
                     StructField("tfs", ArrayType(IntegerType()))])
BUNDLE = "range long, item int, rows array<bigint>, scores array<bigint>"


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` as ``row``, with its number of terms ``n``, the ``terms`` of the vocabulary in it and how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        number = shared.value.get
        for (texts,) in batches:
            found = []
            for text in texts:
                words = split_words(text.as_py())
                own = np.fromiter((i for w in words if (i := number(w)) is not None), np.int32)
                found.append((len(words), *np.unique(own, return_counts=True)))
            yield [list(column) for column in zip(*found)] or [[], [], []]

    return annotate(docs, [F.col(text_col).cast("binary")], run, COUNTS)


def visitor(*state):
    """``visit`` with all but its tables fixed."""
    return lambda bundles, postings: visit(bundles, postings, *state)


def visit(bundles: pa.Table, postings: pa.Table, queries: list[dict[int, int]], least: list[int], rest: list[int],
          places: int) -> pa.Table:
    """One range's bundles after an owner has added its contributions.

    ``queries`` has each query's weight per term of this owner, ``least`` the
    score that its first places have for certain, ``rest`` the most that later owners can add.
    """
    term = postings["term"].to_numpy()
    order = np.argsort(term, kind="stable")
    names, starts = np.unique(term[order], return_index=True)
    ends = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))
    carried = dict(zip(bundles["item"].to_pylist(), zip(bundles["rows"].chunks and bundles["rows"].combine_chunks(),
                                                        bundles["scores"].chunks and bundles["scores"].combine_chunks())))
    held = [r.values.to_numpy() for r, _ in carried.values()]
    rows, place = np.unique(np.concatenate([postings["row"].to_numpy(), *held]), return_inverse=True)
    posted, impact = place[:len(term)][order], postings["impact"].to_numpy()[order]
    key = (postings["range"] if len(term) else bundles["range"])[0].as_py()
    out = []
    for item, query in enumerate(queries):
        score = np.zeros(len(rows), np.int64)
        if item in carried:
            score[np.searchsorted(rows, carried[item][0].values.to_numpy())] = carried[item][1].values.to_numpy()
        for t, weight in query.items():
            if t in ends:
                a, b = ends[t]
                score[posted[a:b]] += weight * impact[a:b]
        bar = max(1, least[item])
        if np.count_nonzero(score >= bar) > places:
            bar = np.partition(score, -places)[-places]
        live = np.flatnonzero((score > 0) & (score + rest[item] >= bar))
        if len(live):
            out.append((key, item, rows[live], score[live]))
    columns = [list(c) for c in zip(*out)] or [[], [], [], []]
    return pa.table({name: pa.array(c, kind) for c, name, kind in zip(
        columns, ("range", "item", "rows", "scores"), (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))})


def search_block(docs: DataFrame, items: list[list[bytes]], places: int) -> DataFrame:
    """``item`` (place in ``items``), ``score`` and ``doc_id`` of all documents that may be among the first ``places``."""
    vocabulary: dict[bytes, int] = {}
    queries = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in item) for item in items]
    counted = term_counts(docs, vocabulary).select(
        F.monotonically_increasing_id().alias("id"), "row.doc_id", "n", "terms", "tfs")
    counted = stored(counted, "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 1
    impact = F.expr(f"(1000000000L * tf) div (1000L * tf + 8L * (25 + (75L * n * {n_docs}L) div {n_terms}L))")
    postings = counted.select("id", "n", F.explode(F.arrays_zip("terms", "tfs")).alias("t")).select(
        F.col("id").alias("row"), F.col("t.terms").alias("term"), F.col("t.tfs").alias("tf"), "n").select(
        "row", "term", impact.alias("impact"))
    stats = postings.groupBy("term").agg(F.count("row").alias("df"), F.max("impact").alias("most")).collect()
    weight = {t.term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * t.df + 1))) for t in stats}
    share, before, owner = sum(t.df for t in stats) / OWNERS, 0, {}
    for t in sorted(stats, key=lambda t: t.df):
        owner[t.term] = min(OWNERS - 1, int(before / share))
        before += t.df
    most = {t.term: weight[t.term] * t.most for t in stats}

    spark, ranges = docs.sparkSession, max(1, n_docs // RANGE_DOCS)
    owners = spark.createDataFrame(list(owner.items()), "term int, owner int")
    index = postings.join(F.broadcast(owners), "term").withColumn("range", F.pmod(F.hash("row"), F.lit(ranges)).cast("long"))
    index = stored(index, "postings")
    bundles, least = spark.createDataFrame([], BUNDLE), [0] * len(items)
    for stage in range(OWNERS):
        now = [{t: k * weight[t] for t, k in q.items() if owner.get(t) == stage} for q in queries]
        rest = [sum(k * most[t] for t, k in q.items() if owner.get(t, -1) > stage) for q in queries]
        own = index.where(F.col("owner") == stage).drop("owner")
        bundles = stored(bundles.groupBy("range").cogroup(own.groupBy("range")).applyInArrow(
            visitor(now, least, rest, places), BUNDLE), "bundles")
        best = bundles.select("item", F.explode(F.slice(F.sort_array("scores", False), 1, places)).alias("score"))
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
        sure = best.withColumn("place", place).where(f"place <= {places}").where(f"place = {places}").collect()
        least = [0] * len(items)
        for r in sure:
            least[r.item] = r.score
    bars = spark.createDataFrame(list(enumerate(least)), "item int, least long")
    found = bundles.select("item", F.explode(F.arrays_zip("rows", "scores")).alias("hit")).join(F.broadcast(bars), "item").where(
        "hit.scores >= least")
    return found.select("item", F.col("hit.scores").alias("score"), F.col("hit.rows").alias("id")).join(
        counted.select("id", "doc_id"), "id").drop("id")


def search(docs: DataFrame, items: DataFrame, places: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``places`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``. Scores weigh rare terms more and long
    documents less, and count an item's repeated terms each time. Equal scores
    rank by ascending document id, rows without one last. Null and empty texts
    have no terms: such items find nothing, such documents are never found.
    Repeated rows are documents of their own, as are repeated items. Items are
    searched in blocks of a bounded size, each against all documents.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    known = items.where("text is not null")
    blocks = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    spark, out = docs.sparkSession, None
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                      StructType([StructField("item", IntegerType()), items.schema["item_id"]]))
        found = search_block(docs, [split_words(bytes(r.text)) for r in rows], places)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
        ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.union(ranked)
    return out


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that each benchmark item resembles most."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
