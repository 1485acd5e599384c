"""Near-duplicates by SimHash, joined on per-segment bit counts.

A fingerprint is cut into 32 segments of two bits. The vector of their bit
counts is an embedding in which the Manhattan distance never exceeds the
number of differing bits. Fingerprints within three bits therefore lie within
distance three, so in one half of the vector they are at most one step apart.
That half is the grid cell: a fingerprint meets its own cell and the cells one
step away, and each candidate is then checked bit by bit. Equal fingerprints
are grouped first, so any number of copies counts once in the join.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.llm.components import connected_components
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

MAX_BITS = 3
SHINGLE_WORDS = 3


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles as a signed number; 0 without words."""
    w = (text or b"").lower().split()
    if not w:
        return 0
    flat = b" ".join(w)
    ends = np.cumsum(np.fromiter(map(len, w), np.int64, len(w)) + 1) - 1
    n = max(1, len(w) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(flat[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        ones += np.unpackbits(h[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` as the struct ``row`` with its ``fingerprint`` (long)."""
    def run(batches):
        for (texts,) in batches:
            yield [[fingerprint(t, shingle_words) for t in texts.to_pylist()]]

    return annotate(docs, [F.col(text_col).cast("binary")], run, StructType([StructField("fingerprint", LongType())]))


def bit_counts(half: Column) -> Column:
    """The number of set bits of each two-bit segment of a 32-bit half, in that segment's place."""
    return half - F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))


def links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most three bits apart, from a column ``fp`` of distinct ones.

    Two half vectors one step apart have an even and an odd sum, so only even
    ones go out to the cells around them.
    """
    halves = distinct.select("fp", F.posexplode(F.array(
        bit_counts(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))),
        bit_counts(F.shiftrightunsigned("fp", 32)))).alias("half", "cell"))
    ones = [F.shiftrightunsigned("cell", 2 * i).bitwiseAND(F.lit(3)) for i in range(16)]
    steps = [F.when(one < 2, F.col("cell") + (1 << 2 * i)) for i, one in enumerate(ones)]
    steps += [F.when(one > 0, F.col("cell") - (1 << 2 * i)) for i, one in enumerate(ones)]
    even = sum(ones) % 2 == 0
    around = F.when(even, F.array_compact(F.array(*steps))).otherwise(F.array().cast("array<bigint>"))
    home = halves.select(F.col("fp").alias("b"), "half", "cell")
    out = halves.select(F.col("fp").alias("a"), "half",
                        F.explode(F.array_prepend(around, F.col("cell"))).alias("cell"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return out.join(home, ["half", "cell"]).where(near & (F.col("a") != F.col("b"))).select("a", "b")


def grouped(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
            ) -> DataFrame:
    """Per row: ``doc_id``, ``version`` (hash of the text), ``fingerprint``, ``component_id`` and ``root``.

    ``root`` is one fingerprint of the group; it names groups without any id too.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).cast("binary").alias("text"))
    marked = stored(fingerprints(rows, "text", shingle_words).select("row.doc_id", "row.version", "fingerprint"),
                    "fingerprints")
    first = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(first.select("fp")))
    linked = first.join(roots, first["fp"] == roots["node"])
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(linked.join(smallest, "root").select("fp", "component_id", "root"), "linked")
    # Stored, so that the join isn't bound to the grouping and can split a fingerprint of very many copies.
    own = stored(first.join(named, "fp", "left").select(
        "fp", F.coalesce("component_id", "first").alias("component_id"), F.coalesce("root", "fp").alias("root")), "groups")
    return marked.join(own, F.col("fingerprint") == F.col("fp")).drop("fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows get equal results. Rows without an id get a component, but never name
    one unless no linked row has an id. An empty table gives an empty result.
    """
    return grouped(docs, id_col, text_col, shingle_words).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, the one with the smallest id.

    Rows without an id come last in their group. Different texts under one id
    are judged apart, and of repeated rows one stays.
    """
    found = grouped(docs, id_col, text_col, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first")
    chosen = stored(found.groupBy("root").agg(first).select("first.doc_id", "first.version"), "chosen")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    kept = rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("version")), "left_semi")
    return kept.dropDuplicates(["id", "text_hash"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
