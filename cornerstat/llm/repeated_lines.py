"""Removes passages that repeat within or across documents, clause by clause.

Texts are cut after punctuation and line ends. The clauses are normalised and
hashed, and equal digests are grouped over the whole corpus, so a passage is
found wherever in a line it begins and ends. The first occurrence in the document
with the smallest id stays; of the others, also in that document, a run goes if it
is long enough to be a passage. Greetings, licence lines and other short repeats
stay everywhere, and so do the words of a clause that a passage holds only in part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

#: A run of whole repeated clauses counts as a passage from this many words on. A passage of 50 words that begins
#: and ends inside clauses holds about so many in whole ones.
PASSAGE_WORDS = 36
#: Clauses end after one of these; a clause has a word if it has any other character than these and white space.
CLAUSE_END = r"(?<=[.!?,;:\n])"
HAS_WORD = r"[^ \t\n\x0b\f\r.!?,;:]"
RESULT = StructType([StructField("kept_text", StringType()), StructField("removed", ArrayType(ArrayType(LongType())))])


def cut_runs(text: str, repeated: set[int], passage_words: int = PASSAGE_WORDS) -> tuple[str, list[list[int]]]:
    """The text without long runs of repeated clauses, and their [start, end) offsets in the original.

    ``repeated`` has clause numbers. Clauses without words don't end a run.
    """
    runs, run, at = [], None, 0
    for i, clause in enumerate(re.split(CLAUSE_END, text)):
        end = at + len(clause)
        if i in repeated:
            run = run or [at, end, 0]
            run[1:] = [end, run[2] + len(clause.split())]
        elif run and re.search(HAS_WORD, clause):
            runs.append(run)
            run = None
        elif run:
            run[1] = end
        at = end
    removed = [[a, b] for a, b, n in runs + [run] * bool(run) if n >= passage_words]
    parts, at = [], 0
    for a, b in removed:
        parts.append(text[at:a])
        at = b
    return "".join([*parts, text[at:]]) if removed else text, removed


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` as the struct ``row``, with ``kept_text`` and ``removed`` (offsets of what went).

    Null texts stay null. Repeated rows (same id and text) are one document and
    keep the same clauses. Rows of one id with different texts are ranked by text.
    Rows without an id rank first. Very long texts are compared whole, and an
    empty table stays empty. Columns of any name stay inside ``row``.
    """
    text = F.col(text_col)
    words = F.trim(F.regexp_replace(F.lower("clause"), r"[\s.!?,;:]+", " "))
    clauses = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("version")).alias("doc"),
                          F.posexplode(F.split(text, CLAUSE_END)).alias("no", "clause")).where(F.col("clause").rlike(HAS_WORD))
    # Chance collisions of 64 bits concern single clauses, which are too short to go.
    clauses = stored(clauses.select("doc", "no", F.xxhash64(words).alias("digest")), "clauses")
    first = clauses.groupBy("digest").agg(F.min(F.struct("doc", "no")).alias("first"), F.count("no").alias("n"))
    # Stored, so that the join can split a clause that very many documents share.
    first = stored(first.where("n > 1").select("digest", "first"), "repeated-digests")
    later = clauses.join(first, "digest").where("struct(doc, no) != first")
    own = later.groupBy(F.col("doc.id").alias("id"), F.col("doc.version").alias("version")).agg(
        F.collect_set("no").alias("repeated"))
    own = stored(own, "repeated-clauses")
    source = docs.select(F.struct("*").alias("doc")).join(
        own, F.col(f"doc.{id_col}").eqNullSafe(F.col("id")) & (F.xxhash64(f"doc.{text_col}") == F.col("version")), "left")

    def run(batches) -> Iterator[list]:
        for texts, repeated in batches:
            out = [cut_runs(t, set(r), passage_words) if r else (t, [])
                   for t, r in zip(texts.to_pylist(), repeated.to_pylist())]
            yield [[x[0] for x in out], [x[1] for x in out]]

    return annotate(source, [F.col(f"doc.{text_col}"), F.col("repeated")], run, RESULT).select(
        F.col("row.doc").alias("row"), "kept_text", "removed")


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that it or an earlier document already had."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("row.doc_id", F.col("kept_text").alias("text"), "removed")
