"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of all words, but no more than a maximum
number of passes over its own text; what a capped source can't take is shared
among the others by weight until it fits. A target of 2.3 passes repeats every
document twice and a seeded three tenths of the source once more.

The extra pass takes documents in the order of a seeded hash up to a cut. The
cut is exact to the word: hash bins find it roughly, then only the documents
of one bin per source are put in order, and the document on the cut gives its
leading words only. The plan is a row per source, so the mix itself is an
expression on the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerstat.llm.words import words
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

MAX_PASSES = 3
SEED = 42
#: Documents that one bin holds on average; the number of bins follows the table.
BIN_ROWS = 20_000


def water_fill(sources: DataFrame, max_passes: float = MAX_PASSES) -> DataFrame:
    """Adds ``target`` to a table with a row per source: ``source``, ``source_size``, ``weight``.

    Sources fill up in the order of cap by weight, so those that end capped are
    the first ones: one sorted pass replaces the rounds of resharing. A source
    without a positive weight gets nothing. The work is in proportion to the
    number of sources, not documents.
    """
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_passes))
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    level = (F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("share").over(later)
    filled = (sources.withColumns({"cap": cap, "share": weight})
              .withColumn("fills_at", F.when(F.col("share") > 0, F.col("cap") / F.col("share")))
              .withColumn("total", F.sum("source_size").over(every)))
    live = filled.where("share > 0").withColumn("level", level)
    highest = F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(every)
    target = F.when(F.col("fills_at") <= F.col("level"), F.col("cap")).otherwise(highest * F.col("share"))
    done = live.withColumn("target", F.least("cap", target))
    return done.select(*sources.columns, "target").unionByName(
        filled.where("share <= 0").select(*sources.columns, F.lit(0.0).alias("target")))


def plan_mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``passes`` (whole ones), and the extra pass as ``cut`` (hash) and ``cut_words``.

    ``sizes`` has ``source``, ``size`` and ``place`` (the seeded hash) of each document.
    """
    bins = 1 + sizes.count() // BIN_ROWS
    goals = targets.select("source", "source_size", "target",
                           F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0)).alias("passes"))
    goals = goals.withColumn("extra", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    binned = sizes.where("size > 0").withColumn("bin", F.shiftright(F.shiftright("place", 32) * bins, 31))
    per_bin = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bin")
    upto = per_bin.withColumn("before", F.sum("words").over(running) - F.col("words"))
    same = upto["source"].eqNullSafe(goals["source"])
    cut_bin = upto.join(goals, same).where("before < extra AND before + words >= extra").select(
        upto["source"].alias("s"), F.col("bin").alias("b"), F.col("extra") - F.col("before"))
    cut_bin = cut_bin.toDF("s", "b", "left")
    close = binned.join(cut_bin, binned["source"].eqNullSafe(cut_bin["s"]) & (F.col("bin") == F.col("b")))
    close = close.groupBy("source", "place", "left").agg(F.sum("size").alias("words"), F.count("size").alias("copies"))
    inner = Window.partitionBy("source").orderBy("place")
    close = close.withColumn("before", F.sum("words").over(inner) - F.col("words"))
    cut = close.where("before < left AND before + words >= left").select(
        F.col("source").alias("s"), F.col("place").alias("cut"),
        F.floor((F.col("left") - F.col("before")) / F.col("copies")).alias("cut_words"))
    return goals.join(cut, goals["source"].eqNullSafe(cut["s"]), "left").select(
        "source", "source_size", "target", "passes", "cut", F.coalesce("cut_words", F.lit(0)).alias("cut_words"))


def mix(docs: DataFrame, weigh, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        max_passes: float = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """``docs`` as the struct ``row``, with ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``weigh`` gets a table of ``source`` and ``source_size`` and returns it with
    a ``weight``. ``taken`` counts the words that the mix takes from the
    document: its whole passes, once more if it comes before the cut, or its
    leading words if it lies on it. Null is a source of its own. Texts without
    words take none. Identical rows share one place and what the cut leaves
    for it. Reruns over the same rows agree.
    """
    size = F.size(words(F.col(text_col))).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)
    measured = docs.select(F.col(source_col).alias("source"), size.alias("size"), place.alias("place"))
    sizes = stored(measured, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(plan_mix(sizes, water_fill(weigh(sources), max_passes)), "mix-plan").withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("in"), size.alias("size"),
                       place.alias("place"))
    extra = F.when(F.col("place") < F.col("cut"), F.col("size")).when(
        F.col("place") == F.col("cut"), F.least("size", "cut_words")).otherwise(0)
    return rows.join(plan, F.col("in").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", (F.col("passes") * F.col("size") + extra).cast("long").alias("taken"))


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources by name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % 3 + 1)


def apply_mix(docs: DataFrame, weigh=cycling_weights) -> DataFrame:
    """The documents that the mix takes, each with ``repeats``: passes over its text, the last one in part or whole."""
    mixed = mix(docs, weigh).where("taken > 0")
    name = "repeats"
    while name in docs.columns:
        name = f"mix_{name}"
    return mixed.select("row.*", (F.col("taken") / F.col("size")).alias(name))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix with cycling source weights takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix(docs, cycling_weights).select("row.doc_id", "size", "source_size", "target", "taken")
