"""From raw documents to a training mix: five stages, each stored before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.llm import decontaminate, mixing, quality_rules, simhash, surrogates
from cornerstat.session import stored
from cornerstat.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.filter_by_rules(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't contaminated by benchmark items."""
    return decontaminate.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    safe = surrogates.without_personal_data(docs, surrogates.surrogate_key(spark))
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the training mix and how often each repeats."""
    return mixing.apply_mix(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
