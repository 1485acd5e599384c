"""Spearman correlations from ranks that are counted, not sorted.

Each column's rows are first counted per distinct value, so a value that half of
the rows share is one row from then on. The distinct values are dealt out by
range, and running counts within a range add up with the totals of the ranges
before. Ranks then join the rows, where Spark splits a frequent value over tasks.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerstat.operators.correlate import blank_constant, pairs_from_matrix
from cornerstat.operators.history import Agg, in_ranges, prior_aggregates
from cornerstat.session import stored


def mean_ranks(values: DataFrame) -> DataFrame:
    """``c``, ``v`` and ``rank`` for each distinct value ``v`` of each column ``c``; tied rows share their mean rank."""
    counts = in_ranges(values.groupBy("c", "v").agg(F.count("c").alias("n")), ["c", "v"])
    return prior_aggregates(counts, ["c"], ["v"], [Agg("before", "sum", F.col("n"))]).select(
        "c", "v", (F.col("before") + (F.col("n") + 1) / 2).alias("rank"))


def spearman_pairs(df: DataFrame, columns: list[str], flags: list[str] | None = None) -> DataFrame:
    """Spearman's coefficient of every ordered pair of ``columns`` and ``flags`` as ``col_a``, ``col_b`` and ``r``;
    null for constant ones.

    ``flags`` hold nothing but 0 and 1. Their ranks rise evenly with their values, which gives the same
    coefficients, so they are never ranked.
    """
    flags = flags or []
    rows = stored(df.select(F.monotonically_increasing_id().alias("row"), *[
        F.array(*[F.col(c).cast("double") for c in group]).cast("array<double>").alias(name)
        for name, group in (("values", columns), ("flags", flags))]), "ranked-rows")
    values = rows.select("row", "flags", F.posexplode("values").alias("c", "v")).withColumn(
        "flags", F.when(F.col("c") == 0, F.col("flags")))  # once per row
    ranks = stored(mean_ranks(values), "ranks")
    own = values.join(ranks, ["c", "v"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("c", "rank"))).alias("own"), F.first("flags", ignorenulls=True).alias("flags"))
    vectors = own.select(array_to_vector(F.concat(F.transform("own", lambda x: x["rank"]), "flags")).alias("ranks"))
    matrix = Correlation.corr(vectors, "ranks", "pearson").first()[0].toArray().tolist()
    return pairs_from_matrix(df.sparkSession, columns + flags, blank_constant(df, columns + flags, matrix))
