"""Feature correlation matrices as long (col_a, col_b, r) tables.

The matrices are features x features, so their size is fixed by the
feature list, never by the row count; only that many numbers reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MATRIX_SCHEMA = "col_a string, col_b string, r double"
# Correlations are compared at 12 places: an |r| this close to 1 is a perfect
# pair (identical columns give 1 only up to rounding), and ranking ignores
# differences below it.
PLACES = 12


def pearson_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair, diagonal included.

    MLlib computes the covariance matrix with one tree aggregation over the
    assembled feature vectors (features x features numbers per task), which
    is far cheaper than one ``corr`` aggregate per pair. A constant column
    gives null; the diagonal of a varying column is 1.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=columns, outputCol="_features").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    matrix = Correlation.corr(vec, "_features", "pearson").first()[0].toArray().tolist()
    return pairs_from_matrix(df.sparkSession, columns, blank_constant(df, columns, matrix))


def blank_constant(df: DataFrame, columns: list[str], matrix: list[list[float]]) -> list[list[float]]:
    """The matrix with NaN wherever a constant column takes part, and an exact 1 on the rest of the diagonal."""
    varies = df.agg(*[F.coalesce(F.min(c) < F.max(c), F.lit(False)) for c in columns]).first()
    return [[math.nan if not (varies[i] and varies[j]) else 1.0 if i == j else v for j, v in enumerate(row)]
            for i, row in enumerate(matrix)]


def pearson_pairs_by_aggregate(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same matrix from Spark SQL ``corr`` aggregates, one per pair, for a
    handful of columns where assembling vectors is not worth it."""
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            aggs.append(F.corr(F.col(a).cast("double"), F.col(columns[j]).cast("double")).alias(f"_c_{i}_{j}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            varying = (F.col(f"_sd_{i}") > 0) & (F.col(f"_sd_{j}") > 0)
            if i == j:
                r = F.when(varying, F.lit(1.0))
            else:
                r = F.when(varying, F.col(f"_c_{min(i, j)}_{max(i, j)}"))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(~F.isnan(r), r).alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def pairs_from_matrix(spark: SparkSession, columns: list[str], matrix: list[list[float]]) -> DataFrame:
    """A fitted features x features matrix as a long table; NaN becomes null."""
    rows = [(a, b, None if (v is None or math.isnan(v)) else float(v))
            for a, row in zip(columns, matrix) for b, v in zip(columns, row)]
    return spark.createDataFrame(rows, MATRIX_SCHEMA)


def qualifying_submatrix(corr: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Rows of the matrix whose two columns each have some partner with
    ``threshold <= |r| < 1``; a perfect pair alone does not qualify."""
    a = F.round(F.abs("r"), PLACES)
    strong = (corr.filter((F.col("col_a") != F.col("col_b")) & (a >= threshold) & (a < 1))
              .select(F.col("col_a").alias("_c")).distinct())
    return (corr.join(strong.withColumnRenamed("_c", "col_a"), "col_a", "left_semi")
            .join(strong.withColumnRenamed("_c", "col_b"), "col_b", "left_semi")
            .select("col_a", "col_b", "r"))


def strongest_pairs(corr: DataFrame, threshold: float = 0.5, absval: bool = True, n: int = 50) -> DataFrame:
    """Distinct pairs (col_a < col_b) at or above the threshold, strongest first,
    at most ``n``; rank 1 is the strongest, ties broken by the names."""
    value = F.abs("r") if absval else F.col("r")
    upper = corr.filter(F.col("col_a") < F.col("col_b")).select("col_a", "col_b", value.alias("value"))
    kept = upper.filter(F.col("value") >= threshold)
    # The matrix has features x features rows, so one ordered window is small.
    w = Window.orderBy(F.round("value", PLACES).desc(), "col_a", "col_b")
    return (kept.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("rank", "col_a", "col_b", "value"))
