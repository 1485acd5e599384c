"""Year-by-year backtest of a linear discriminant, fitted from sums alone.

A linear discriminant needs only counts, sums and products of its features, so
one grouped aggregation over all rows serves every year: the sums of all
earlier years add up to a year's training set. The classifiers are a table
with a row per year, and scoring is one more pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight, in rows, of the assumption that features are unrelated; it steadies the first years.
PRIOR_ROWS = 10.0


def discriminant(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of the log odds of class 1, from both classes' counts, sums and products."""
    means = sums / n[:, None]
    spread = (products - np.einsum("c,ci,cj->cij", n, means, means)).sum(0) / n.sum()
    spread += np.diag(np.diag(spread) + 1e-3) * PRIOR_ROWS / n.sum()
    w = np.linalg.solve(spread, means[1] - means[0])
    return w, float(np.log(n[1] / n[0]) - w @ (means[0] + means[1]) / 2)


def yearly_classifiers(rows: DataFrame, features: list[str]) -> list[tuple[int, int, list[float], float]]:
    """(year, rows of earlier years, weights, intercept) for every year with both labels before it.

    The table that reaches the driver has two rows per calendar year.
    """
    p = len(features)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = rows.groupBy("year", "label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in features]).alias("sums"),
        F.array(*[F.sum(F.col(features[i]) * F.col(features[j])) for i, j in pairs]).alias("products")).collect()
    n, total, products, out = np.zeros(2), np.zeros((2, p)), np.zeros((2, p, p)), []
    for year in sorted({r.year for r in sums}):
        if n.all():
            w, intercept = discriminant(n, total, products)
            out.append((year, int(n.sum()), w.tolist(), intercept))
        for r in sums:
            if r.year == year:
                n[r.label] += r.n
                total[r.label] += r.sums
                for (i, j), v in zip(pairs, r.products):
                    products[r.label, i, j] += v
                    products[r.label, j, i] += v * (i != j)
    return out


def backtest(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per year: sizes, the share of label 0, and accuracy and Brier score of a classifier of earlier years.

    ``rows`` has ``year``, ``label`` (0 or 1) and the features. A missing
    feature counts as 0, which for a difference between corners means even.
    Years without both labels before them are left out.
    """
    filled = rows.select("year", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    models = rows.sparkSession.createDataFrame(
        yearly_classifiers(filled, features), "year int, n_train long, weights array<double>, intercept double")
    log_odds = F.col("intercept") + sum(F.col(c) * F.col("weights")[i] for i, c in enumerate(features))
    scored = filled.join(F.broadcast(models), "year").withColumn("p_blue", 1 / (1 + F.exp(-log_odds)))
    right = (F.col("p_blue") > 0.5).cast("int") == F.col("label")
    return scored.groupBy("year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("label") == 0).cast("double")).alias("red_share"),
        F.avg(right.cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("p_blue") - F.col("label"), F.lit(2))).alias("brier_score"))
