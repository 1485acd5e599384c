"""Smooth density curves of numeric columns from a fine histogram.

The histogram's bins are a small part of the kernel's width, and each keeps the
count and the mean of its values, so the curve is that of the values themselves to
well under a percent. Bins merge before the shuffle, and a bin only reaches the
points of the curve near it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS_PER_WIDTH = 16
#: Kernel widths beyond which a value adds nothing that a double could show.
REACH = 9


def density_curves(df: DataFrame, columns: list[str], points: int = 200, max_values: int = 12) -> DataFrame:
    """``column``, ``point``, ``x`` and ``density`` at ``points`` even steps from each column's minimum to its maximum.

    A Gaussian kernel, as wide as the sample deviation times n to the power of
    -1/5. Columns with up to ``max_values`` distinct values have no curve. Nulls don't count.
    """
    spark = df.sparkSession
    x = {c: F.col(c).cast("double") for c in columns}
    stats = df.agg(*[F.struct(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("low"), F.max(v).alias("high"),
                              F.approx_count_distinct(v).alias("values")).alias(c) for c, v in x.items()]).first()
    near = [c for c in columns if stats[c]["values"] <= 10 * max_values]
    exact = df.agg(*[F.count_distinct(x[c]).alias(c) for c in near]).first() if near else {}
    many = {c: stats[c] for c in columns if c not in near or exact[c] > max_values}
    schema = "column string, n long, h double, low double, step double, point int, x double"
    grid = [(c, s["n"], s["s"] * s["n"] ** -0.2, s["low"], (s["high"] - s["low"]) / (points - 1)) for c, s in many.items()]
    curve = spark.createDataFrame([(*g, i + 1, g[3] + i * g[4]) for g in grid for i in range(points)], schema)
    if not grid:
        return curve.select("column", "point", "x", F.lit(0.0).alias("density"))
    bins = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.floor((x[c] - low) / h * BINS_PER_WIDTH).alias(
        "bin"), x[c].alias("v")) for c, _, h, low, _ in grid])).alias("b")).select("b.*").where("v IS NOT NULL").groupBy(
        "column", "bin").agg(F.count("v").alias("held"), F.avg("v").alias("v"))
    # One row per column and one per point: sizes fixed by the parameters.
    widths = F.broadcast(spark.createDataFrame([(c, h, low, step) for c, _, h, low, step in grid],
                                               "column string, h double, low double, step double"))
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - REACH * F.col("h") - F.col("low")) / F.col("step"))).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + REACH * F.col("h") - F.col("low")) / F.col("step"))).cast("int")
    reached = bins.join(widths, "column").where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("i"))
    away = (F.col("low") + F.col("i") * F.col("step") - F.col("v")) / F.col("h")
    sums = reached.groupBy("column", (F.col("i") + 1).alias("point")).agg(F.sum(F.col("held") * F.exp(-away * away / 2)).alias("sum"))
    return curve.join(sums, ["column", "point"], "left").select("column", "point", "x", (
        F.coalesce("sum", F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))
