"""Kendall's tau-b of every pair of columns, exact and distributed.

    tau_b = (C - D) / sqrt((n0 - n1) (n0 - n2))

with C and D the concordant and discordant pairs of rows, n0 = n (n - 1) / 2
and n1, n2 the pairs tied in either column. Comparing every row with every
other is quadratic, and the usual sort-and-count-inversions method is one
sequential pass. Here each column is cut into value blocks at approximate
quantiles, every cut value forming a block of its own:

- pairs of rows in different blocks of both columns are settled by the
  block order alone, and are counted from grids of block counts. Block numbers
  are read as digits to the base ``radix``: the highest digits in which two
  rows differ say which grid counts them, so no grid outgrows ``radix`` squared,
  however many blocks there are;
- pairs in one block of the first column, and pairs in one block of the
  second column but different blocks of the first, are counted inside the
  block, one block per task, by sorting and counting inversions. The first
  needs the second column's values, the second only the first one's block numbers.

A block of one value holds no pair that needs counting (all its pairs are
ties), so a value that fills a third of a column is never handed to one
task; every other block holds about ``rows_per_block`` rows, at any table size.
What reaches the driver is the row count and, per column, one cut value for
every ``rows_per_block`` rows.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cornerstat.operators.correlate import MATRIX_SCHEMA
from cornerstat.session import shared_dir

COUNTS_SCHEMA = "i int, j int, conc long, disc long"


def tied_pairs(sorted_values: np.ndarray) -> int:
    """Pairs of equal values in an already sorted array."""
    if len(sorted_values) < 2:
        return 0
    starts = np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1], True])
    runs = np.diff(starts).astype(np.int64)
    return int((runs * (runs - 1) // 2).sum())


def strict_inversions(values: np.ndarray) -> int:
    """Pairs i < j with values[i] > values[j].

    Bottom-up merge: at each level the left and right runs of every pair of
    runs are compared with one binary search over all left runs at once.
    """
    n = len(values)
    if n < 2:
        return 0
    _, ranks = np.unique(values, return_inverse=True)
    ranks = ranks.astype(np.int64).ravel()
    span = int(ranks.max()) + 1
    index = np.arange(n, dtype=np.int64)
    total = 0
    width = 1
    while width < n:
        group = index // (2 * width)
        right = (index // width) % 2 == 1
        keys = group * span + ranks
        left_keys = keys[~right]
        right_group = group[right]
        above = np.searchsorted(left_keys, right_group * span + span, side="left")
        upto = np.searchsorted(left_keys, keys[right], side="right")
        total += int((above - upto).sum())
        ranks = np.sort(keys) - group * span
        width *= 2
    return total


def ordered_pair_counts(key: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """(concordant, discordant) among pairs with key_i < key_j strictly:
    concordant when y_i < y_j, discordant when y_i > y_j."""
    n = len(key)
    if n < 2:
        return 0, 0
    order = np.lexsort((y, key))
    k, v = key[order], y[order]
    discordant = strict_inversions(v)
    key_differs = n * (n - 1) // 2 - tied_pairs(k)
    both = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (v[1:] != v[:-1]), True])
    runs = np.diff(both).astype(np.int64)
    tied_both = int((runs * (runs - 1) // 2).sum())
    tied_y_only = tied_pairs(np.sort(v)) - tied_both
    return key_differs - tied_y_only - discordant, discordant


def _cut_values(df: DataFrame, columns: list[str], blocks: int) -> list[list[float]]:
    qs = [k / blocks for k in range(1, blocks)]
    accuracy = max(10_000, 20 * blocks)
    row = df.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c in columns]).first()
    return [sorted(set(float(v) for v in row[c])) for c in columns]


def _with_blocks(df: DataFrame, columns: list[str], cuts: list[list[float]]) -> DataFrame:
    """Block of every value: 2k - 1 for the k-th cut value itself, 2k for the
    values between the k-th and the next cut (0 below the first)."""
    buckets = [f"_bucket_{i}" for i in range(len(columns))]
    bucketed = Bucketizer(splitsArray=[[-math.inf, *c, math.inf] for c in cuts], inputCols=columns,
                          outputCols=buckets, handleInvalid="keep").transform(df)
    kind = "smallint" if 2 * max(map(len, cuts)) < 2 ** 15 else "int"  # each row sends its blocks out several times
    blocks = []
    for i, (c, cut) in enumerate(zip(columns, cuts)):
        k = F.col(buckets[i]).cast("int")
        values = F.from_json(F.lit(json.dumps(cut)), "array<double>")  # one constant, however many cuts
        at_cut = (k >= 1) & (F.element_at(values, F.greatest(k, F.lit(1))) == F.col(c))
        blocks.append((2 * k - at_cut.cast("int")).cast(kind).alias(f"_block_{i}"))
    return bucketed.select(*[F.col(c) for c in columns], *blocks)


def _block_rows(blocked: DataFrame, columns: list[str]) -> DataFrame:
    """Each row once for every column ``c`` whose value shares a block ``blk`` with other values.

    Only what is compared there goes along: the values ``vals`` of ``c`` and the
    columns after it, and the blocks ``blks`` of the columns before it.
    """
    blocks = [F.col(f"_block_{i}") for i in range(len(columns))]
    sent = [F.struct(F.lit(i).alias("c"), b.alias("blk"), F.array(*columns[i:]).alias("vals"),
                     F.slice(F.array(*blocks), 1, i).alias("blks")) for i, b in enumerate(blocks)]
    return blocked.select(F.inline(F.filter(F.array(*sent), lambda s: s["blk"] % 2 == 0)))


def _inside_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    c = int(pdf["c"].iloc[0])
    vals = np.stack(pdf["vals"].to_numpy())
    blks = np.stack(pdf["blks"].to_numpy())
    own = vals[:, 0]
    out = [(d, c, *ordered_pair_counts(blks[:, d], own)) for d in range(c)]
    out += [(c, c + d, *ordered_pair_counts(own, vals[:, d])) for d in range(1, vals.shape[1])]
    return pd.DataFrame(out, columns=["i", "j", "conc", "disc"])


def _digits(blocks: int, radix: int) -> int:
    """How many digits to the base ``radix`` the numbers below ``blocks`` have."""
    digits = 1
    while radix ** digits < blocks:
        digits += 1
    return digits


def _across_blocks():
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        size = int(max(pdf["a"].max(), pdf["b"].max())) + 1
        grid = np.zeros((size, size), dtype=np.int64)
        np.add.at(grid, (pdf["a"].to_numpy(), pdf["b"].to_numpy()), pdf["n"].to_numpy().astype(np.int64))
        upto = grid.cumsum(0).cumsum(1)
        before = np.zeros_like(grid)
        before[1:, :] = upto[:-1, :]
        lower = np.zeros_like(grid)
        lower[:, 1:] = before[:, :-1]
        higher = before[:, -1:] - before
        return pd.DataFrame({"i": [int(pdf["i"].iloc[0])], "j": [int(pdf["j"].iloc[0])],
                             "conc": [int((grid * lower).sum())], "disc": [int((grid * higher).sum())]})
    return count


def kendall_pairs(df: DataFrame, columns: list[str], rows_per_block: int = 50_000, radix: int = 1024) -> DataFrame:
    """Kendall's tau-b of every ordered pair of ``columns`` over the rows of
    ``df`` with all of them present; the diagonal is 1 and a constant column
    gives null. Returns (col_a, col_b, r).

    ``rows_per_block`` sets how many rows one task compares at a time, and
    ``radix`` squared how many counts it holds.
    """
    spark = df.sparkSession
    k = len(columns)
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    shared_dir(spark)
    vals = vals.checkpoint(eager=True)
    n = vals.count()
    if n == 0:
        cells = [(a, b, None) for a in columns for b in columns]
        return spark.createDataFrame(cells, MATRIX_SCHEMA)

    blocks = max(math.ceil(n / rows_per_block), 16)
    cuts = _cut_values(vals, columns, blocks)
    # Frequent values leave a column few distinct cuts and few rows to compare inside blocks. Such
    # columns come first: the earlier a column, the more values its rows take along.
    columns, cuts = zip(*sorted(zip(columns, cuts), key=lambda column: len(column[1])))
    columns, names = list(columns), F.array(*[F.lit(c) for c in columns])
    blocked = _with_blocks(vals, columns, cuts)
    block_cols = [F.col(f"_block_{i}") for i in range(k)]

    in_blocks = _block_rows(blocked, columns).groupBy("c", "blk").applyInPandas(_inside_blocks, COUNTS_SCHEMA)

    cells = (blocked
             .select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                                  block_cols[i].alias("a"), block_cols[j].alias("b"))
                                         for i in range(k) for j in range(i + 1, k)])).alias("e"))
             .groupBy("e.i", "e.j", "e.a", "e.b").agg(F.count(F.lit(1)).alias("n")))
    places = [radix ** p for p in range(_digits(2 * max(len(c) for c in cuts) + 1, radix))]

    def digit(block: str, place: int) -> list[Column]:
        return [F.expr(f"{block} div {place * radix}").alias(f"{block}_above"),
                F.expr(f"{block} div {place} % {radix}").cast("int").alias(block)]

    grids = F.array(*[F.struct(F.lit(p).alias("a_place"), F.lit(q).alias("b_place"), *digit("a", p), *digit("b", q))
                      for p in places for q in places])
    grid_key = ["i", "j", "a_place", "b_place", "a_above", "b_above"]
    across = (cells.select("i", "j", "n", F.explode(grids).alias("g")).select("i", "j", "n", "g.*")
              .groupBy(*grid_key, "a", "b").agg(F.sum("n").alias("n"))
              .groupBy(*grid_key).applyInPandas(_across_blocks(), COUNTS_SCHEMA))

    pairs = in_blocks.unionByName(across).groupBy("i", "j").agg(F.sum("conc").alias("conc"),
                                                                 F.sum("disc").alias("disc"))

    n0 = n * (n - 1) // 2
    ties = (blocked.select(F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).alias("v"))
                                               for i, c in enumerate(columns)])).alias("e"))
            .groupBy("e.c", "e.v").agg(F.count(F.lit(1)).alias("t"))
            .groupBy("c").agg(F.sum(F.expr("t * (t - 1) div 2")).alias("tied"))
            .select("c", (F.lit(n0) - F.col("tied")).alias("untied")))

    ta, tb = ties.alias("ta"), ties.alias("tb")
    off = (pairs.join(F.broadcast(ta), F.col("i") == F.col("ta.c"))
           .join(F.broadcast(tb), F.col("j") == F.col("tb.c"))
           .select("i", "j", F.when((F.col("ta.untied") > 0) & (F.col("tb.untied") > 0),
                                    (F.col("conc") - F.col("disc")).cast("double")
                                    / F.sqrt(F.col("ta.untied").cast("double") * F.col("tb.untied").cast("double")))
                   .alias("r")))
    diagonal = ties.select(F.col("c").alias("i"), F.col("c").alias("j"),
                           F.when(F.col("untied") > 0, F.lit(1.0)).alias("r"))
    both = off.unionByName(off.select(F.col("j").alias("i"), F.col("i").alias("j"), "r")).unionByName(diagonal)
    return both.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"),
                       F.col("r").cast("double").alias("r"))


def flag_kendall_pairs(df: DataFrame, columns: list[str], flags: list[str], spearman: DataFrame) -> DataFrame:
    """Kendall's tau-b of the ordered pairs with at least one of ``flags``, from Spearman's coefficients of all pairs.

    A flag holds nothing but 0 and 1. Its concordant less discordant pairs with another column follow from the
    sum of that column's ranks where the flag is 1, so tau-b is Spearman's coefficient times a factor of the
    column's ties alone: sqrt(2 (n^3 - n - sum(t^3 - t)) / (3 n (n^2 - sum(t^2)))). For two flags it is 1.
    """
    t = F.col("t").cast("double")
    ties = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v"))
                                          for c in columns])).alias("e"))
            .groupBy("e.c", "e.v").agg(F.count(F.lit(1)).alias("t"))
            .groupBy("c").agg(F.sum(t).alias("n"), F.sum(t * t).alias("t2"), F.sum(t * t * t - t).alias("t3")))
    n = F.col("n")
    factors = {r.c: r.f for r in ties.select("c", F.sqrt(F.try_divide(
        2 * (n * n * n - n - F.col("t3")), 3 * n * (n * n - F.col("t2")))).alias("f")).collect()}
    factor = F.lit(1.0)
    for c in columns:
        factor = F.when((F.col("col_a") == c) | (F.col("col_b") == c), F.lit(factors.get(c))).otherwise(factor)
    return spearman.where(F.col("col_a").isin(flags) | F.col("col_b").isin(flags)).select(
        "col_a", "col_b", (F.col("r") * factor).alias("r"))
