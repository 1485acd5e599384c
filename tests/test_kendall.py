import itertools
import math

import numpy as np
import pytest
from hypothesis import given, strategies as st

from cornerstat.operators.kendall import (
    _block_rows, flag_kendall_pairs, kendall_pairs, ordered_pair_counts, strict_inversions,
)
from cornerstat.operators.ranks import spearman_pairs


def brute_inversions(v):
    return sum(1 for i, j in itertools.combinations(range(len(v)), 2) if v[i] > v[j])


def brute_tau(x, y):
    s = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i, j in itertools.combinations(range(len(x)), 2))
    n0 = len(x) * (len(x) - 1) // 2

    def untied(v):
        _, t = np.unique(v, return_counts=True)
        return n0 - int((t * (t - 1) // 2).sum())

    ux, uy = untied(x), untied(y)
    return None if ux == 0 or uy == 0 else s / math.sqrt(ux * uy)


@given(st.lists(st.integers(-5, 5), max_size=60))
def test_inversions_match_brute_force(v):
    assert strict_inversions(np.array(v, dtype=float)) == brute_inversions(v)


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6)), max_size=50))
def test_ordered_pair_counts_match_brute_force(pairs):
    key = np.array([p[0] for p in pairs], dtype=float)
    y = np.array([p[1] for p in pairs], dtype=float)
    conc = disc = 0
    for i, j in itertools.permutations(range(len(pairs)), 2):
        if key[i] < key[j]:
            conc += y[i] < y[j]
            disc += y[i] > y[j]
    assert ordered_pair_counts(key, y) == (conc, disc)


def skewed_rows(n=300, seed=7):
    # Made-up rows: column a has one value in a third of the rows, b is
    # continuous, c has few values, d is constant and e mirrors a.
    rng = np.random.default_rng(seed)
    a = np.where(rng.random(n) < 1 / 3, 2.5, rng.integers(0, 40, n).astype(float))
    b = rng.normal(size=n).round(2) + a / 10
    c = rng.integers(0, 3, n).astype(float)
    d = np.full(n, 4.0)
    e = -a
    return {"a": a, "b": b, "c": c, "d": d, "e": e}


@pytest.mark.parametrize("rows_per_block, radix", [(10, 1024), (3, 8)])
def test_kendall_matches_brute_force_with_a_hot_value(spark, rows_per_block, radix):
    data = skewed_rows()
    cols = list(data)
    rows = [tuple(float(data[c][i]) for c in cols) for i in range(len(data["a"]))]
    rows.append((None, 1.0, 1.0, 4.0, 0.0))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    got = {(r.col_a, r.col_b): r.r for r in kendall_pairs(df, cols, rows_per_block, radix).collect()}
    assert len(got) == len(cols) ** 2
    for a, b in itertools.product(cols, cols):
        want = (None if len(set(data[a])) < 2 else 1.0) if a == b else brute_tau(data[a], data[b])
        if want is None:
            assert got[(a, b)] is None, (a, b)
        else:
            assert abs(got[(a, b)] - want) < 1e-12, (a, b, got[(a, b)], want)


def test_a_block_gets_only_what_it_compares(spark):
    blocked = spark.createDataFrame([(1.0, 2.0, 3.0, 0, 3, 4)], "a double, b double, c double, _block_0 int, _block_1 int, _block_2 int")
    # b is a cut value, so its block holds nothing to compare.
    assert sorted(tuple(r) for r in _block_rows(blocked, ["a", "b", "c"]).collect()) == [
        (0, 0, [1.0, 2.0, 3.0], []), (2, 4, [3.0], [0, 3])]


def test_flag_pairs_follow_from_ranks(spark):
    rng = np.random.default_rng(5)
    a, f = rng.integers(0, 7, 60), rng.integers(0, 2, 60)
    cols = {"a": a, "b": rng.random(60), "same": np.ones(60), "f": f, "g": (a > 3).astype(int), "none": np.zeros(60)}
    df = spark.createDataFrame([[float(cols[c][i]) for c in cols] for i in range(60)], list(cols)).cache()
    numbers, flags = ["a", "b", "same"], ["f", "g", "none"]
    spearman = spearman_pairs(df, numbers, flags)
    want = {(r.col_a, r.col_b): r.r for r in spearman_pairs(df, list(cols)).collect()}
    assert {(r.col_a, r.col_b): r.r for r in spearman.collect()} == pytest.approx(want, abs=1e-12, nan_ok=True)
    want = {(r.col_a, r.col_b): r.r for r in kendall_pairs(df, list(cols)).collect()}
    got = {(r.col_a, r.col_b): r.r for r in flag_kendall_pairs(df, numbers, flags, spearman).collect()}
    assert len(got) == 36 - 9
    assert got == pytest.approx({pair: want[pair] for pair in got}, abs=1e-12)
