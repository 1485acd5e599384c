import math

import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from cornerstat.operators import prepare as P
from cornerstat.plans import prep_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.stratified_split, J.STRATIFIED_SPLIT_SQL),
    (J.label_distribution, J.LABEL_DISTRIBUTION_SQL),
    (J.validate_training_table, J.VALIDATE_TRAINING_TABLE_SQL),
    (J.infer_roles, J.INFER_ROLES_SQL),
    (J.standard_scale, J.STANDARD_SCALE_SQL),
    (J.minmax_scale, J.MINMAX_SCALE_SQL),
    (J.robust_scale, J.ROBUST_SCALE_SQL),
    (J.one_hot_encode, J.ONE_HOT_ENCODE_SQL),
    (J.summarize_dataset, J.SUMMARIZE_DATASET_SQL),
    (J.feature_distributions, J.FEATURE_DISTRIBUTIONS_SQL),
    (J.pearson_correlation, J.PEARSON_CORRELATION_SQL),
    (J.spearman_correlation, J.SPEARMAN_CORRELATION_SQL),
    (J.kendall_correlation, J.KENDALL_CORRELATION_SQL),
    (J.correlated_features, J.CORRELATED_FEATURES_SQL),
    (J.top_correlations, J.TOP_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sample(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, tol=1e-7)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, tol=1e-7)


@given(st.dictionaries(st.integers(0, 3), st.integers(0, 500), min_size=1, max_size=4),
       st.sampled_from([0.1, 0.2, 0.25, 0.5]))
def test_quota_total_and_proportions(counts, size):
    quota = P.test_quota(counts, size)
    n = sum(counts.values())
    assert sum(quota.values()) == min(n, math.ceil(size * n - 1e-9))
    for k, v in counts.items():
        assert 0 <= quota[k] <= v
        assert abs(quota[k] - size * v) <= 1 + 1e-9


def test_wide_vocabularies_are_encoded_as_sparse_vectors(spark):
    n = 100_000
    rows = spark.range(n + 10).select(F.when(F.col("id") < n, "train").otherwise("test").alias("split"),
                                      F.when(F.col("id") != 7, F.format_string("%06d", "id")).alias("name"))
    encoded = P.one_hot_vectors(rows, "name", P.level_table(rows, "name"))
    some = {r.name: r.name_levels for r in encoded.where("name IS NULL OR name % 33333 = 0 OR split = 'test'").collect()}
    assert {v.size for v in some.values()} == {n - 1}
    found = {name: list(v.indices) for name, v in some.items()}
    assert found == {"000000": [0], "033333": [33332], "066666": [66665], "099999": [99998], None: [],
                     **{f"{n + i}": [] for i in range(10)}}


def test_fighters_share_one_encoding(spark, sf0001):
    places = {}
    rows = J.encode_fighters(spark, sf0001).join(
        spark.read.parquet(f"{sf0001}/bout_details.parquet").select("fight_id", "r_id", "b_id").distinct(), "fight_id").collect()
    for r in rows:
        for fighter, vector in ((r.r_id, r.r_id_levels), (r.b_id, r.b_id_levels)):
            assert r.split == "test" or len(vector.indices) == 1
            assert places.setdefault(fighter, list(vector.indices)) == list(vector.indices)
    known = [p[0] for p in places.values() if p]
    assert sorted(known) == list(range(len(known)))


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"{i:016x}", i % 3) for i in range(5003)]
    df = spark.createDataFrame(rows, "fight_id string, label int")
    a = {r.fight_id: r.split for r in P.stratified_split(df.repartition(7)).collect()}
    b = {r.fight_id: r.split for r in P.stratified_split(df.repartition(2)).collect()}
    assert a == b
    quota = P.test_quota({0: 1668, 1: 1668, 2: 1667}, 0.2)
    for label, q in quota.items():
        assert sum(1 for fid, lab in rows if lab == label and a[fid] == "test") == q


def test_robust_approx_quantiles_within_one_percent(spark, sf001):
    df = J.split_dataset(spark, sf001)
    exact = P.fit_scaler(df, J.NUMERIC_COLUMNS, "robust")
    approx = P.fit_scaler(df, J.NUMERIC_COLUMNS, "robust_approx")
    train = df.filter(F.col("split") == "train")
    n = train.count()
    for c in J.NUMERIC_COLUMNS:
        med = approx.centre[c]
        below = train.filter(F.col(c) < med).count()
        at_most = train.filter(F.col(c) <= med).count()
        assert below - 0.01 * n <= 0.5 * (n - 1) + 1 and at_most + 0.01 * n >= 0.5 * (n - 1), c
    assert J.robust_scale_approx(spark, sf001).count() == n + df.filter(F.col("split") == "test").count()
    assert set(exact.columns) == set(approx.columns)


def test_noise_is_uniform_and_stable(spark, sf001):
    a = J.add_noise_feature(spark, sf001)
    vals = [r.Random_Noise for r in a.collect()]
    assert all(0.0 <= v < 1.0 for v in vals)
    assert abs(sum(vals) / len(vals) - 0.5) < 0.05
    again = {r.fight_id: r.Random_Noise for r in J.add_noise_feature(spark, sf001).collect()}
    assert {r.fight_id: r.Random_Noise for r in a.collect()} == again


def test_validation_can_fail_the_job(spark, odd):
    checks = {r.check: r for r in J.validate_training_table(spark, odd).collect()}
    if not checks["no_nulls"].passed:
        with pytest.raises(J.ValidationError):
            J.validate_training_table(spark, odd, fail=True)


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    n = 6000
    heavy = np.where(np.arange(n) % 3 == 0, 5.0, rng.normal(0, 10, n))
    wide = rng.integers(-50, 50, n).astype(float)
    rows = [(float(heavy[i]), None if i % 11 == 0 else float(wide[i]), 1.5 if i == 0 else None)
            for i in range(n)]
    df = spark.createDataFrame(rows, "heavy double, wide double, single double")
    probs = [0.25, 0.5, 0.75]
    got = P.exact_quantiles(df, ["heavy", "wide", "single"], probs, accuracy=100, bracket_rows=40)
    want_wide = np.array([r[1] for r in rows if r[1] is not None])
    assert np.allclose(got["heavy"], np.quantile(heavy, probs))
    assert np.allclose(got["wide"], np.quantile(want_wide, probs))
    assert got["single"] == [1.5, 1.5, 1.5]
    direct = P.exact_quantiles(df, ["heavy", "wide"], probs)
    assert np.allclose(direct["heavy"], got["heavy"]) and np.allclose(direct["wide"], got["wide"])


def test_split_follows_tables_replaced_in_place(spark, sf001, odd, tmp_path):
    names = ("bout_details", "bout_results", "fighter_profiles")
    for root in (sf001, odd):
        for name in names:
            spark.read.parquet(f"{root}/{name}.parquet").coalesce(1).write.mode("overwrite").parquet(
                f"{tmp_path}/{name}.parquet")
        want = J.dataset(spark, root).select("fight_id")
        got = J.split_dataset(spark, str(tmp_path)).select("fight_id")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_correlations_join_the_bouts_once(spark, sf0001, monkeypatch):
    split, read = P.stratified_split, []
    monkeypatch.setattr(P, "stratified_split", lambda df, **k: read.extend(df.inputFiles()) or split(df, **k))
    J.pearson_correlation(spark, sf0001)
    assert read and not [f for f in read if f.startswith(f"file://{sf0001}")]


def test_constant_column_has_no_correlation(spark):
    from cornerstat.operators.correlate import pearson_pairs

    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 1.0), (4.0, 5.0, 3.0)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in pearson_pairs(df, ["a", "b", "c"]).collect()}
    assert r["a", "a"] == 1.0 and r["a", "c"] is not None
    assert all(v is None for k, v in r.items() if "b" in k)



def test_quantile_between_two_heavy_values(spark):
    df = spark.range(4000).selectExpr("CASE WHEN id < 2000 THEN 1.0D ELSE 2.0D END AS x")
    assert P.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], accuracy=100, bracket_rows=10)["x"] == [1.0, 1.5, 2.0]


def test_split_is_written_raw_and_processed(spark, sf0001, tmp_path):
    split = J.stratified_split(spark, sf0001, str(tmp_path / "out"))
    for part in ("train", "test"):
        n = split.where(split.split == part).count()
        assert n == spark.read.parquet(str(tmp_path / "out/raw" / part)).count() > 0
        assert n == spark.read.parquet(str(tmp_path / "out/processed" / part)).count()


def test_density_curves_follow_the_exact_density(spark, sf0001):
    from tests.oracle import duck

    got = J.density_curves(spark, sf0001).toPandas().set_index(["column", "point"])
    want = duck(sf0001, J.DENSITY_CURVES_SQL).set_index(["column", "point"]).loc[got.index]
    assert len(got) == len(want) == 200 * len(set(want.index.get_level_values(0))) > 0
    assert ((got.x - want.x).abs() < 1e-9).all()
    allowed = (0.01 * want.density).combine(0.001 * want.groupby("column").density.transform("max"), max)
    assert ((got.density - want.density).abs() <= allowed).all()


def test_density_curve_of_repeated_values(spark):
    from cornerstat.operators.density import density_curves

    values = [float(i % 13) for i in range(390)] + [None, 40.0]
    got = density_curves(spark.createDataFrame([(v, 1.0) for v in values], "v double, same double"), ["v", "same"]).collect()
    known = [v for v in values if v is not None]
    mean = sum(known) / len(known)
    h = math.sqrt(sum((v - mean) ** 2 for v in known) / (len(known) - 1)) * len(known) ** -0.2
    assert len(got) == 200 and {r.column for r in got} == {"v"}
    exact = {r.point: sum(math.exp(-((r.x - v) / h) ** 2 / 2) for v in known) / (len(known) * h * math.sqrt(2 * math.pi)) for r in got}
    assert all(abs(r.density - exact[r.point]) <= 0.001 * max(exact.values()) for r in got)


def test_spearman_with_a_value_that_half_of_the_rows_share(spark):
    import pandas as pd

    from cornerstat.operators.ranks import spearman_pairs

    rows = [(float(0 if i % 2 else i % 17), float((i * 7) % 23), 1.0) for i in range(500)]
    got = {(r.col_a, r.col_b): r.r for r in spearman_pairs(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    want = pd.DataFrame(rows, columns=list("abc")).rank().corr()
    assert abs(got["a", "b"] - want.loc["a", "b"]) < 1e-12 and got["a", "a"] == 1 and got["a", "c"] is None


def test_processed_correlation_has_all_three_coefficients(spark, sf0001):
    import numpy as np

    got = J.processed_correlation(spark, sf0001).toPandas().set_index(["col_a", "col_b"])
    df = J.split_dataset(spark, sf0001).where("split = 'train'").toPandas()
    for v in df.division.unique():
        df[f"division_{v}"] = (df.division == v).astype(float)
    names = [c for c in df.columns if c in J.NUMERIC_COLUMNS or c.startswith("division_")]
    assert len(got) == len(names) ** 2
    data = df[names].astype(float)
    signs = {c: np.sign(data[c].to_numpy()[:, None] - data[c].to_numpy()) for c in names}
    for kind, want in (("pearson", data.corr()), ("spearman", data.rank().corr())):
        for a in names:
            for b in names:
                assert abs(got.loc[(a, b), kind] - want.loc[a, b]) < 1e-8, (kind, a, b)
    for a in names[::3]:
        for b in names[::4]:
            tau = (signs[a] * signs[b]).sum() / math.sqrt((signs[a] ** 2).sum() * (signs[b] ** 2).sum())
            assert abs(got.loc[(a, b), "kendall"] - tau) < 1e-9, (a, b)
