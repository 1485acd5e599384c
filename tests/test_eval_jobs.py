import pytest

from cornerstat.operators import evaluate as E
from cornerstat.plans import eval_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.confusion_matrix, J.CONFUSION_MATRIX_SQL),
    (J.classification_metrics, J.CLASSIFICATION_METRICS_SQL),
    (J.roc_auc, J.ROC_AUC_SQL),
    (J.brier_score, J.BRIER_SCORE_SQL),
    (J.compare_models, J.COMPARE_MODELS_SQL),
    (J.best_model_per_metric, J.BEST_MODEL_PER_METRIC_SQL),
    (J.betting_returns, J.BETTING_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_zero_denominators(spark):
    # A model that always predicts red on an all-red truth: blue precision,
    # recall and F1 have zero denominators and count as 1; kappa is null.
    rows = [("m", "v", f"f{i}", 0, 0, 0.1) for i in range(4)]
    df = spark.createDataFrame(rows, "model string, variant string, fight_id string, label int, "
                                     "prediction int, probability double")
    m = E.classification_metrics(df).collect()[0].asDict()
    assert m["precision_blue"] == 1.0 and m["recall_blue"] == 1.0 and m["f1_blue"] == 1.0
    assert m["accuracy"] == 1.0 and m["balanced_accuracy"] == 1.0 and m["f1_macro"] == 1.0
    assert m["mcc"] == 0.0 and m["kappa"] is None
    assert E.roc_auc(df).count() == 0


def test_auc_ties_count_half(spark):
    rows = [("m", "v", "a", 1, 1, 0.5), ("m", "v", "b", 0, 1, 0.5), ("m", "v", "c", 1, 1, 0.9),
            ("m", "v", "d", 0, 0, 0.1)]
    df = spark.createDataFrame(rows, "model string, variant string, fight_id string, label int, "
                                     "prediction int, probability double")
    # positives 0.5, 0.9 against negatives 0.5, 0.1: (0.5 + 1 + 1 + 1) / 4
    assert E.roc_auc(df).collect()[0]["roc_auc"] == pytest.approx(0.875)


def test_auc_of_close_probabilities_uses_many_ranges(spark):
    from cornerstat.operators.history import in_ranges

    rows = [("m", "v", i % 3 == 0, 0.5 + i * 1e-9) for i in range(3000)]
    df = spark.createDataFrame(rows, "model string, variant string, blue boolean, probability double").selectExpr(
        "model", "variant", "int(blue) AS label", "0 AS prediction", "probability")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(df, ["model", "variant", "probability"]).groupBy("_chunk").count().collect()]
        got = E.roc_auc(df).first().roc_auc
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 4 and max(sizes) < 1000
    blue, red = [p for *_, b, p in rows if b], [p for *_, b, p in rows if not b]
    assert abs(got - sum(b > r for b in blue for r in red) / (len(blue) * len(red))) < 1e-12
