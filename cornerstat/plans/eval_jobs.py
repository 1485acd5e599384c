"""Jobs over stored held-out predictions (``model_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.operators import evaluate as E
from cornerstat.plans.legacy_jobs import ATTACH_ODDS_SQL, attach_odds
from cornerstat.sources.tables import read_table


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts by true and predicted class for every model, all four cells."""
    return E.confusion_matrix(_scores(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Eleven count-based metrics per model."""
    return E.classification_metrics(_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve per model with probabilities."""
    return E.roc_auc(_scores(spark, root))


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared probability error per model with probabilities."""
    return E.brier_score(_scores(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """All metrics of every model in one long table."""
    return E.compare_models(_scores(spark, root))


def best_model_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """The best model for every metric within each variant."""
    return E.best_model_per_metric(E.compare_models(_scores(spark, root)))


def betting_returns(spark: SparkSession, root: str) -> DataFrame:
    """What one unit on each prediction would have returned at the bookmakers' odds, beside always backing red.

    Bouts without both odds are scored, but not bet on.
    """
    odds = attach_odds(spark, root).where("red_odds != 0 AND blue_odds != 0").select("fight_id", "red_odds", "blue_odds")
    red, blue = (F.when(F.col("label") != side, -1.0).when(F.col(c) > 0, F.col(c) / 100).otherwise(-100 / F.col(c))
                 for side, c in enumerate(("red_odds", "blue_odds")))
    own = F.when(F.col("prediction") == 0, red).otherwise(blue)
    bets = _scores(spark, root).join(odds, "fight_id", "left").withColumn("bet", F.col("red_odds").isNotNull())
    zero = F.lit(0.0)
    return bets.groupBy("model", "variant").agg(
        F.count("fight_id").alias("n_scored"), F.count_if("bet").alias("n_bets"),
        F.count_if(F.col("bet") & (F.col("prediction") == F.col("label"))).alias("n_won"),
        F.coalesce(F.sum(F.when(F.col("bet"), own)), zero).alias("profit"),
        F.avg(F.when(F.col("bet"), own)).alias("return_on_stake"),
        F.coalesce(F.sum(F.when(F.col("bet"), red)), zero).alias("red_profit"))


BETTING_RETURNS_SQL = f"""
WITH o AS ({ATTACH_ODDS_SQL}),
b AS (SELECT s.*, o.red_odds <> 0 AND o.blue_odds <> 0 AS bet,
        CASE WHEN s.label = 1 THEN -1 WHEN red_odds > 0 THEN red_odds / 100 ELSE 100 / abs(red_odds) END AS red,
        CASE WHEN s.label = 0 THEN -1 WHEN blue_odds > 0 THEN blue_odds / 100 ELSE 100 / abs(blue_odds) END AS blue
      FROM model_scores s LEFT JOIN o USING (fight_id))
SELECT model, variant, count(*) AS n_scored, count(*) FILTER (WHERE bet) AS n_bets,
  count(*) FILTER (WHERE bet AND prediction = label) AS n_won,
  coalesce(sum(CASE prediction WHEN 0 THEN red ELSE blue END) FILTER (WHERE bet), 0)::DOUBLE AS profit,
  avg(CASE prediction WHEN 0 THEN red ELSE blue END) FILTER (WHERE bet) AS return_on_stake,
  coalesce(sum(red) FILTER (WHERE bet), 0)::DOUBLE AS red_profit
FROM b GROUP BY model, variant
"""

CONFUSION_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT model, variant FROM model_scores),
cells(label, prediction) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT g.model, g.variant, c.label::INT AS label, c.prediction::INT AS prediction,
  (SELECT count(*) FROM model_scores s WHERE s.model = g.model AND s.variant = g.variant
     AND s.label = c.label AND s.prediction = c.prediction)::BIGINT AS n
FROM g, cells c
"""

_COUNTS_SQL = """
WITH c AS (
  SELECT model, variant,
    count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
    count(*)::DOUBLE AS n
  FROM model_scores GROUP BY model, variant),
m AS (
  SELECT model, variant,
    (tp + tn) / n AS accuracy,
    ((CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END) + (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END))
      / ((tn + fp > 0)::INT + (tp + fn > 0)::INT) AS balanced_accuracy,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 1 END AS precision_red,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 1 END AS recall_red,
    CASE WHEN 2 * tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 1 END AS f1_red,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1 END AS precision_blue,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 1 END AS recall_blue,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 1 END AS f1_blue,
    ((CASE WHEN tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END)
      + (CASE WHEN tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END))
      / ((tn + fp + fn > 0)::INT + (tp + fp + fn > 0)::INT) AS f1_macro,
    CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
         THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
    CASE WHEN ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) <> 1
         THEN ((tp + tn) / n - ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n))
              / (1 - ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)) END AS kappa
  FROM c)
"""

_R4 = "round_even({0} * 10000, 0) / 10000 AS {0}"
_METRICS = ("accuracy", "balanced_accuracy", "precision_red", "recall_red", "f1_red", "precision_blue",
            "recall_blue", "f1_blue", "f1_macro", "mcc", "kappa")

CLASSIFICATION_METRICS_SQL = (_COUNTS_SQL + "SELECT model, variant, "
                              + ", ".join(_R4.format(x) for x in _METRICS) + " FROM m")

ROC_AUC_SQL = """
WITH s AS (SELECT model, variant, label, probability FROM model_scores WHERE probability IS NOT NULL),
pairs AS (
  SELECT p.model, p.variant,
    sum(CASE WHEN p.probability > q.probability THEN 1.0 WHEN p.probability = q.probability THEN 0.5 ELSE 0 END) AS w,
    count(*) AS k
  FROM s p JOIN s q ON p.model = q.model AND p.variant = q.variant AND p.label = 1 AND q.label = 0
  GROUP BY p.model, p.variant)
SELECT model, variant, w / k AS roc_auc FROM pairs
"""

BRIER_SCORE_SQL = """
SELECT model, variant, avg(pow(probability - label, 2)) AS brier
FROM model_scores WHERE probability IS NOT NULL GROUP BY model, variant
"""

COMPARE_MODELS_BASE_SQL = (_COUNTS_SQL + """,
r AS (SELECT model, variant, """ + ", ".join(_R4.format(x) for x in _METRICS) + """ FROM m),
long AS (SELECT model, variant, metric, value FROM r
  UNPIVOT INCLUDE NULLS (value FOR metric IN (""" + ", ".join(_METRICS) + """))),
s AS (SELECT model, variant, label, probability FROM model_scores WHERE probability IS NOT NULL),
pairs AS (
  SELECT p.model, p.variant,
    sum(CASE WHEN p.probability > q.probability THEN 1.0 WHEN p.probability = q.probability THEN 0.5 ELSE 0 END)
      / count(*) AS roc_auc
  FROM s p JOIN s q ON p.model = q.model AND p.variant = q.variant AND p.label = 1 AND q.label = 0
  GROUP BY p.model, p.variant),
b AS (SELECT model, variant, avg(pow(probability - label, 2)) AS brier FROM s GROUP BY model, variant),
compared AS (
  SELECT model, variant, metric, value FROM long
  UNION ALL SELECT model, variant, 'roc_auc', roc_auc FROM pairs
  UNION ALL SELECT model, variant, 'brier', brier FROM b)
""")

COMPARE_MODELS_SQL = COMPARE_MODELS_BASE_SQL + "SELECT model, variant, metric, value FROM compared"

BEST_MODEL_PER_METRIC_SQL = COMPARE_MODELS_BASE_SQL + """
SELECT variant, metric, model, value FROM (
  SELECT *, row_number() OVER (PARTITION BY variant, metric
    ORDER BY CASE WHEN metric = 'brier' THEN -value ELSE value END DESC NULLS LAST, model) AS rn
  FROM compared) WHERE rn = 1
"""
