"""Evaluation of held-out predictions, per model and variant.

Input rows carry ``label`` (truth), ``prediction`` and ``probability``
(P(label 1), possibly null). Class 1 (blue) is positive. Everything is one
grouped aggregate per model, partially aggregated before its shuffle, so the
work per model stays bounded however many rows a model has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cornerstat.functions.exprs import r4
from cornerstat.operators.history import Agg, in_ranges, prior_aggregates

GROUP = ["model", "variant"]

METRIC_NAMES = ("accuracy", "balanced_accuracy", "precision_red", "recall_red", "f1_red",
                "precision_blue", "recall_blue", "f1_blue", "f1_macro", "mcc", "kappa")


def confusion_counts(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """tp, tn, fp, fn and n per group."""
    lab, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*group).agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """One row per group, label and prediction in {0, 1}; empty cells are 0."""
    cells = F.array(*[F.struct(F.lit(l).alias("label"), F.lit(p).alias("prediction"), F.col(c).alias("n"))
                      for l, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return confusion_counts(scored, group).select(*group, F.inline(cells))


def _ratio_or_one(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(1.0))


def classification_metrics(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """The eleven count-based metrics per group, rounded to four places.

    Precision, recall and F1 are 1 at a zero denominator; balanced accuracy
    averages the recalls of classes present in the truth; macro F1 averages
    the F1 of classes present in truth or prediction; MCC is 0 at a zero
    denominator; kappa is null when chance agreement is 1.
    """
    c = confusion_counts(scored, group)
    tp, tn, fp, fn, n = [F.col(x).cast("double") for x in ("tp", "tn", "fp", "fn", "n")]
    rec_red, rec_blue = _ratio_or_one(tn, tn + fp), _ratio_or_one(tp, tp + fn)
    f1_red = _ratio_or_one(2 * tn, 2 * tn + fp + fn)
    f1_blue = _ratio_or_one(2 * tp, 2 * tp + fp + fn)
    in_truth_red, in_truth_blue = (tn + fp) > 0, (tp + fn) > 0
    in_any_red, in_any_blue = (tn + fp + fn) > 0, (tp + fp + fn) > 0

    def mean_present(a, pa, b, pb):
        k = pa.cast("double") + pb.cast("double")
        return F.when(k > 0, (F.when(pa, a).otherwise(0.0) + F.when(pb, b).otherwise(0.0)) / k)

    margins = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    mcc = F.when(margins > 0, (tp * tn - fp * fn) / F.sqrt(margins)).otherwise(F.lit(0.0))
    po = (tp + tn) / n
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
    kappa = F.when(pe != 1.0, (po - pe) / (F.lit(1.0) - pe))
    metrics = {
        "accuracy": (tp + tn) / n,
        "balanced_accuracy": mean_present(rec_red, in_truth_red, rec_blue, in_truth_blue),
        "precision_red": _ratio_or_one(tn, tn + fn),
        "recall_red": rec_red,
        "f1_red": f1_red,
        "precision_blue": _ratio_or_one(tp, tp + fp),
        "recall_blue": rec_blue,
        "f1_blue": f1_blue,
        "f1_macro": mean_present(f1_red, in_any_red, f1_blue, in_any_blue),
        "mcc": mcc,
        "kappa": kappa,
    }
    return c.select(*group, *[r4(v).alias(k) for k, v in metrics.items()])


def roc_auc(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Area under the ROC curve: the chance that a random positive outranks a
    random negative, ties counting one half. Rows with a null probability are
    ignored; a group left with one class has no row.

    Rows are first counted per distinct probability (partial aggregation), and
    the running count of negatives below each probability comes from the
    two-level prefix sum over ranges of probabilities. Spark cuts the ranges by
    the values themselves, so one model's rows never meet in a single task,
    however closely its probabilities lie together.
    """
    p = F.col("probability")
    counts = (scored.filter(p.isNotNull())
              .groupBy(*group, "probability")
              .agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")))
    below = prior_aggregates(in_ranges(counts, [*group, "probability"]), group, ["probability"], [Agg("neg_below", "sum", F.col("n0"))])
    return (below.groupBy(*group)
            .agg(F.sum(F.col("n1") * (F.col("neg_below") + F.col("n0") * 0.5)).alias("_wins"),
                 F.sum("n0").alias("_n0"), F.sum("n1").alias("_n1"))
            .filter((F.col("_n0") > 0) & (F.col("_n1") > 0))
            .select(*group, (F.col("_wins") / (F.col("_n0") * F.col("_n1"))).alias("roc_auc")))


def brier_score(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Mean squared error of the probability, over rows that have one."""
    return (scored.filter(F.col("probability").isNotNull())
            .groupBy(*group)
            .agg(F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("brier")))


def compare_models(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Long table (group, metric, value) of every metric a model has."""
    metrics = classification_metrics(scored, group)
    long = metrics.unpivot(group, list(METRIC_NAMES), "metric", "value")
    auc = roc_auc(scored, group).select(*group, F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    brier = brier_score(scored, group).select(*group, F.lit("brier").alias("metric"), F.col("brier").alias("value"))
    return long.unionByName(auc).unionByName(brier)


def best_model_per_metric(compared: DataFrame, within: str = "variant",
                          lower_is_better: tuple[str, ...] = ("brier",)) -> DataFrame:
    """The best model per variant and metric: highest value, lowest for the
    metrics in ``lower_is_better``; ties go to the model name that sorts
    first. The input has one row per model and metric, so it is small."""
    signed = F.when(F.col("metric").isin(*lower_is_better), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy(within, "metric").orderBy(signed.desc_nulls_last(), F.col("model").asc())
    return (compared.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(within, "metric", "model", "value"))
