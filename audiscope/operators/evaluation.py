"""Evaluation of predictions against rule labels.

These metrics measure agreement with the phrase rule, not true ownership:
the rule's phrases are part of the features.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiscope.config import ROC_BINS
from audiscope.operators.ordering import with_running_total


def confusion_matrix(scored: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn, fn, in one pass."""
    label, pred = F.col(label_col), F.col(prediction_col)
    return scored.agg(
        F.count_if((label == 1) & (pred == 1.0)).cast("bigint").alias("tp"),
        F.count_if((label == 0) & (pred == 1.0)).cast("bigint").alias("fp"),
        F.count_if((label == 0) & (pred == 0.0)).cast("bigint").alias("tn"),
        F.count_if((label == 1) & (pred == 0.0)).cast("bigint").alias("fn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall to tp/fp/tn/fn; null for an empty divisor."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "*",
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
    )


def classification_metrics(scored: DataFrame, label_col: str = "label",
                           prediction_col: str = "prediction") -> DataFrame:
    """One row: accuracy, precision, recall."""
    return metrics_from_counts(confusion_matrix(scored, label_col, prediction_col)).select(
        "accuracy", "precision", "recall")


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Exact area under the ROC curve, tied pairs counting one half.

    Rows are grouped by score; a running total of negatives in score order
    (range-partitioned, see ``ordering``) gives each score the negatives
    below it.  One row: n_positive, n_negative, auc.
    """
    by_score = scored.groupBy(F.col(score_col).alias("_score")).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) == 0).alias("_neg"))
    running = with_running_total(by_score, [F.col("_score")], "_neg", "_cum_neg")
    return running.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_positive"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_negative"),
        F.sum(F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") / 2.0)).alias("_wins"),
    ).select("n_positive", "n_negative",
             F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
                    F.col("_wins") / (F.col("n_positive").cast("double") * F.col("n_negative")))
             .alias("auc"))


def metrics_by_group(scored: DataFrame, group: str, threshold: float = 0.5) -> DataFrame:
    """Per value of ``group``: n_positive, n_negative, tp, fp, recall, precision and exact auc.

    ``scored`` holds the group, label and score.  One running total in the
    order of group and score serves all groups, so a large one is spread over
    many tasks.  Rates are null for an empty divisor, auc if a class is missing.
    """
    by_score = scored.groupBy(group, F.col("score").alias("_score")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"))
    running = with_running_total(by_score, [F.col(group), F.col("_score")], "_neg", "_cum_neg")
    called = F.col("_score") > threshold

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    # The least running total of a group, without its own first row, is the number of negatives before the group.
    before = running.groupBy(group).agg(F.min(F.col("_cum_neg") - F.col("_neg")).alias("_before"))
    below = F.col("_cum_neg") - F.col("_before") - F.col("_neg") / 2.0
    counts = running.join(before, running[group].eqNullSafe(before[group])).drop(before[group]).groupBy(group).agg(
        total(F.col("_pos")).alias("n_positive"), total(F.col("_neg")).alias("n_negative"),
        total(F.when(called, F.col("_pos"))).alias("tp"), total(F.when(called, F.col("_neg"))).alias("fp"),
        F.sum(F.col("_pos") * below).alias("_wins"))
    return counts.select(
        group, "n_positive", "n_negative", "tp", "fp", F.try_divide("tp", "n_positive").alias("recall"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("_wins"), F.col("n_positive").cast("double") * F.col("n_negative")).alias("auc"))


def roc_auc_binned(scored: DataFrame, label_col: str = "label", score_col: str = "score",
                   num_bins: int = ROC_BINS) -> float:
    """Area under the ROC curve through at most ``num_bins`` thresholds.

    This is Spark ML's evaluator; it sorts the scores across the cluster and
    merges neighbouring thresholds when there are more than ``num_bins``.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC", numBins=num_bins)
    rows = scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))
    return float(evaluator.evaluate(rows))
