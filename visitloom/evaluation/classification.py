"""Binary classification metrics.

Scored input has the columns ``model``, ``actual`` (0 or 1) and ``score``, the predicted
probability of the positive class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, row_number, try_divide

from visitloom.functions.arithmetic import ratio_or_zero
from visitloom.functions.scores import log_loss, predicted_class
from visitloom.operators.ordering import with_running_totals

CONFUSION_CELLS = ("tp", "fp", "tn", "fn")
METRIC_NAMES = ("precision", "recall", "accuracy", "f1_score")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count rows by model, actual class and predicted class. Empty cells are omitted."""
    return scored.groupBy(
        "model", "actual", predicted_class("score").alias("predicted")
    ).count()


def _cumulative_counts_by_score(scored: DataFrame) -> DataFrame:
    counts_df = scored.groupBy("model", "score").agg(
        count_if(col("actual") == 1).alias("ones"),
        count_if(col("actual") == 0).alias("zeros"),
    )
    return with_running_totals(counts_df, ["model"], [desc("score")], ["ones", "zeros"])


def roc_points(scored: DataFrame) -> DataFrame:
    """Compute the full ROC curve, using every distinct score as a threshold.

    Scores at or above the threshold are predicted positive.
    """
    return _cumulative_counts_by_score(scored).select(
        "model",
        col("score").alias("threshold"),
        try_divide("ones_so_far", "ones_in_all").alias("recall"),
        try_divide("zeros_so_far", "zeros_in_all").alias("false_positive_rate"),
        col("ones_so_far").alias("true_positives"),
        col("zeros_so_far").alias("false_positives"),
        (col("zeros_in_all") - col("zeros_so_far")).alias("true_negatives"),
        (col("ones_in_all") - col("ones_so_far")).alias("false_negatives"),
    )


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, derived rates, log loss and exact ROC AUC for each model.

    Undefined rates are 0. The AUC gives ties half credit and is null if either class is absent.
    """
    positives = col("ones")
    negatives = col("zeros")
    prediction = predicted_class("score")
    loss = positives * log_loss(col("score")) + negatives * log_loss(1 - col("score"))
    totals_df = (
        _cumulative_counts_by_score(scored)
        .groupBy("model")
        .agg(
            F.sum(positives * prediction).alias("tp"),
            F.sum(negatives * prediction).alias("fp"),
            F.sum(negatives * (1 - prediction)).alias("tn"),
            F.sum(positives * (1 - prediction)).alias("fn"),
            F.sum(loss).alias("loss"),
            F.sum(negatives * (col("ones_so_far") - positives / 2)).alias(
                "ordered_pairs"
            ),
        )
    )
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    num_examples = tp + fp + tn + fn
    return totals_df.select(
        "model",
        num_examples.alias("examples"),
        (tp + fn).alias("positives"),
        *CONFUSION_CELLS,
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(tp + tn, num_examples).alias("accuracy"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        try_divide("loss", num_examples).alias("log_loss"),
        try_divide("ordered_pairs", (tp + fn).cast("double") * (fp + tn)).alias(
            "roc_auc"
        ),
    )


def rank_by_f1(metrics_df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to per-model metrics by descending F1, breaking ties by name."""
    rank_window = Window.orderBy(desc("f1_score"), "model")
    return metrics_df.withColumn("position", row_number().over(rank_window))
