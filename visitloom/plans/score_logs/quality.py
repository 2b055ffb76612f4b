"""Reports on logged purchase, revenue and item scores. Invalid scores are filtered out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from visitloom.evaluation import classification, ranking, regression
from visitloom.features.interactions import interactions, filter_known_items
from visitloom.functions.arithmetic import flag, is_finite
from visitloom.functions.money import to_units
from visitloom.periods import PURCHASE_MONTH, Period
from visitloom.reports.recommendations import TOP_N, collect_ranked_lists, get_top_items
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace


def _read_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = read_table(spark, data_dir, "purchase_score_log")
    actual = flag(col("transactions") > 0).alias("actual")
    valid_scores = score_log.filter(col("probability").between(0, 1))
    return valid_scores.select("model", actual, col("probability").alias("score"))


def _read_revenue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_scores = read_table(spark, data_dir, "revenue_score_log").filter(
        is_finite("estimate")
    )
    actual = to_units("transactionRevenue").alias("actual")
    return valid_scores.select("model", actual, col("estimate").alias("score"))


def classifier_comparison(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Rank the logged purchase models by F1 and save as ``logged_classifier_comparison``."""
    workspace = workspace or Workspace.scratch(spark)
    metrics = classification.classification_metrics(
        _read_purchase_scores(spark, data_dir)
    )
    comparison = classification.rank_by_f1(metrics).select(
        "model",
        "position",
        "examples",
        "positives",
        *classification.METRIC_NAMES,
        "log_loss",
        "roc_auc",
    )
    return workspace.save_table("logged_classifier_comparison", comparison)


def classifier_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of each logged purchase model."""
    return classification.confusion_matrix(_read_purchase_scores(spark, data_dir))


def classifier_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve points of each logged purchase model at every threshold."""
    return classification.roc_points(_read_purchase_scores(spark, data_dir))


def regressor_comparison(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Evaluate the logged revenue models and save as ``logged_regressor_comparison``."""
    workspace = workspace or Workspace.scratch(spark)
    metrics = regression.regression_metrics(_read_revenue_scores(spark, data_dir))
    return workspace.save_table("logged_regressor_comparison", metrics)


def actual_vs_predicted_grid(
    spark: SparkSession, data_dir: str, *, cell_width: float = 25.0
) -> DataFrame:
    """Bin logged revenue predictions against actual revenue for a heat map."""
    return regression.bin_actual_vs_predicted(
        _read_revenue_scores(spark, data_dir), cell_width
    )


def top_items_per_visitor(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_N,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return each visitor's top logged items and save them as lists in ``logged_item_lists``."""
    workspace = workspace or Workspace.scratch(spark)
    top_items = get_top_items(read_table(spark, data_dir, "item_score_log"), count)
    ranked_lists = workspace.save_table(
        "logged_item_lists", collect_ranked_lists(top_items)
    )
    return ranked_lists.select("user_id", inline("recommendations"))


def recommender_ranking_metrics(
    spark: SparkSession, data_dir: str, *, period: Period = PURCHASE_MONTH
) -> DataFrame:
    """Compute ranking metrics for the logged recommendations against subsequent purchases."""
    purchases = filter_known_items(interactions(read_sessions(spark, data_dir, period)))
    return ranking.ranking_metrics(
        read_table(spark, data_dir, "item_score_log"), purchases
    )
