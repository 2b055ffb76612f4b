"""Product recommendations based on purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from visitloom.evaluation.ranking import catalogue_metrics
from visitloom.features.interactions import (
    VISITOR_ITEM_KEY,
    interactions,
    filter_known_items,
)
from visitloom.models.recommender import Recommender
from visitloom.periods import AFTER_PURCHASE_MONTH, PURCHASE_MONTH, Period
from visitloom.reports.recommendations import TOP_N, collect_ranked_lists
from visitloom.runtime import materialize, run_concurrently
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace


def user_item_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PURCHASE_MONTH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compute net purchased quantity per visitor and product, and save it as ``interactions``."""
    workspace = workspace or Workspace.scratch(spark)
    sessions_df = read_sessions(spark, data_dir, period)
    return workspace.save_table("interactions", interactions(sessions_df))


def train_recommender(interactions_df: DataFrame, workspace: Workspace) -> Recommender:
    """Fit a matrix factorisation model and save it as ``recommender``, keyed by string IDs."""
    recommender = Recommender.fit(interactions_df)
    recommender.save(workspace.model_path("recommender"))
    return recommender


def product_recommendation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PURCHASE_MONTH,
    count: int = TOP_N,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Recommend the top products for each buyer (five by default) using collaborative filtering.

    Saves ``interactions``, the ``recommender`` model, ``recommendations``,
    ``recommendation_lists`` (one row per buyer) and ``recommender_evaluation``, which ranks every
    interaction against the full catalogue.
    """
    workspace = workspace or Workspace.scratch(spark)
    interactions_df = user_item_interactions(
        spark, data_dir, period=period, workspace=workspace
    )
    train_df = filter_known_items(interactions_df)
    recommender = train_recommender(train_df, workspace)

    def save_recommendations() -> DataFrame:
        recommendations_df = workspace.save_table(
            "recommendations", recommender.recommend(count)
        )
        workspace.save_table(
            "recommendation_lists", collect_ranked_lists(recommendations_df)
        )
        return recommendations_df

    def save_evaluation() -> None:
        workspace.save_table(
            "recommender_evaluation", catalogue_metrics(recommender.rank(train_df))
        )

    recommendations_df, _ = run_concurrently(
        spark, save_recommendations, save_evaluation
    )
    by_user = train_df.groupBy(col("fullVisitorId").alias("user_id"))
    return recommendations_df.join(
        by_user.agg(F.count("*").alias("items_bought")), "user_id"
    )


def stored_recommender_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AFTER_PURCHASE_MONTH,
    trained: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rank purchases from ``PURCHASE_MONTH`` and a later period with the saved recommender.

    Unless ``trained`` is set, first trains the model on ``PURCHASE_MONTH``. Saves
    ``ranked_interactions`` and the per-period metrics in ``ranking_quality``.
    """
    workspace = workspace or Workspace.scratch(spark)
    train_df = materialize(_read_interactions(spark, data_dir, PURCHASE_MONTH))
    if not trained:
        train_recommender(train_df, workspace)
    recommender = Recommender.load(spark, workspace.model_path("recommender"))
    test_df = _read_interactions(spark, data_dir, period).withColumn(
        "period", lit("later")
    )
    combined_df = materialize(
        train_df.withColumn("period", lit("training")).union(test_df)
    )

    joined_df = combined_df.join(
        recommender.rank(combined_df), list(VISITOR_ITEM_KEY), "left"
    )
    ranked_df = workspace.save_table("ranked_interactions", joined_df)
    workspace.save_table("ranking_quality", catalogue_metrics(ranked_df, ["period"]))
    return ranked_df.select(
        "period",
        *VISITOR_ITEM_KEY,
        "interaction_count",
        col("score").isNotNull().alias("known"),
        col("score").alias("predicted_confidence"),
        "percentile_rank",
    )


def visitor_item_pair_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PURCHASE_MONTH,
    trained: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score each logged visitor-item pair, returning null for cold-start visitors or items.

    Unless ``trained`` is set, first trains the model on ``period``.
    """
    workspace = workspace or Workspace.scratch(spark)
    interactions_df = materialize(_read_interactions(spark, data_dir, period))
    if not trained:
        train_recommender(interactions_df, workspace)
    recommender = Recommender.load(spark, workspace.model_path("recommender"))
    logged_df = (
        read_table(spark, data_dir, "item_score_log")
        .select(*VISITOR_ITEM_KEY)
        .distinct()
    )
    pairs_df = logged_df.join(interactions_df, list(VISITOR_ITEM_KEY), "left")
    return recommender.score(pairs_df, "predicted_confidence").select(
        *VISITOR_ITEM_KEY,
        col("predicted_confidence").isNotNull().alias("known"),
        col("interaction_count").isNotNull().alias("bought"),
        "predicted_confidence",
    )


def _read_interactions(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return filter_known_items(interactions(read_sessions(spark, data_dir, period)))
