"""Customer revenue analysis and high-value customer models.

``customer`` names the customer key column and defaults to the session key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from visitloom.evaluation.classification import classification_metrics, roc_points
from visitloom.evaluation.clusters import cluster_quality
from visitloom.features.customers import (
    HIGH_VALUE_QUANTILE,
    customer_totals,
    customer_transactions,
    high_value_labels,
    revenue_percentiles,
    value_features,
)
from visitloom.models.classifiers import FOREST, LOGISTIC, ForestClassifier, Logistic
from visitloom.models.clustering import (
    centre_vectors,
    describe_clusters,
    fit_clusters,
    with_distances,
)
from visitloom.models.inputs import Features
from visitloom.models.inspection import importance_report
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.plans.targets import CLASSIFIER_METRICS, Target
from visitloom.runtime import materialize, run_concurrently
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

# Target leakage: mean revenue almost determines this label, so the classifiers are more
# descriptive than predictive.
HIGH_VALUE = Target(
    name="high_value",
    label="high_value_status",
    features=Features(
        ("normalized_transaction_count", "normalized_avg_revenue"),
        ("device_type", "country"),
    ),
)


def approx_customer_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
) -> DataFrame:
    """Compute approximate revenue percentiles for all customers and for buyers only."""
    sessions_df = read_sessions(spark, data_dir, period)
    return revenue_percentiles(customer_transactions(sessions_df, customer))


def customer_transaction_table(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Save each session's customer, revenue and date as ``customer_transactions``."""
    workspace = workspace or Workspace.scratch(spark)
    sessions_df = read_sessions(spark, data_dir, period)
    return workspace.save_table(
        "customer_transactions", customer_transactions(sessions_df, customer)
    )


def high_value_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    quantile: float = HIGH_VALUE_QUANTILE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compute revenue per customer and label high-value customers (the top 20% by default).

    Saves ``customer_transactions`` and ``customer_labels``.
    """
    workspace = workspace or Workspace.scratch(spark)
    transactions_df = customer_transaction_table(
        spark, data_dir, period=period, customer=customer, workspace=workspace
    )
    return workspace.save_table(
        "customer_labels", high_value_labels(transactions_df, quantile)
    )


def customer_value_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Enrich sessions with customer value features and save them as ``customer_value_features``.

    Runs ``high_value_customers`` first.
    """
    workspace = workspace or Workspace.scratch(spark)
    labels_df = high_value_customers(
        spark, data_dir, period=period, customer=customer, workspace=workspace
    )
    features_df = value_features(
        workspace.table("customer_transactions"), labels_df.drop("revenue_cut")
    )
    return workspace.save_table("customer_value_features", features_df)


def customer_value_centroids(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fit five clusters on value, device and country, and save ``customer_value_centroids``."""
    workspace = workspace or Workspace.scratch(spark)
    transactions_df = customer_transactions(
        read_sessions(spark, data_dir, period), customer
    )
    features_df = value_features(
        transactions_df, materialize(customer_totals(transactions_df))
    )
    train_df = materialize(features_df.select(*HIGH_VALUE.features.names))
    model = fit_clusters(train_df, HIGH_VALUE.features)
    return workspace.save_table(
        "customer_value_centroids", describe_clusters(model, train_df)
    )


def high_value_customer_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train two classifiers and a clustering model on customer value, and compare the classifiers.

    Runs ``customer_value_features`` first. Saves the three models, their evaluations,
    ``high_value_roc``, ``high_value_importances`` and ``customer_value_centroids``.
    """
    workspace = workspace or Workspace.scratch(spark)
    train_df = customer_value_features(
        spark, data_dir, period=period, customer=customer, workspace=workspace
    )
    comparison_df, _, (customer_count, revenue_threshold) = run_concurrently(
        spark,
        lambda: _classify(train_df, workspace),
        lambda: _cluster(train_df, workspace),
        lambda: workspace.table("customer_labels")
        .agg(count("*"), F.max("revenue_cut"))
        .first(),
    )
    return comparison_df.select(
        "model",
        lit(customer_count).cast("long").alias("customers"),
        lit(revenue_threshold).alias("revenue_cut"),
        "examples",
        "positives",
        *CLASSIFIER_METRICS,
    )


def _classify(train_df: DataFrame, workspace: Workspace) -> DataFrame:
    estimators = {LOGISTIC: Logistic(), FOREST: ForestClassifier()}
    models = HIGH_VALUE.train(estimators, train_df, workspace)
    scores_df = HIGH_VALUE.scores(models, train_df)
    workspace.save_tables(
        high_value_roc=roc_points(scores_df),
        high_value_importances=importance_report({FOREST: models[FOREST]}),
    )
    return HIGH_VALUE.judge(models, scores_df, classification_metrics, workspace)


def _cluster(train_df: DataFrame, workspace: Workspace) -> None:
    model = fit_clusters(train_df, HIGH_VALUE.features)
    model.save(workspace.model_path("high_value_clusters"))
    metrics_df = cluster_quality(with_distances(model, train_df), centre_vectors(model))
    workspace.save_tables(
        customer_value_centroids=describe_clusters(model, train_df),
        high_value_clusters_evaluation=metrics_df,
    )
