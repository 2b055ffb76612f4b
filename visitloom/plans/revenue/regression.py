"""Regression models for session revenue in currency units."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from visitloom.evaluation.regression import regression_metrics
from visitloom.features.sessions import revenue_features, sales_sessions
from visitloom.models.inspection import importance_report, penalised_fits
from visitloom.models.predictor import Predictor
from visitloom.models.regressors import ElasticNet, Forest
from visitloom.periods import AFTER_TRAINING_YEAR, TRAINING_YEAR, Period
from visitloom.plans.purchases.prediction import PURCHASE
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

REVENUE = replace(PURCHASE, name="revenue", label="revenue")

LINEAR_ESTIMATORS = {
    "Linear Regression": ElasticNet(alpha=0.0),
    "Ridge Regression": ElasticNet(alpha=0.1, l1_ratio=0.0),
    "Lasso Regression": ElasticNet(alpha=0.1, l1_ratio=1.0),
}
FOREST = "Random Forest"
ESTIMATORS = {**LINEAR_ESTIMATORS, FOREST: Forest()}


def revenue_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build one example per session, labelled with revenue, and save as ``revenue_features``."""
    workspace = workspace or Workspace.scratch(spark)
    sessions = read_sessions(spark, data_dir, period)
    return workspace.save_table("revenue_features", revenue_features(sessions))


def train_revenue_models(
    examples: DataFrame,
    workspace: Workspace,
    features: str | Sequence[str] | None = None,
) -> dict[str, Predictor]:
    """Fit and save the four regressors. ``features`` overrides the five default features."""
    return REVENUE.with_inputs(features, examples).train(
        ESTIMATORS, examples, workspace
    )


def revenue_regression_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    features: str | Sequence[str] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train three linear models and a random forest on session revenue, and compare their errors.

    ``features`` overrides the default features with columns of ``revenue_features``. Saves that
    table, the models, their evaluations, ``revenue_comparison`` and ``revenue_importances``.
    """
    workspace = workspace or Workspace.scratch(spark)
    examples = revenue_dataset(spark, data_dir, period=period, workspace=workspace)
    models = train_revenue_models(examples, workspace, features)
    workspace.save_table(
        "revenue_importances", importance_report({FOREST: models[FOREST]})
    )
    metrics_fn = partial(regression_metrics, exact_median=False)
    comparison = REVENUE.judge(
        models, REVENUE.scores(models, examples), metrics_fn, workspace
    )
    variance = lit(models[FOREST].encoder.label_moments.variance).alias(
        "label_variance"
    )
    return comparison.select("model", "examples", variance, *comparison.columns[2:])


def stored_revenue_models_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AFTER_TRAINING_YEAR,
    trained: bool = False,
    features: str | Sequence[str] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Predict revenue for later sessions with the four saved models, and compare their errors.

    If ``trained`` is set, the models must exist in the workspace and only ``period`` is read.
    Otherwise they are first trained on ``TRAINING_YEAR`` using the sales table's ``features``
    columns. Overwrites the model evaluations and ``revenue_comparison`` with the period's results.
    """
    workspace = workspace or Workspace.scratch(spark)
    if not trained:
        train_df = sales_sessions(read_sessions(spark, data_dir, TRAINING_YEAR))
        train_revenue_models(train_df, workspace, features)
    models = REVENUE.load(ESTIMATORS, workspace)
    eval_df = sales_sessions(read_sessions(spark, data_dir, period))
    scores = REVENUE.scores(models, eval_df, ["session_id"])
    comparison = REVENUE.judge(models, scores, regression_metrics, workspace)
    return scores.join(broadcast(comparison), "model").select(
        "model",
        "session_id",
        "actual",
        col("score").alias("predicted"),
        "mean_absolute_error",
        "root_mean_squared_error",
    )


def revenue_linear_weights(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Report engagement, source, device and country coefficients of three linear revenue models."""
    training = REVENUE.training_set(
        sales_sessions(read_sessions(spark, data_dir, period))
    )
    numeric_aliases = {name: f"normalized_{name}" for name in REVENUE.features.numeric}
    categorical_aliases = {"traffic_source": "source", "device_type": "deviceCategory"}
    weights = penalised_fits(LINEAR_ESTIMATORS, training).drop("alpha", "l1_ratio")
    return weights.replace(
        numeric_aliases | categorical_aliases, subset="processed_input"
    )
