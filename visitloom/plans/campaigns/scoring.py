"""Classifiers that predict whether a campaign generates a purchase on a given day."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from visitloom.evaluation.classification import classification_metrics, rank_by_f1
from visitloom.features.campaigns import (
    CAMPAIGN_DAY_KEY,
    campaign_day_features,
    campaign_days_with_moments,
)
from visitloom.models import classifiers
from visitloom.models.inputs import Features
from visitloom.models.predictor import Predictor
from visitloom.operators.sampling import split_train_test, with_holdout
from visitloom.operators.scaling import Moments
from visitloom.periods import AFTER_FIRST_QUARTER, FIRST_QUARTER, Period
from visitloom.plans.targets import CLASSIFIER_METRICS, Target
from visitloom.reports.campaigns import CAMPAIGN_KEYS, aggregate_daily_campaigns
from visitloom.sources.folders import read_json, write_json
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace

CAMPAIGN_PURCHASE = Target(
    name="campaign",
    label="made_purchase",
    features=Features(
        ("day_of_week", "month", "normalized_users", "normalized_pageviews"),
        CAMPAIGN_KEYS,
    ),
)

LEARNERS = {
    classifiers.LOGISTIC: classifiers.Logistic(),
    classifiers.FOREST: classifiers.ForestClassifier(),
    classifiers.BOOSTED: classifiers.BoostedClassifier(),
    classifiers.NEURAL: classifiers.NeuralClassifier(),
}

STORED_FOREST = "campaign_forest"

# A paid spring campaign on a Thursday in April, with traffic one standard deviation above the mean.
SPRING_SALE = {
    "day_of_week": 5,
    "month": 4,
    "source": "search",
    "medium": "cpc",
    "campaign": "spring_sale",
    "normalized_users": 1.0,
    "normalized_pageviews": 1.0,
}


def campaign_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FIRST_QUARTER,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build and save ``campaign_features``, with one labelled example per campaign and day."""
    workspace = workspace or Workspace.scratch(spark)
    daily_df, moments = campaign_days_with_moments(
        read_sessions(spark, data_dir, period)
    )
    return workspace.save_table(
        "campaign_features", campaign_day_features(daily_df, moments)
    )


def campaign_scoring_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FIRST_QUARTER,
    planned_day: Mapping[str, str | float] = SPRING_SALE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rank four classifiers on a holdout set and score ``planned_day`` with the random forest.

    Saves ``campaign_features``, the models, their holdout evaluations, ``campaign_comparison``
    and ``planned_day_score``.
    """
    workspace = workspace or Workspace.scratch(spark)
    features_df = campaign_features(spark, data_dir, period=period, workspace=workspace)
    train_df, test_df = split_train_test(with_holdout(features_df, CAMPAIGN_DAY_KEY))
    models = CAMPAIGN_PURCHASE.train(LEARNERS, train_df, workspace)
    _score_planned_day(models[classifiers.FOREST], planned_day, workspace)

    scores_df = CAMPAIGN_PURCHASE.scores(models, test_df)
    comparison_df = CAMPAIGN_PURCHASE.judge(
        models, scores_df, classification_metrics, workspace
    )
    num_examples, num_positives = features_df.agg(
        count("*"), F.sum("made_purchase")
    ).first()
    return rank_by_f1(comparison_df).select(
        "model",
        "position",
        lit(num_examples).cast("long").alias("examples"),
        lit(num_positives).cast("long").alias("positives"),
        comparison_df["examples"].alias("test_examples"),
        *CLASSIFIER_METRICS,
    )


def train_campaign_forest(sessions: DataFrame, path: str) -> Predictor:
    """Fit the random forest on all campaign days and save it with its scaling statistics."""
    daily_df, moments = campaign_days_with_moments(sessions)
    training_set = CAMPAIGN_PURCHASE.training_set(
        campaign_day_features(daily_df, moments)
    )
    model = LEARNERS[classifiers.FOREST].fit(training_set)
    model.save(path)
    write_json(
        model.spark,
        f"{path}/sizes.json",
        {name: asdict(moments[name]) for name in moments},
    )
    return model


def stored_campaign_model_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AFTER_FIRST_QUARTER,
    trained: bool = False,
    planned_day: Mapping[str, str | float] = SPRING_SALE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score new campaign days with the saved random forest, reusing its scaling statistics.

    If ``trained`` is true, the workspace must contain ``campaign_forest`` and only ``period`` is
    read. Otherwise the model is first trained on ``FIRST_QUARTER``. Saves ``campaign_day_scores``,
    ``campaign_forest_evaluation`` and ``planned_day_score``.
    """
    workspace = workspace or Workspace.scratch(spark)
    path = workspace.model_path(STORED_FOREST)
    if not trained:
        train_campaign_forest(read_sessions(spark, data_dir, FIRST_QUARTER), path)
    model = Predictor.load(spark, path)
    moments = {
        name: Moments(**stats)
        for name, stats in read_json(spark, f"{path}/sizes.json").items()
    }

    features_df = campaign_day_features(
        aggregate_daily_campaigns(read_sessions(spark, data_dir, period)), moments
    )
    predictions_df = model.classify(features_df).drop(
        "normalized_revenue", "day_of_week", "month"
    )
    saved_df = workspace.save_table("campaign_day_scores", predictions_df)
    scores_df = saved_df.select(lit(classifiers.FOREST), "made_purchase", "probability")
    metrics_df = classification_metrics(scores_df.toDF("model", "actual", "score"))
    workspace.save_table(f"{STORED_FOREST}_evaluation", metrics_df)
    _score_planned_day(model, planned_day, workspace)
    return saved_df


def _score_planned_day(
    model: Predictor, planned_day: Mapping[str, str | float], workspace: Workspace
) -> None:
    scenario_df = workspace.spark.createDataFrame(pa.Table.from_pylist([planned_day]))
    workspace.save_table("planned_day_score", model.classify(scenario_df))


def campaign_scenario_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FIRST_QUARTER,
    trained: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Predict the purchase probability of each scenario and flag campaigns seen in training.

    The ``campaign_forest`` model is first trained on ``period`` unless ``trained`` is true.
    """
    path = (workspace or Workspace.scratch(spark)).model_path(STORED_FOREST)
    if trained:
        model = Predictor.load(spark, path)
    else:
        model = train_campaign_forest(read_sessions(spark, data_dir, period), path)
    campaign_lookup = model.encoder.codes.lookup(
        "campaign", col("row_count").alias("past_days")
    )
    scenarios_df = campaign_lookup.attach_to(
        read_table(spark, data_dir, "campaign_scenarios")
    )
    return model.classify(scenarios_df).select(
        "scenario_id",
        col("past_days").isNotNull().alias("known_campaign"),
        "probability",
        "predicted_made_purchase",
    )
