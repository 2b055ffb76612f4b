"""Purchase prediction models. The default features exclude transactions, revenue and IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from visitloom.evaluation.classification import classification_metrics
from visitloom.evaluation.regression import bin_actual_vs_predicted, error_summary
from visitloom.features.engineered import CALENDAR_COLUMNS, FLAGS
from visitloom.features.sessions import (
    CATEGORICAL_COLUMNS,
    sales_sessions,
    with_purchase_label,
)
from visitloom.functions.scores import predicted_class
from visitloom.models import classifiers
from visitloom.models.inputs import Features
from visitloom.models.inspection import importance_report
from visitloom.models.predictor import Predictor
from visitloom.models.regressors import Forest
from visitloom.operators.ordering import top_rows
from visitloom.operators.sampling import split_train_test, with_holdout
from visitloom.periods import AFTER_TRAINING_YEAR, TRAINING_YEAR, Period
from visitloom.plans.cleaning.exports import FEATURE_EXPORT, feature_export_job
from visitloom.plans.purchases.inputs import purchase_dataset
from visitloom.plans.targets import CLASSIFIER_METRICS, Target, parse_feature_names
from visitloom.runtime import materialize
from visitloom.sources.csv_files import read_csv_columns
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

# Standardisation is part of each model, so a saved model can score raw sessions from any period.
PURCHASE = Target(
    name="purchase",
    label="made_purchase",
    features=Features(
        ("pageviews", "time_on_site"), CATEGORICAL_COLUMNS, standardize=True
    ),
)

SALES_COUNT = Target(
    name="sales_count",
    label="totals_transactions",
    features=Features(
        (
            "pageviews_per_session",
            "avg_pageviews_per_session",
            *CALENDAR_COLUMNS,
            *FLAGS,
        )
    ),
)

PURCHASE_LEARNERS = {
    classifiers.LOGISTIC: classifiers.Logistic(),
    classifiers.FOREST: classifiers.ForestClassifier(trees=100),
    classifiers.BOOSTED: classifiers.BoostedClassifier(),
    classifiers.NEURAL: classifiers.NeuralClassifier(balanced=True),
}


def train_purchase_models(
    train_df: DataFrame,
    workspace: Workspace,
    features: str | Sequence[str] | None = None,
) -> dict[str, Predictor]:
    """Fit and save the four classifiers. ``features`` overrides the five default features."""
    return PURCHASE.with_inputs(features, train_df).train(
        PURCHASE_LEARNERS, train_df, workspace
    )


def purchase_prediction_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    features: str | Sequence[str] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train four purchase classifiers and compare their metrics on the training data.

    ``features`` selects alternative feature columns from ``purchase_features``. Saves that table,
    the models, their evaluations and ``purchase_comparison``.
    """
    workspace = workspace or Workspace.scratch(spark)
    train_df = purchase_dataset(spark, data_dir, period=period, workspace=workspace)
    models = train_purchase_models(train_df, workspace, features)
    scores_df = PURCHASE.scores(models, train_df)
    comparison_df = PURCHASE.judge(models, scores_df, classification_metrics, workspace)
    return comparison_df.select("model", "examples", "positives", *CLASSIFIER_METRICS)


def stored_purchase_models_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AFTER_TRAINING_YEAR,
    trained: bool = False,
    features: str | Sequence[str] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score sessions in ``period`` with the four saved classifiers and compare their metrics.

    If ``trained`` is set, reuses the models in the workspace and reads only ``period``. Otherwise,
    first trains them on ``TRAINING_YEAR`` using the ``features`` columns of the sales table.
    Overwrites the model evaluations and ``purchase_comparison`` with the results for ``period``.
    """
    workspace = workspace or Workspace.scratch(spark)
    if not trained:
        train_purchase_models(
            _read_labelled_sessions(spark, data_dir, TRAINING_YEAR), workspace, features
        )
    models = PURCHASE.load(PURCHASE_LEARNERS, workspace)
    scores_df = PURCHASE.scores(
        models, _read_labelled_sessions(spark, data_dir, period), ["session_id"]
    )
    comparison_df = PURCHASE.judge(models, scores_df, classification_metrics, workspace)
    return scores_df.join(broadcast(comparison_df), "model").select(
        "model",
        "session_id",
        col("actual").alias("made_purchase"),
        col("score").alias("probability"),
        predicted_class("score").alias("predicted_made_purchase"),
        "roc_auc",
    )


def _read_labelled_sessions(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return with_purchase_label(sales_sessions(read_sessions(spark, data_dir, period)))


def balanced_neural_purchase_scores(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Score sessions with a neural network that uses class balancing, since purchases are rare."""
    train_df = _read_labelled_sessions(spark, data_dir, period)
    model = PURCHASE_LEARNERS[classifiers.NEURAL].fit(PURCHASE.training_set(train_df))
    scored_df = model.classify(train_df)
    return scored_df.select(
        "session_id", "made_purchase", "probability", "predicted_made_purchase"
    )


def sales_count_prediction_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    export: str | None = None,
    features: str | Sequence[str] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train a random forest and return actual and predicted transaction counts per session.

    Reads the CSV at ``export``, or runs ``feature_export_job`` first if it is omitted. ``features``
    selects alternative numeric feature columns from the CSV. Saves the model,
    ``sales_count_predictions`` and ``sales_count_importances``, plus ``sales_count_errors`` and
    ``sales_count_grid``, both computed on the test split.
    """
    workspace = workspace or Workspace.scratch(spark)
    if export is None:
        feature_export_job(spark, data_dir, period=period, workspace=workspace)
        export = workspace.export_path(FEATURE_EXPORT)
    dtypes = {"session_id": "string", SALES_COUNT.label: "bigint"}
    dtypes |= dict.fromkeys(
        parse_feature_names(features or SALES_COUNT.features.names), "double"
    )
    export_df = read_csv_columns(spark, export, dtypes).fillna(0, [SALES_COUNT.label])
    labelled_df = materialize(with_holdout(export_df, ["session_id"]))

    train_df, _ = split_train_test(labelled_df)
    target = SALES_COUNT.with_inputs(features, labelled_df)
    models = target.train({classifiers.FOREST: Forest(trees=100)}, train_df, workspace)
    actual = col(SALES_COUNT.label).alias("actual")
    scored_df = models[classifiers.FOREST].score(labelled_df, "predicted")
    predictions_df = workspace.save_table(
        "sales_count_predictions",
        scored_df.select("session_id", actual, "split", "predicted"),
    )
    _, test_df = split_train_test(predictions_df)
    eval_df = test_df.withColumns(
        {"model": lit(classifiers.FOREST), "score": col("predicted")}
    )
    workspace.save_tables(
        sales_count_errors=error_summary(eval_df),
        sales_count_grid=bin_actual_vs_predicted(eval_df, cell_width=0.125),
        sales_count_importances=top_rows(
            importance_report(models), "importance", ["feature"], 10
        ),
    )
    return predictions_df
