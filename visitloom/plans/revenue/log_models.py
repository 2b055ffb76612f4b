"""Individual log revenue models and their diagnostic reports.

The transaction count is an input feature, so these models mostly predict the value of a known
purchase rather than whether a purchase occurs.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from visitloom.features.log_revenue import LABEL, feature_columns, log_revenue_frame
from visitloom.features.sessions import session_extract
from visitloom.models.inputs import Features
from visitloom.models.inspection import leaf_sizes, penalised_fits
from visitloom.models.predictor import Ensemble
from visitloom.models.regressors import (
    Boosting,
    ElasticNet,
    Forest,
    LeafLimitedBoosting,
)
from visitloom.models.selection import best_step, eliminate_features
from visitloom.models.training import TrainingSet, fit_all
from visitloom.operators.sampling import split_train_test, with_holdout
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.runtime import create_local_dataframe
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

KEYS = ("session_id",)

UNTUNED_LEARNERS = {
    "forest": Forest(),
    "boosting": Boosting(),
    "elastic_net": ElasticNet(),
    "leaf_limited": LeafLimitedBoosting(),
}

PENALTY_GRID = {"alpha": (0.1, 0.5, 1.0), "l1_ratio": (0.1, 0.5, 0.9)}


def training_set(features_df: DataFrame) -> TrainingSet:
    """Build a training set from all log revenue features, with folds grouped by session."""
    return TrainingSet.of(
        features_df, Features(feature_columns(features_df)), LABEL, KEYS
    )


def format_feature_names(features: Iterable[str]) -> str:
    """Return the feature names as a sorted, comma-separated string."""
    return ",".join(sorted(features))


def _read_log_revenue_frame(
    spark: SparkSession, data_dir: str, period: Period, fill_text: bool = True
) -> DataFrame:
    extract = session_extract(read_sessions(spark, data_dir, period))
    return log_revenue_frame(extract, fill_text=fill_text)


def _with_label_stats(report: DataFrame, training: TrainingSet) -> DataFrame:
    variance = training.encoder.label_moments.variance
    return report.withColumns(
        {"sessions": lit(training.size).cast("long"), "label_variance": lit(variance)}
    )


def revenue_model_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build numeric session features and log revenue labels, saved as ``log_revenue_frame``."""
    workspace = workspace or Workspace.scratch(spark)
    return workspace.save_table(
        "log_revenue_frame", _read_log_revenue_frame(spark, data_dir, period)
    )


def revenue_feature_elimination(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Run recursive feature elimination down to one feature and report each step's CV error."""
    extract = session_extract(read_sessions(spark, data_dir, period))
    train_df, _ = split_train_test(with_holdout(extract, KEYS))
    steps = eliminate_features(training_set(log_revenue_frame(train_df)))
    best = best_step(steps)
    rows = [
        (
            len(step.features),
            format_feature_names(step.features),
            step.dropped,
            step.cv_mse,
            step is best,
        )
        for step in steps
    ]
    schema = (
        "size int, features string, dropped string, cv_mse double, selected boolean"
    )
    session_count = lit(extract.count()).cast("long")
    return create_local_dataframe(spark, rows, schema).withColumn(
        "sessions", session_count
    )


def revenue_elastic_net_grid(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Report elastic net coefficients for nine combinations of ``alpha`` and ``l1_ratio``."""
    training = training_set(
        _read_log_revenue_frame(spark, data_dir, period, fill_text=False)
    )
    learners = {
        str(penalty): ElasticNet(*penalty)
        for penalty in product(*PENALTY_GRID.values())
    }
    feature = col("processed_input").alias("feature")
    coefficients = penalised_fits(learners, training)
    return coefficients.select("alpha", "l1_ratio", feature, "weight", "objective")


def revenue_boosting_early_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Report training and validation MSE for each boosting round, with early stopping.

    Saves the early-stopped model as ``log_revenue_boosting``.
    """
    workspace = workspace or Workspace.scratch(spark)
    training = training_set(_read_log_revenue_frame(spark, data_dir, period))
    curve = Boosting().learning_curve(training)
    curve.predictor.save(workspace.model_path("log_revenue_boosting"))
    errors = zip(count(1), curve.train_errors, curve.validation_errors)
    report = create_local_dataframe(
        spark, errors, "round int, train_mse double, validation_mse double"
    )
    return _with_label_stats(report, training)


def revenue_leaf_limited_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    trees: int = 50,
) -> DataFrame:
    """Report tree size and training MSE per boosting round, with at most 31 leaves per tree."""
    training = training_set(_read_log_revenue_frame(spark, data_dir, period))
    curve = LeafLimitedBoosting(trees=trees).learning_curve(training)
    report = leaf_sizes(curve.predictor, training).withColumn(
        "train_mse", element_at(lit(curve.train_errors), col("tree"))
    )
    return _with_label_stats(report, training).orderBy("tree")


def revenue_voting_ensemble(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Return each session's log revenue predictions from four untuned regressors and their mean."""
    features_df = with_holdout(_read_log_revenue_frame(spark, data_dir, period), KEYS)
    train_df, _ = split_train_test(features_df)
    ensemble = Ensemble(fit_all(UNTUNED_LEARNERS, training_set(train_df)))
    predictions = ensemble.score_with_members(features_df, "ensemble")
    return predictions.select(
        "session_id", LABEL, "split", *ensemble.members, "ensemble"
    )
