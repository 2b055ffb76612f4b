"""End-to-end feature selection and hyperparameter tuning for log revenue models.

20% of sessions are held out from imputation, feature selection and tuning as the test set.
"""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from visitloom.evaluation.regression import METRIC_ALIASES, error_summary
from visitloom.features.log_revenue import (
    LABEL,
    ImputationStrategy,
    log_revenue_frame,
    drop_unusable_columns,
)
from visitloom.features.sessions import session_extract
from visitloom.functions.arithmetic import map_values
from visitloom.models.predictor import Ensemble, scores_by_model
from visitloom.models.regressors import (
    Boosting,
    ElasticNet,
    Forest,
    LeafLimitedBoosting,
)
from visitloom.models.selection import (
    SearchSpace,
    best_step,
    eliminate_features,
    random_search,
)
from visitloom.models.training import TrainingSet, fit_all
from visitloom.operators.imputation import means, medians
from visitloom.operators.sampling import split_train_test, with_holdout
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.plans.revenue.log_models import (
    KEYS,
    PENALTY_GRID,
    UNTUNED_LEARNERS,
    format_feature_names,
    training_set,
)
from visitloom.runtime import map_concurrently, create_local_dataframe
from visitloom.sources.chunks import ChunkDirectory
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

# Candidate hyperparameter values. A depth of None is unlimited.
TREE_COUNTS = (30, 40, 50)
MAX_DEPTHS = (3, 5, 7)
LEARNING_RATES = (0.01, 0.05, 0.1)
NODE_SIZE_GRID = {"min_split": (2, 5, 10), "min_leaf": (1, 2, 4)}
LEAF_PARAM_GRID = {"leaves": (31, 50, 100), "min_leaf": (20, 50, 100)}

SEARCH_SPACES = {
    "RandomForest": SearchSpace(
        Forest,
        {"trees": TREE_COUNTS, "max_depth": (*MAX_DEPTHS, None), **NODE_SIZE_GRID},
    ),
    "GradientBoosting": SearchSpace(
        Boosting,
        {
            "trees": TREE_COUNTS,
            "max_depth": MAX_DEPTHS,
            "rate": LEARNING_RATES,
            **NODE_SIZE_GRID,
        },
    ),
    "ElasticNet": SearchSpace(ElasticNet, PENALTY_GRID),
    "LeafLimitedBoosting": SearchSpace(
        LeafLimitedBoosting,
        {
            "trees": TREE_COUNTS,
            "max_depth": (*MAX_DEPTHS, None),
            "rate": LEARNING_RATES,
            **LEAF_PARAM_GRID,
        },
    ),
}

ERROR_METRICS = tuple(METRIC_ALIASES.values())


def _stage_features(
    sessions: DataFrame,
    period: Period,
    imputation_strategy: ImputationStrategy,
    workspace: Workspace,
) -> DataFrame:
    chunks = ChunkDirectory(
        workspace.spark, workspace.table_path("daily_extract"), period
    )
    chunks.write(session_extract(sessions))
    extract = drop_unusable_columns(chunks.read().filter(period.covers("date")))
    train_df, _ = split_train_test(with_holdout(extract, KEYS))
    features_df = log_revenue_frame(extract, imputation_strategy, learn_from=train_df)
    return workspace.save_table("log_revenue_frame", features_df)


def _split_and_select_features(features_df: DataFrame) -> tuple[TrainingSet, DataFrame]:
    train_df, test_df = split_train_test(with_holdout(features_df, KEYS))
    training = training_set(train_df)
    return training.keeping(best_step(eliminate_features(training)).features), test_df


def tuned_revenue_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    trials: int = 10,
    folds: int = 5,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Select features, tune a random forest, and report all trials with test metrics for the best.

    Saves ``daily_extract``, ``log_revenue_frame``, the model ``log_revenue_forest`` and
    ``log_revenue_trials``, which records the effective minimum leaf size resulting from each
    trial's ``min_split`` and ``min_leaf``.
    """
    workspace = workspace or Workspace.scratch(spark)
    features_df = _stage_features(
        read_sessions(spark, data_dir, period), period, means, workspace
    )
    training, test_df = _split_and_select_features(features_df)
    ranked_trials = random_search(
        training, SEARCH_SPACES["RandomForest"], trials, folds
    )
    forest = ranked_trials[0].learner.fit(training)
    forest.save(workspace.model_path("log_revenue_forest"))
    trial_rows = [
        (str(trial), trial.learner.fitted_min_leaf, trial.cv_r2)
        for trial in ranked_trials
    ]
    schema = "settings string, fitted_min_leaf int, cv_r2 double"
    workspace.save_table(
        "log_revenue_trials", create_local_dataframe(spark, trial_rows, schema)
    )

    test_metrics = (
        error_summary(scores_by_model({"best": forest}, test_df, LABEL))
        .select(*ERROR_METRICS)
        .first()
    )
    null_metrics = [None] * len(ERROR_METRICS)
    results = [
        (
            format_feature_names(training.encoder.features.names),
            *(test_metrics or null_metrics),
        )
    ]
    results += [(None, *null_metrics)] * (len(ranked_trials) - 1)
    session_count = features_df.count()
    return create_local_dataframe(
        spark,
        [
            (position, session_count, *astuple(trial.learner), trial.cv_r2, *result)
            for position, (trial, result) in enumerate(
                zip(ranked_trials, results), start=1
            )
        ],
        "position int, sessions bigint, trees int, max_depth int, min_split int, min_leaf int,"
        " cv_r2 double, features string, mse double, rmse double, mae double, r2 double",
    )


def ensemble_revenue_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    trials: int = 10,
    folds: int = 5,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compare test metrics of four tuned regressors and an untuned averaging ensemble of the four.

    Saves ``daily_extract``, ``log_revenue_frame``, the tuned models as ``tuned_<model>`` and
    ``log_revenue_comparison``.
    """
    workspace = workspace or Workspace.scratch(spark)
    features_df = _stage_features(
        read_sessions(spark, data_dir, period), period, medians, workspace
    )
    training, test_df = _split_and_select_features(features_df)
    search = partial(random_search, training, trials=trials, folds=folds)
    rankings = map_concurrently(spark, search, SEARCH_SPACES.values())
    best_trials = {
        name: ranking[0] for name, ranking in zip(SEARCH_SPACES, rankings, strict=True)
    }
    tuned_learners = {name: trial.learner for name, trial in best_trials.items()}
    models = fit_all(tuned_learners | UNTUNED_LEARNERS, training)
    for name in tuned_learners:
        models[name].save(workspace.model_path(f"tuned_{name}"))
    ensemble = Ensemble({name: models.pop(name) for name in UNTUNED_LEARNERS})

    hyperparams = map_values(
        "model", {name: str(trial) for name, trial in best_trials.items()}
    )
    test_metrics = error_summary(
        scores_by_model({**models, "Ensemble": ensemble}, test_df, LABEL)
    )
    comparison = test_metrics.select(
        "model",
        lit(features_df.count()).cast("long").alias("sessions"),
        col("examples").alias("test_rows"),
        hyperparams.alias("settings"),
        *ERROR_METRICS,
    )
    return workspace.save_table("log_revenue_comparison", comparison)
