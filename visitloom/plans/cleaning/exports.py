"""CSV exports of session feature tables for use outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.features.cleaned import KEYS, build_cleaned_session_features
from visitloom.features.engineered import (
    CALENDAR_COLUMNS,
    FLAGS,
    RATIOS,
    SEGMENTS,
    VISITOR_ACTIVITY,
    engineer_features,
)
from visitloom.features.sessions import flatten_sessions, fill_missing_counters
from visitloom.operators.columns import Role, columns_with_role
from visitloom.operators.correlation import find_correlated_pairs
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.runtime import run_concurrently
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

FEATURE_EXPORT = "session_features"


def feature_export_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export flattened sessions with their calendar, flag, ratio and segment features as CSV.

    Overwrites the ``session_features`` export and returns the features read back from it.
    """
    workspace = workspace or Workspace.scratch(spark)
    flat_df = flatten_sessions(read_sessions(spark, data_dir, period)).drop("hits")
    exported_df = workspace.save_export(
        FEATURE_EXPORT, engineer_features(fill_missing_counters(flat_df))
    )
    source = col("trafficSource_source").alias("source")
    return exported_df.select(
        "session_id", source, *CALENDAR_COLUMNS, *FLAGS, *RATIOS, *SEGMENTS
    )


def session_cleaning_job(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Clean all sessions and segment them by visitor revenue and activity.

    Saves ``engineered_sessions`` as a table and a CSV export, and highly correlated feature pairs
    as ``correlated_features``. Returns each session's visitor totals, ratios and segments.
    """
    workspace = workspace or Workspace.scratch(spark)
    features_df = workspace.save_table(
        "engineered_sessions",
        build_cleaned_session_features(read_sessions(spark, data_dir)),
    )
    feature_cols = columns_with_role(features_df, Role.NUMERIC, exclude=KEYS)
    run_concurrently(
        spark,
        lambda: workspace.save_export("engineered_sessions", features_df),
        lambda: workspace.save_table(
            "correlated_features", find_correlated_pairs(features_df, feature_cols)
        ),
    )
    ratio_cols = ["conversion_rate", "avg_revenue_per_session"]
    return features_df.select(
        "session_id", "date", *VISITOR_ACTIVITY, *ratio_cols, *SEGMENTS
    )
