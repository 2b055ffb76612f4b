"""Data profiling and quality checks to run before cleaning or modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.features.engineered import CALENDAR_COLUMNS, FLAGS, with_session_features
from visitloom.features.sessions import flatten_sessions, fill_missing_counters
from visitloom.operators.columns import profile_columns
from visitloom.operators.correlation import HIGH_CORRELATION, find_correlated_pairs
from visitloom.operators.discovery import discover_fields
from visitloom.operators.nested import flatten_records
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.reports.audits import find_duplicate_session_keys
from visitloom.runtime import create_local_dataframe
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace

PREVIEW_ROWS = 5


def session_profile(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Profile the type, role and completeness of each flattened session column.

    Also saves a few full rows as ``session_preview``.
    """
    workspace = workspace or Workspace.scratch(spark)
    flat_df = flatten_records(read_sessions(spark, data_dir))
    # Writing a limit() result would open every input file; take() stops at the first.
    preview_df = create_local_dataframe(
        spark, flat_df.take(PREVIEW_ROWS), flat_df.schema
    )
    workspace.save_table("session_preview", preview_df)
    return profile_columns(flat_df).drop("min_value", "max_value")


def session_key_audit(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Report duplicate session keys and the join fan-out they would cause."""
    return find_duplicate_session_keys(read_sessions(spark, data_dir, period))


def discover_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field with its completeness and its first and last seen dates."""
    return discover_fields(read_table(spark, data_dir, "session_exports"))


def correlated_feature_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Find highly correlated pairs among the counters, calendar features and flags."""
    features_df = with_session_features(
        fill_missing_counters(flatten_sessions(read_sessions(spark, data_dir)))
    )
    counter_cols = [name for name in features_df.columns if name.startswith("totals_")]
    return find_correlated_pairs(
        features_df, [*counter_cols, *CALENDAR_COLUMNS, *FLAGS], threshold
    )
