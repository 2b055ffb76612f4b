"""Session preprocessing: imputation, numeric scaling and categorical encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitloom.features.engineered import (
    SESSION_FEATURE_INPUTS,
    VISITOR_ACTIVITY,
    engineer_features,
)
from visitloom.features.sessions import flatten_sessions, fill_missing_counters
from visitloom.features.visitors import hit_summary
from visitloom.operators.cleaning import Cleaner
from visitloom.operators.columns import (
    Role,
    columns_with_role,
    find_all_null_columns,
    require_columns,
)
from visitloom.operators.joins import LookupTable
from visitloom.runtime import materialize, run_concurrently

KEYS = ("session_id", "fullVisitorId", "visitId", "visitorId", "date")
LABELS = (
    "totals_transactions",
    "totals_transactionRevenue",
    "totals_totalTransactionRevenue",
)


def fit_session_cleaner(flat_df: DataFrame) -> Cleaner:
    """Fit a cleaner on the numeric and categorical columns, excluding join keys and labels."""
    excluded_cols = (*KEYS, *LABELS)
    return Cleaner.learn(
        flat_df,
        numeric=columns_with_role(flat_df, Role.NUMERIC, excluded_cols),
        text=columns_with_role(flat_df, Role.CATEGORICAL, excluded_cols),
    )


def build_cleaned_session_features(sessions_df: DataFrame) -> DataFrame:
    """Return cleaned sessions with all session features and each visitor's hit summary.

    Features are derived from raw values and left unscaled. All-null columns are dropped.
    """
    require_columns(sessions_df, ["fullVisitorId", "visitId", "date", "hits"])
    flat_df = flatten_sessions(sessions_df).drop("hits")
    require_columns(flat_df, SESSION_FEATURE_INPUTS)
    all_null_cols = find_all_null_columns(flat_df.drop("session_id", "date"))

    def build_features() -> DataFrame:
        visitor_lookup = LookupTable.of(hit_summary(sessions_df), ["fullVisitorId"])
        return engineer_features(
            materialize(visitor_lookup.attach_to(flat_df)), VISITOR_ACTIVITY
        )

    features_df, cleaner = run_concurrently(
        sessions_df.sparkSession,
        build_features,
        lambda: fit_session_cleaner(
            fill_missing_counters(flat_df.drop(*all_null_cols))
        ),
    )
    return cleaner.clean(fill_missing_counters(features_df.drop(*all_null_cols)))
