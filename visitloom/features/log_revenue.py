"""Numeric training features for log-revenue models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from visitloom.features.engineered import CALENDAR_COLUMNS, with_calendar_features
from visitloom.functions.money import log_revenue
from visitloom.functions.sessions import session_day
from visitloom.operators.codes import CodeBook
from visitloom.operators.columns import (
    Role,
    columns_with_role,
    drop_list_columns,
    find_all_null_columns,
    require_columns,
)
from visitloom.operators.imputation import FillValue, fill_missing, means
from visitloom.runtime import run_concurrently

LABEL = "log_revenue"

_REVENUE = "transactionRevenue"
_ZERO_WHEN_MISSING = ("transactions", _REVENUE)
_IDS = ("session_id", "fullVisitorId", "visitId", "visitorId", "chunk")
_NON_FEATURE_COLUMNS = (
    *_IDS,
    "date",
    _REVENUE,
    "totalTransactionRevenue",
    LABEL,
    "split",
)

ImputationStrategy = Callable[[DataFrame, Sequence[str]], dict[str, FillValue]]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding IDs, date, revenue, label and split."""
    return columns_with_role(df, Role.NUMERIC, _NON_FEATURE_COLUMNS)


def drop_unusable_columns(extract_df: DataFrame) -> DataFrame:
    """Drop list columns and all-null columns, keeping sales counters, where null means 0."""
    df = drop_list_columns(extract_df)
    return df.drop(*find_all_null_columns(df.drop(*_IDS, "date", *_ZERO_WHEN_MISSING)))


def log_revenue_frame(
    extract_df: DataFrame,
    numeric_strategy: ImputationStrategy = means,
    fill_text: bool = True,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Impute and encode a session extract, then add calendar features and the label.

    Missing categorical values are imputed with the mode, or encoded as -1 if ``fill_text`` is
    false. Fill values and encodings are fitted on ``learn_from``, by default the full extract.
    """
    require_columns(extract_df, ["session_id", "date", _REVENUE])
    numeric_cols = feature_columns(extract_df)
    categorical_cols = columns_with_role(
        extract_df, Role.CATEGORICAL, _NON_FEATURE_COLUMNS
    )
    if not numeric_cols and not categorical_cols:
        raise ValueError("The table has no feature columns")

    counter_cols = [c for c in numeric_cols if c in _ZERO_WHEN_MISSING]
    train_df = extract_df if learn_from is None else learn_from
    fill_values, encoder = run_concurrently(
        extract_df.sparkSession,
        lambda: numeric_strategy(
            train_df, [c for c in numeric_cols if c not in counter_cols]
        ),
        lambda: CodeBook.learn(train_df, categorical_cols),
    )
    fill_values |= dict.fromkeys(counter_cols, 0)
    if fill_text:
        fill_values |= encoder.modes

    imputed_df = fill_missing(extract_df, fill_values).withColumn("date", session_day())
    return with_calendar_features(encoder.encode(imputed_df)).select(
        "session_id",
        *[col(c) if c in counter_cols else col(c).cast("double") for c in numeric_cols],
        *categorical_cols,
        *CALENDAR_COLUMNS,
        log_revenue(col(_REVENUE)).alias(LABEL),
    )
