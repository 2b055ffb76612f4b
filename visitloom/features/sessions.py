"""Flattened session tables with exactly one output row per input row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from visitloom.functions.money import to_units
from visitloom.functions.sessions import made_purchase, session_day, session_key
from visitloom.operators.nested import flatten_records
from visitloom.operators.scaling import with_z_scores
from visitloom.sources.schemas import SESSION_STRUCTS

CATEGORICAL_COLUMNS = ("traffic_source", "device_type", "country")

# The tracker omits these counters when they are 0, so null means 0 rather than unknown.
ZERO_WHEN_MISSING = (
    "totals_bounces",
    "totals_transactions",
    "totals_transactionRevenue",
    "totals_totalTransactionRevenue",
)


def flatten_sessions(
    sessions_df: DataFrame, struct_schemas: Mapping[str, StructType] = SESSION_STRUCTS
) -> DataFrame:
    """Add the session key, parse the date and flatten structs into one column per field."""
    keyed_df = sessions_df.select(session_key(), "*").withColumn("date", session_day())
    return flatten_records(keyed_df, struct_schemas)


def fill_missing_counters(flat_df: DataFrame) -> DataFrame:
    """Fill null counters with 0, since mean imputation would make non-buyers look like buyers."""
    return flat_df.fillna(
        0, [name for name in ZERO_WHEN_MISSING if name in flat_df.columns]
    )


def session_extract(sessions_df: DataFrame) -> DataFrame:
    """Select the fields staged for revenue modelling, leaving ``date`` as a string."""
    return sessions_df.select(
        "date",
        session_key(),
        "totals.timeOnSite",
        "totals.pageviews",
        "totals.transactions",
        "totals.transactionRevenue",
        "trafficSource.source",
        "trafficSource.medium",
        "device.deviceCategory",
        "geoNetwork.country",
        "hits",
    )


def sales_sessions(sessions_df: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Select channel, device, country, engagement and sales, filling nulls in revenue only."""
    return sessions_df.select(
        session_key(),
        *keep,
        col("trafficSource.source").alias("traffic_source"),
        col("trafficSource.medium").alias("traffic_medium"),
        col("device.deviceCategory").alias("device_type"),
        "geoNetwork.country",
        "totals.pageviews",
        col("totals.timeOnSite").alias("time_on_site"),
        "totals.transactions",
        to_units("totals.transactionRevenue").alias("revenue"),
    )


def with_purchase_label(sales_df: DataFrame) -> DataFrame:
    """Add ``made_purchase`` to the sales table."""
    return sales_df.select("*", made_purchase(col("transactions")))


def purchase_features(sessions_df: DataFrame) -> DataFrame:
    """Build the sales table with categorical features, z-scores and the purchase label."""
    normalized_df = with_z_scores(
        sales_sessions(sessions_df).withColumns(
            {f"{name}_cat": col(name) for name in CATEGORICAL_COLUMNS}
        ),
        normalized_pageviews="pageviews",
        normalized_time_on_site="time_on_site",
    )
    return with_purchase_label(normalized_df)


def revenue_features(sessions_df: DataFrame) -> DataFrame:
    """Return the purchase features without the columns that would leak the revenue target."""
    return purchase_features(sessions_df).drop("transactions", "made_purchase")
