"""Features derived from flattened sessions. They need raw values, so add them before scaling."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, quarter, when

from visitloom.functions.arithmetic import flag, zero_if_null
from visitloom.operators.quantiles import with_quantile_segments

# Indicator name -> (source column, value to match).
INDICATORS = {
    "is_mobile": ("device_deviceCategory", "mobile"),
    "is_tablet": ("device_deviceCategory", "tablet"),
    "is_desktop": ("device_deviceCategory", "desktop"),
    "is_organic_search": ("trafficSource_medium", "organic"),
    "is_paid_search": ("trafficSource_medium", "cpc"),
    "is_referral": ("trafficSource_medium", "referral"),
    "is_us": ("geoNetwork_country", "United States"),
}

CALENDAR_COLUMNS = ("day_of_week", "is_weekend", "month", "quarter")
FLAGS = ("is_bounce", *INDICATORS)
RATIOS = ("avg_pageviews_per_session", "conversion_rate", "avg_revenue_per_session")
SEGMENTS = ("user_value_segment", "engagement_segment")

# Segment labels in ascending order.
VALUE_LABELS = ("Low", "Medium", "High", "VIP")
ENGAGEMENT_LABELS = ("Low", "Medium", "High")

# Input columns for the session features. A feature is skipped if its input is missing.
SESSION_FEATURE_INPUTS = (
    "date",
    "totals_visits",
    "totals_pageviews",
    "totals_timeOnSite",
    "totals_bounces",
    "trafficSource_medium",
    "device_deviceCategory",
    "geoNetwork_country",
)


class ActivityColumns(NamedTuple):
    """Source columns for the ratio and segment features."""

    hits: str
    transactions: str
    revenue: str


SESSION_ACTIVITY = ActivityColumns(
    "totals_hits", "totals_transactions", "totals_transactionRevenue"
)
VISITOR_ACTIVITY = ActivityColumns("total_hits", "num_transactions", "total_revenue")

_SATURDAY = 5


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar features derived from ``date``. Weekdays are numbered from Monday as 0."""
    weekday = F.weekday("date")
    date_parts = [weekday, flag(weekday >= _SATURDAY), month("date"), quarter("date")]
    return df.withColumns(dict(zip(CALENDAR_COLUMNS, date_parts, strict=True)))


def with_session_features(df: DataFrame) -> DataFrame:
    """Add the calendar, engagement, device, channel and country features whose inputs exist."""
    features = {
        "session_duration_seconds": ("totals_timeOnSite", col("totals_timeOnSite")),
        "pageviews_per_session": ("totals_pageviews", col("totals_pageviews")),
        "is_bounce": ("totals_bounces", flag(col("totals_bounces") > 0)),
    }
    for name, (column, value) in INDICATORS.items():
        features[name] = (column, flag(col(column) == value))
    available_cols = set(df.columns)
    calendar_df = with_calendar_features(df) if "date" in available_cols else df
    return calendar_df.withColumns(
        {
            name: feature
            for name, (column, feature) in features.items()
            if column in available_cols
        }
    )


def with_ratios(df: DataFrame, activity: ActivityColumns) -> DataFrame:
    """Add pageviews, transactions and revenue per visit, treating 0 or null visits as 1."""
    visits = when(col("totals_visits") != 0, col("totals_visits")).otherwise(1)
    numerator_cols = ("totals_pageviews", activity.transactions, activity.revenue)
    return df.withColumns(
        {
            name: col(column) / visits
            for name, column in zip(RATIOS, numerator_cols, strict=True)
            if {column, "totals_visits"}.issubset(df.columns)
        }
    )


def with_segments(df: DataFrame, activity: ActivityColumns) -> DataFrame:
    """Bin revenue into quartiles and hits into tertiles, treating null as 0."""
    bin_specs = ((activity.revenue, VALUE_LABELS), (activity.hits, ENGAGEMENT_LABELS))
    segments = {
        name: (zero_if_null(column), labels)
        for name, (column, labels) in zip(SEGMENTS, bin_specs, strict=True)
        if column in df.columns
    }
    return with_quantile_segments(df, segments) if segments else df


def engineer_features(
    df: DataFrame, activity: ActivityColumns = SESSION_ACTIVITY
) -> DataFrame:
    """Add all session, ratio and segment features whose input columns exist."""
    return with_segments(with_ratios(with_session_features(df), activity), activity)
