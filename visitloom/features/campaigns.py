"""Training features for campaign models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, month

from visitloom.operators.scaling import Moments, measure, z_score
from visitloom.reports.campaigns import CAMPAIGN_KEYS, aggregate_daily_campaigns
from visitloom.runtime import materialize

CAMPAIGN_DAY_KEY = ("date", *CAMPAIGN_KEYS)
VOLUME_METRICS = ("users", "pageviews", "revenue")


def campaign_days_with_moments(
    sessions_df: DataFrame,
) -> tuple[DataFrame, dict[str, Moments]]:
    """Return daily campaign aggregates and the moments of their volume metrics.

    Both include traffic without a campaign.
    """
    daily_df = materialize(aggregate_daily_campaigns(sessions_df))
    return daily_df, measure(daily_df, VOLUME_METRICS)


def campaign_day_features(
    daily_df: DataFrame, moments: Mapping[str, Moments]
) -> DataFrame:
    """Return volume z-scores, the label, weekday (Sunday is 1) and month per campaign day.

    Traffic without a campaign is excluded.
    """
    return daily_df.filter(col("campaign").isNotNull()).select(
        *CAMPAIGN_DAY_KEY,
        *[
            z_score(name, moments[name]).alias(f"normalized_{name}")
            for name in VOLUME_METRICS
        ],
        "made_purchase",
        dayofweek("date").alias("day_of_week"),
        month("date").alias("month"),
    )
