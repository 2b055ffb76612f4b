"""Campaign performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.periods import FIRST_QUARTER, Period
from visitloom.reports.campaigns import (
    aggregate_daily_campaigns,
    estimate_campaign_reach,
)
from visitloom.sources.tables import read_sessions


def campaign_daily(
    spark: SparkSession, data_dir: str, *, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Aggregate exact daily visitors, pageviews and sales for each campaign."""
    return aggregate_daily_campaigns(read_sessions(spark, data_dir, period))


def approx_campaign_users(
    spark: SparkSession, data_dir: str, *, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Estimate distinct visitors per campaign by day, by month and overall."""
    return estimate_campaign_reach(read_sessions(spark, data_dir, period))
