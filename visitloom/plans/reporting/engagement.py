"""Visitor engagement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.periods import FIRST_QUARTER, Period
from visitloom.reports import engagement
from visitloom.reports.engagement import TOP_N
from visitloom.sources.tables import read_sessions


def engagement_depth(
    spark: SparkSession, data_dir: str, *, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Summarise session duration and conversion by page depth."""
    return engagement.summarize_by_page_depth(read_sessions(spark, data_dir, period))


def engagement_by_loyalty(
    spark: SparkSession, data_dir: str, *, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Compare duration, pageviews and transactions between new and returning visitors."""
    return engagement.summarize_by_visit_count(read_sessions(spark, data_dir, period))


def content_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FIRST_QUARTER,
    count: int = TOP_N,
) -> DataFrame:
    """Return the most viewed pages with their in-session timing and exit frequency."""
    return engagement.get_top_pages(read_sessions(spark, data_dir, period), count)


def user_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FIRST_QUARTER,
    count: int = TOP_N,
) -> DataFrame:
    """Return the most frequent page-to-page transitions."""
    return engagement.get_top_page_transitions(
        read_sessions(spark, data_dir, period), count
    )


def event_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FIRST_QUARTER,
    count: int = TOP_N,
) -> DataFrame:
    """Return the most frequent event categories and actions."""
    return engagement.get_top_events(read_sessions(spark, data_dir, period), count)


def time_to_purchase(
    spark: SparkSession, data_dir: str, *, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Group purchasing sessions into four duration buckets."""
    return engagement.summarize_by_time_to_purchase(
        read_sessions(spark, data_dir, period)
    )


def cross_device_usage(
    spark: SparkSession, data_dir: str, *, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Count visitors by the number of device categories they use."""
    return engagement.summarize_by_device_count(read_sessions(spark, data_dir, period))
