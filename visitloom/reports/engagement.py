"""Engagement reports: page depth, loyalty, pages, transitions, events, purchases and devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from visitloom.functions.arithmetic import percentage
from visitloom.operators.nested import unnest_hits
from visitloom.operators.ordering import count_transitions, top_rows

# Bucket labels. Null values fall into the last bucket of each list.
PAGEVIEW_BUCKETS = ("1 page", "2-5 pages", "6-10 pages", "10+ pages")
VISIT_BUCKETS = ("First Visit", "2-5 Visits", "6-10 Visits", "10+ Visits")
DEVICE_BUCKETS = ("Single Device", "Two Devices", "Three or More Devices")
TIME_BUCKETS = ("< 1 min", "1-5 mins", "5-15 mins", "15+ mins")

# Inclusive ranges for the pageview and visit buckets; exclusive upper bounds for the time buckets.
COUNT_RANGES = ((1, 1), (2, 5), (6, 10))
TIME_BOUNDARIES_SECONDS = (60, 300, 900)

TOP_N = 20

# Approximate maximum number of hits the tracker records per visit and day.
MAX_HITS_PER_ROW = 500


def _bucketize(conditions: Sequence[Column], labels: Sequence[str]) -> Column:
    return coalesce(*map(when, conditions, labels), lit(labels[-1]))


def _bucketize_count(field: str, labels: Sequence[str]) -> Column:
    return _bucketize([col(field).between(*bounds) for bounds in COUNT_RANGES], labels)


def summarize_by_page_depth(sessions: DataFrame) -> DataFrame:
    """Return average session duration and conversion rate (%) by pageview bucket."""
    bucket = _bucketize_count("totals.pageviews", PAGEVIEW_BUCKETS).alias(
        "pageview_bucket"
    )
    conversions = count_if(col("totals.transactions") > 0)
    report = sessions.groupBy(bucket).agg(
        count("*").alias("sessions"),
        avg("totals.timeOnSite").alias("avg_session_duration"),
        percentage(conversions, count("*")).alias("conversion_rate"),
    )
    return report.orderBy(desc("sessions"))


def summarize_by_visit_count(sessions: DataFrame) -> DataFrame:
    """Return average duration and pageviews, and transactions per 100 sessions, by visit bucket."""
    bucket = _bucketize_count("totals.visits", VISIT_BUCKETS).alias("visit_frequency")
    report = sessions.groupBy(bucket).agg(
        count("*").alias("sessions"),
        avg("totals.timeOnSite").alias("avg_session_duration"),
        avg("totals.pageviews").alias("avg_pageviews"),
        percentage(F.sum("totals.transactions"), count("*")).alias("conversion_rate"),
    )
    return report.orderBy(desc("sessions"))


def _explode_hits_of_type(
    sessions: DataFrame,
    hit_type: str,
    fields: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    return unnest_hits(sessions, ["type", *fields], passthrough_cols).filter(
        col("type") == hit_type
    )


def get_top_pages(sessions: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the most viewed pages.

    ``avg_time_on_page`` is the mean offset from the session start, in milliseconds.
    """
    exits = F.sum(col("isExit").cast("long"))
    pages = (
        _explode_hits_of_type(sessions, "PAGE", ["page.pagePath", "time", "isExit"])
        .groupBy(col("page_pagePath").alias("pagePath"))
        .agg(
            count("*").alias("pageviews"),
            avg("time").alias("avg_time_on_page"),
            exits.alias("exits"),
            percentage(exits, count("*")).alias("exit_rate"),
        )
    )
    return top_rows(pages, "pageviews", ["pagePath"], limit)


def get_top_page_transitions(sessions: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the most frequent page transitions, combining rows from the same visit."""
    visit_keys = ["fullVisitorId", "visitId"]
    page_hits = _explode_hits_of_type(
        sessions, "PAGE", ["hitNumber", "page.pagePath"], visit_keys
    )
    max_rows_per_visit = (
        sessions.groupBy(*visit_keys).count().agg(F.max("count")).first()[0] or 0
    )
    max_hits_per_visit = max_rows_per_visit * MAX_HITS_PER_ROW
    transition_counts = count_transitions(
        page_hits, visit_keys, ["hitNumber"], "page_pagePath", max_hits_per_visit
    )
    page_transitions = transition_counts.toDF("current_page", "next_page", "frequency")
    return top_rows(page_transitions, "frequency", ["current_page", "next_page"], limit)


def get_top_events(sessions: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the most frequent pairs of event category and action."""
    event_keys = ["eventCategory", "eventAction"]
    events = (
        _explode_hits_of_type(
            sessions, "EVENT", [f"eventInfo.{name}" for name in event_keys]
        )
        .groupBy(*[col(f"eventInfo_{name}").alias(name) for name in event_keys])
        .agg(count("*").alias("event_count"))
    )
    return top_rows(events, "event_count", event_keys, limit)


def summarize_by_time_to_purchase(sessions: DataFrame) -> DataFrame:
    """Bucket converting visits by seconds to their last hit, which may not be the purchase hit."""
    visits = (
        sessions.filter(col("totals.transactions") > 0)
        .select("fullVisitorId", "visitId", explode("hits.time").alias("time"))
        .groupBy("fullVisitorId", "visitId")
        .agg((F.max("time") / 1000).alias("seconds"))
    )
    bucket = _bucketize(
        [col("seconds") < boundary for boundary in TIME_BOUNDARIES_SECONDS],
        TIME_BUCKETS,
    )
    report = visits.groupBy(bucket.alias("time_bucket")).agg(
        count("*").alias("purchase_count"), avg("seconds").alias("avg_time_to_purchase")
    )
    return report.orderBy(desc("purchase_count"))


def summarize_by_device_count(sessions: DataFrame) -> DataFrame:
    """Count visitors by the number of distinct device categories they used."""
    visitors = sessions.groupBy("fullVisitorId").agg(
        count_distinct("device.deviceCategory").alias("devices")
    )
    bucket = _bucketize([col("devices") == 1, col("devices") == 2], DEVICE_BUCKETS)
    report = visitors.groupBy(bucket.alias("device_usage")).agg(
        count("*").alias("user_count"), avg("devices").alias("avg_devices_used")
    )
    return report.orderBy(desc("user_count"))
