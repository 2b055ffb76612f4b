"""Campaign reach and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
)

from visitloom.functions.money import sum_micros_as_units
from visitloom.functions.sessions import made_purchase, session_day

CAMPAIGN_KEYS = ("source", "medium", "campaign")

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def _group_by_campaign_day(sessions: DataFrame) -> GroupedData:
    return sessions.groupBy(
        "date", *[col("trafficSource")[key].alias(key) for key in CAMPAIGN_KEYS]
    )


def aggregate_daily_campaigns(sessions: DataFrame) -> DataFrame:
    """Aggregate exact visitor counts, transactions, revenue and pageviews by day and campaign."""
    daily_metrics = _group_by_campaign_day(sessions).agg(
        count_distinct("fullVisitorId").alias("users"),
        F.sum("totals.transactions").alias("transactions"),
        sum_micros_as_units(col("totals.transactionRevenue")).alias("revenue"),
        F.sum("totals.pageviews").alias("pageviews"),
        made_purchase(F.sum("totals.transactions")),
    )
    return daily_metrics.withColumn("date", session_day())


def estimate_campaign_reach(sessions: DataFrame) -> DataFrame:
    """Count sessions and approximate distinct visitors by campaign and ``period`` (day, month, all).

    Sessions are scanned once. Longer periods are unions of the daily HyperLogLog sketches.
    """
    daily_sketches = _group_by_campaign_day(sessions).agg(
        count("*").alias("sessions"),
        hll_sketch_agg("fullVisitorId", _HLL_LG_CONFIG_K).alias("visitors"),
    )
    periods = array("date", substring("date", 1, len("yyyyMM")), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy(*CAMPAIGN_KEYS, "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("users"),
        )
    )
