"""Streaming aggregations of activity and purchases per visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, lit, size
from pyspark.sql.streaming import DataStreamWriter

from visitloom.features.interactions import VISITOR_ITEM_KEY, purchase_totals
from visitloom.features.visitors import CHURN_GAP_DAYS, churned
from visitloom.functions.sessions import session_day
from visitloom.streaming.tables import UpsertTable


def build_activity_stream(
    sessions: DataFrame, path: str
) -> tuple[DataStreamWriter, UpsertTable]:
    """Return a stream writer and the per-visitor activity table it upserts into."""
    by_visitor = sessions.withColumn("date", session_day()).groupBy("fullVisitorId")
    activity = by_visitor.agg(
        F.min("date").alias("first_visit"),
        F.max("date").alias("last_visit"),
        # Streaming does not support distinct counts. This set is bounded at one entry per day.
        size(collect_set("date")).cast("long").alias("num_visits"),
        F.sum("totals.pageviews").alias("total_pageviews"),
        F.sum("totals.timeOnSite").alias("total_time_on_site"),
        F.sum("totals.transactions").alias("total_transactions"),
        avg("totals.pageviews").alias("avg_pageviews"),
        avg("totals.timeOnSite").alias("avg_time_on_site"),
    )
    table = UpsertTable(sessions.sparkSession, path, activity.schema, ["fullVisitorId"])
    return table.follow(activity), table


def with_current_churn(
    activity: DataFrame, gap_days: int = CHURN_GAP_DAYS
) -> DataFrame:
    """Add a churn label as of the latest visit date across all visitors.

    The label is computed at read time because it changes for inactive visitors, who produce no
    new rows to trigger an update.
    """
    as_of_date = lit(activity.agg(F.max("last_visit")).first()[0])
    return activity.select("*", churned(col("last_visit"), as_of_date, gap_days))


def build_purchase_totals_stream(
    sessions: DataFrame, path: str
) -> tuple[DataStreamWriter, UpsertTable]:
    """Return a stream writer and the table of net purchases per visitor and item it upserts into.

    Pairs fully offset by returns are kept so that they overwrite their earlier rows.
    """
    totals = purchase_totals(sessions)
    table = UpsertTable(sessions.sparkSession, path, totals.schema, VISITOR_ITEM_KEY)
    return table.follow(totals), table
