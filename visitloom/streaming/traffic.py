"""Streaming daily traffic metrics with an exact count of distinct visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from visitloom.functions.arithmetic import zero_if_null
from visitloom.functions.money import sum_micros_as_units
from visitloom.functions.sessions import session_day
from visitloom.streaming.tables import UpsertTable

_WORD_BITS = 6


def build_daily_traffic_stream(
    sessions: DataFrame, path: str
) -> tuple[DataStreamWriter, UpsertTable]:
    """Return a stream writer and the daily traffic table it upserts into.

    Streaming aggregations do not support distinct counts, so visit IDs are tracked in a bitmap
    with 64 consecutive IDs per state row. Like sums, bitmaps are partially aggregated before the
    shuffle. Visit IDs are start times in seconds, so a day needs about 1,350 state rows regardless
    of its session count.
    """
    spark = sessions.sparkSession
    partial_agg = _aggregate_by_bitmap_word(sessions)
    bitmap_table = UpsertTable(
        spark, f"{path}/visit_ids", partial_agg.schema, ["date", "word"]
    )
    daily_table = UpsertTable(
        spark, f"{path}/days", _aggregate_by_day(partial_agg).schema, ["date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmap_table.upsert(batch_df, batch_id)
        changed_dates = (
            bitmap_table.changes(batch_id).agg(collect_set("date")).first()[0]
        )
        daily_table.upsert(
            _aggregate_by_day(
                bitmap_table.read().filter(col("date").isin(changed_dates))
            ),
            batch_id,
        )

    return (
        partial_agg.writeStream.outputMode("update").foreachBatch(process_batch),
        daily_table,
    )


def _aggregate_by_bitmap_word(sessions: DataFrame) -> DataFrame:
    word_index = shiftright("visitId", _WORD_BITS).alias("word")
    bit_offset = pmod("visitId", 2**_WORD_BITS).cast("int")
    return sessions.groupBy(session_day(), word_index).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset)).alias(
            "seen"
        ),
        count("*").alias("sessions"),
        count_if(col("totals.pageviews") == 1).alias("bounces"),
        F.sum("totals.pageviews").alias("pageviews"),
        count("totals.pageviews").alias("with_pageviews"),
        F.sum("totals.timeOnSite").alias("seconds"),
        count("totals.timeOnSite").alias("with_seconds"),
        F.sum(zero_if_null("totals.transactionRevenue").cast("double")).alias("micros"),
    )


def _aggregate_by_day(words: DataFrame) -> DataFrame:
    return words.groupBy("date").agg(
        F.sum("sessions").alias("sessions"),
        F.sum(bit_count("seen")).alias("total_visits"),
        (F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
        try_divide(F.sum("pageviews"), F.sum("with_pageviews")).alias("avg_pageviews"),
        try_divide(F.sum("seconds"), F.sum("with_seconds")).alias(
            "avg_session_duration"
        ),
        sum_micros_as_units(col("micros")).alias("total_revenue"),
    )
