"""Data quality audits of stored sessions: completeness and join key uniqueness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    transform,
    try_multiply,
)

from visitloom.functions.arithmetic import zero_if_null
from visitloom.functions.sessions import session_key
from visitloom.sources.chunks import ChunkDirectory


def find_duplicate_session_keys(sessions: DataFrame) -> DataFrame:
    """Return duplicate session keys and their row fan-out in a three-way join.

    ``joined_rows`` is null on 64-bit overflow.
    """
    # Both collected sets are small: a key maps to few (visitor, visit) pairs, and there are few dates.
    key_counts = sessions.groupBy(session_key()).agg(
        count("*").alias("row_count"),
        size(collect_set("fullVisitorId")).cast("long").alias("visitors"),
        size(collect_set("date")).cast("long").alias("dates"),
    )
    joined_rows = try_multiply(try_multiply("row_count", "row_count"), "row_count")
    return key_counts.filter(col("row_count") > 1).withColumn(
        "joined_rows", joined_rows
    )


def summarize_by_day(sessions: DataFrame) -> DataFrame:
    """Count sessions, visitors, hits, product entries and sessions without hits per day."""
    products_per_hit = transform(
        "hits.product", lambda products: zero_if_null(array_size(products))
    )
    counts_per_session = sessions.select(
        "date",
        "fullVisitorId",
        array_size("hits.product").alias("hits"),
        aggregate(products_per_hit, lit(0), lambda acc, x: acc + x).alias("products"),
    )
    return counts_per_session.groupBy("date").agg(
        count("*").alias("sessions"),
        count_distinct("fullVisitorId").alias("visitors"),
        count_if(col("hits").isNull()).alias("null_hit_lists"),
        count_if(col("hits") == 0).alias("empty_hit_lists"),
        zero_if_null(F.sum("hits")).alias("hit_count"),
        zero_if_null(F.sum("products")).alias("product_count"),
    )


def summarize_by_chunk(chunks: ChunkDirectory) -> DataFrame:
    """Return the date range, session and hit counts, and revenue of each chunk of an extract."""
    chunk = col("chunk")
    return (
        chunks.read(may_be_empty=True)
        .groupBy(chunk)
        .agg(
            chunks.first_day(chunk).alias("start_date"),
            chunks.last_day(chunk).alias("end_date"),
            count("*").alias("sessions"),
            count_distinct("session_id").alias("session_ids"),
            zero_if_null(F.sum(array_size("hits.hitNumber"))).alias("hit_count"),
            zero_if_null(F.sum("transactionRevenue")).alias("revenue_micros"),
        )
    )
