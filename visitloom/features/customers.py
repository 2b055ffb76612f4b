"""Customer spending features.

Customers are identified by the session key unless another ID column, such as the visitor ID,
is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from visitloom.functions.arithmetic import flag, zero_if_null
from visitloom.functions.money import sum_micros_as_units, sum_units, to_units
from visitloom.functions.sessions import session_day, session_key
from visitloom.operators.joins import LookupTable
from visitloom.operators.quantiles import approximate_boundaries, approximate_quantile
from visitloom.operators.scaling import with_z_scores
from visitloom.runtime import materialize

HIGH_VALUE_QUANTILE = 0.8

SEGMENT_KEY = ("customer_id", "device_type", "country")
SEGMENT_MEASURES = (
    "total_revenue",
    "transaction_count",
    "avg_transaction_value",
    "avg_session_duration",
)


def customer_transactions(
    sessions_df: DataFrame, customer_col: str | None = None
) -> DataFrame:
    """Return one row per input row with its customer and revenue, including non-purchases."""
    return sessions_df.select(
        (col(customer_col) if customer_col else session_key()).alias("customer_id"),
        to_units("totals.transactionRevenue").alias("revenue"),
        session_day().alias("transaction_date"),
        col("device.deviceCategory").alias("device_type"),
        "geoNetwork.country",
    )


def customer_totals(transactions_df: DataFrame) -> DataFrame:
    """Aggregate revenue, row count and revenue per row by customer, including non-purchases."""
    return transactions_df.groupBy("customer_id").agg(
        sum_units("revenue").alias("total_revenue"),
        count("*").alias("transaction_count"),
        (sum_units("revenue") / count("*")).alias("avg_revenue_per_transaction"),
    )


def high_value_labels(
    transactions_df: DataFrame, quantile: float = HIGH_VALUE_QUANTILE
) -> DataFrame:
    """Return customer totals, flagging revenue strictly above the approximate quantile."""
    totals_df = materialize(customer_totals(transactions_df))
    threshold = lit(
        totals_df.agg(approximate_quantile("total_revenue", quantile)).first()[0]
    )
    return totals_df.select(
        "*",
        threshold.cast("double").alias("revenue_cut"),
        flag(col("total_revenue") > threshold).alias("high_value_status"),
    )


def value_features(transactions_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Join each transaction to its customer's totals and their z-scores across customers."""
    customers_df = with_z_scores(
        totals_df,
        normalized_transaction_count="transaction_count",
        normalized_avg_revenue="avg_revenue_per_transaction",
    )
    return (
        LookupTable.of(customers_df, ["customer_id"])
        .attach_to(transactions_df)
        .select(
            *totals_df.columns,
            "device_type",
            "country",
            "normalized_transaction_count",
            "normalized_avg_revenue",
            "transaction_date",
        )
    )


def revenue_percentiles(transactions_df: DataFrame) -> DataFrame:
    """Compute approximate revenue percentiles 0 to 100 for all customers and for buyers only."""
    populations = array(lit("all"), when(col("total_revenue") > 0, "buyers"))
    percentiles_df = (
        customer_totals(transactions_df)
        .withColumn("population", explode(array_compact(populations)))
        .groupBy("population")
        .agg(
            approximate_boundaries("total_revenue", 100).alias("boundaries"),
            count("*").alias("customers"),
        )
    )
    boundaries = posexplode("boundaries").alias("percentile", "boundary")
    return percentiles_df.select("population", boundaries, "customers")


def segment_features(
    sessions_df: DataFrame, customer_col: str | None = None
) -> DataFrame:
    """Aggregate spending and session duration by customer, device and country."""
    revenue = sum_micros_as_units(zero_if_null("totals.transactionRevenue"))
    keys = [
        col(customer_col) if customer_col else session_key(),
        col("device.deviceCategory"),
        col("geoNetwork.country"),
    ]
    return sessions_df.groupBy(
        *[key.alias(name) for key, name in zip(keys, SEGMENT_KEY)]
    ).agg(
        revenue.alias("total_revenue"),
        count("totals.transactionRevenue").alias("transaction_count"),
        (revenue / count("*")).alias("avg_transaction_value"),
        F.max("totals.timeOnSite").alias("max_session_duration"),
        F.min("totals.timeOnSite").alias("min_session_duration"),
        avg("totals.timeOnSite").alias("avg_session_duration"),
    )


def impute_mean_duration(features_df: DataFrame) -> DataFrame:
    """Impute missing ``avg_session_duration`` with the column mean, or 0 if all are null."""
    materialized_df = materialize(features_df)
    mean = materialized_df.agg(zero_if_null(avg("avg_session_duration"))).first()[0]
    return materialized_df.fillna({"avg_session_duration": mean})
