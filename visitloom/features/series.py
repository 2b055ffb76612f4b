"""Gap-filled daily revenue time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence

from visitloom.functions.money import sum_units
from visitloom.operators.columns import require_columns
from visitloom.periods import Period
from visitloom.runtime import materialize

DAY = "transaction_date"
REVENUE = "total_revenue"


def revenue_series(
    transactions_df: DataFrame, keys: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    """Aggregate sessions and revenue by key and date, filling missing dates with 0.

    Each series spans ``period`` if given, and otherwise its own first to last date.
    """
    require_columns(transactions_df, keys)
    daily_df = materialize(
        transactions_df.groupBy(*keys, DAY).agg(
            count("*").alias("sessions"), sum_units("revenue").alias(REVENUE)
        )
    )
    start_date, end_date = F.min(DAY), F.max(DAY)
    if period:
        start_date = lit(period.first_day)
        end_date = lit(period.last_day)
    date_ranges_df = daily_df.groupBy(*keys).agg(
        sequence(start_date, end_date).alias("calendar")
    )
    date_spine_df = date_ranges_df.select(*keys, explode("calendar"), lit(0), lit(0.0))
    return (
        daily_df.union(date_spine_df)
        .groupBy(*keys, DAY)
        .agg(F.sum("sessions").alias("sessions"), F.sum(REVENUE).alias(REVENUE))
    )
