"""Error metrics that compare forecasts with actual revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from visitloom.features.series import DAY, REVENUE
from visitloom.operators.joins import left_join


def forecast_errors(
    forecast_df: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute error metrics per series over the forecast dates that have actuals.

    ``coverage`` is the fraction of those dates with revenue inside the prediction interval.
    """
    actual = col(REVENUE)
    error = actual - col("forecast_value")
    in_interval = actual.between(col("lower_bound"), col("upper_bound"))
    return (
        left_join(
            forecast_df.withColumnRenamed("forecast_date", DAY), series_df, [*keys, DAY]
        )
        .groupBy(*keys)
        .agg(
            count(actual).alias("days"),
            avg(actual).alias("mean_revenue"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            sqrt(avg(error * error)).alias("root_mean_squared_error"),
            avg(in_interval.cast("int")).alias("coverage"),
        )
    )
