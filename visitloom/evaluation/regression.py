"""Regression metrics. Scored input has the columns ``model``, ``actual`` and ``score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    var_pop,
    when,
)

from visitloom.operators.quantiles import HALF, approximate_quantile, exact_quantiles

METRIC_ALIASES = {
    "mean_squared_error": "mse",
    "root_mean_squared_error": "rmse",
    "mean_absolute_error": "mae",
    "r2_score": "r2",
}


def regression_metrics(scored: DataFrame, *, exact_median: bool = True) -> DataFrame:
    """Compute seven regression metrics for each model.

    R2 and explained variance are null if the actual value is constant. With
    ``exact_median=False``, the median error comes from a quantile sketch and needs no extra pass.
    """
    error = col("actual") - col("score")
    mse = avg(error * error)
    variance = when(F.min("actual") < F.max("actual"), var_pop("actual"))
    metrics_df = scored.groupBy("model").agg(
        count("*").alias("examples"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        mse.alias("mean_squared_error"),
        sqrt(mse).alias("root_mean_squared_error"),
        avg((_log_amount("actual") - _log_amount("score")) ** 2).alias(
            "mean_squared_log_error"
        ),
        approximate_quantile(F.abs(error), 0.5).alias("median_absolute_error"),
        (1 - mse / variance).alias("r2_score"),
        (1 - var_pop(error) / variance).alias("explained_variance"),
    )
    if not exact_median:
        return metrics_df
    errors_df = scored.select("model", F.abs(error).alias("error"))
    df = metrics_df.join(
        exact_quantiles(errors_df, ["error"], [HALF], ["model"]), "model"
    )
    return df.withColumn("median_absolute_error", col("quantiles")[0]).select(
        metrics_df.columns
    )


def _log_amount(column: str) -> Column:
    return log1p(greatest(column, lit(0.0)))


def error_summary(scored: DataFrame) -> DataFrame:
    """Compute ``mse``, ``rmse``, ``mae`` and ``r2`` for each model in a single pass."""
    metrics_df = regression_metrics(scored, exact_median=False).withColumnsRenamed(
        METRIC_ALIASES
    )
    return metrics_df.select("model", "examples", *METRIC_ALIASES.values())


def bin_actual_vs_predicted(scored: DataFrame, cell_width: float) -> DataFrame:
    """Build a 2D histogram with square bins as a scalable alternative to a scatter plot."""
    if cell_width <= 0:
        raise ValueError("The cell width must be positive")
    return scored.groupBy(
        "model",
        floor(col("actual") / cell_width).alias("actual_bin"),
        floor(col("score") / cell_width).alias("predicted_bin"),
    ).agg(count("*").alias("sessions"))
