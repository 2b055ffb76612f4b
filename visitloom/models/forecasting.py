"""Fit one ARIMA model per daily revenue series in parallel and store the models in a DataFrame.

The input comes from ``features.series.revenue_series``. It is already aggregated to one row per
key and day, so the length of a series is bounded by its date range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    date_add,
    inline,
    lag,
    lit,
    log,
    pandas_udf,
    sequence,
    size,
    sort_array,
    struct,
)

from visitloom.features.series import DAY, REVENUE
from visitloom.functions.arithmetic import ratio_or_zero
from visitloom.functions.money import sum_units
from visitloom.models import arima
from visitloom.runtime import materialize

HORIZON_DAYS = 30
CONFIDENCE_LEVEL = 0.8

_MODEL_SCHEMA = (
    "d int, mean double, ar array<double>, ma array<double>, variance double, observations int,"
    " last_value double, recent_values array<double>, recent_shocks array<double>"
)

# Pickle the arima module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(arima)


@dataclass(frozen=True)
class Forecaster:
    """ARIMA forecaster. ``models`` has one row per series: its keys, ``history`` and ``model``."""

    models: DataFrame

    @classmethod
    def fit(cls, series_df: DataFrame, keys: Sequence[str] = ()) -> Forecaster:
        @pandas_udf(_MODEL_SCHEMA)
        def fit_models(histories: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                [asdict(arima.fit_arima(values)) for values in histories]
            )

        history = struct(
            F.max(DAY).alias("last_day"),
            count("*").cast("int").alias("days"),
            sum_units(REVENUE).alias("revenue"),
        )
        sorted_series = sort_array(collect_list(struct(DAY, REVENUE)))
        histories_df = (
            series_df.groupBy(*keys)
            .agg(history.alias("history"), sorted_series[REVENUE].alias("values"))
            .where(col("history.days") > 0)
        )
        return cls(
            materialize(
                histories_df.select(
                    *keys, "history", fit_models("values").alias("model")
                )
            )
        )

    @property
    def keys(self) -> list[str]:
        return self.models.drop("history", "model").columns

    def evaluation(self) -> DataFrame:
        """Return the (p, d, q) order and goodness-of-fit metrics for each series."""
        p = size("model.ar")
        d = col("model.d")
        q = size("model.ma")
        # The parameter count includes the coefficients, the variance and, when d is 0, the mean.
        metrics = _fit_metrics(
            col("model.variance"), col("model.observations"), p + q + 2 - d
        )
        return self.models.select(*self.keys, p.alias("p"), d, q.alias("q"), *metrics)

    def forecast(
        self, horizon: int = HORIZON_DAYS, level: float = CONFIDENCE_LEVEL
    ) -> DataFrame:
        """Return one row per series and forecast day, with a prediction interval at ``level``."""
        if horizon < 1 or not 0 < level < 1:
            raise ValueError(
                "The horizon is at least one day, and the level lies between 0 and 1"
            )

        @pandas_udf("forecast_value array<double>, standard_error array<double>")
        def forecast_series(models: pd.DataFrame) -> pd.DataFrame:
            forecasts = [
                arima.Arima(**row).forecast(horizon)
                for row in models.to_dict("records")
            ]
            return pd.DataFrame(forecasts, columns=["forecast_value", "standard_error"])

        steps = sequence(lit(1), lit(horizon)).alias("step")
        daily_forecasts = arrays_zip(
            steps, "path.forecast_value", "path.standard_error"
        )
        margin = col("standard_error") * NormalDist().inv_cdf((1 + level) / 2)
        return (
            self.models.withColumn("path", forecast_series("model"))
            .select("*", inline(daily_forecasts))
            .select(
                *self.keys,
                date_add("history.last_day", "step").alias("forecast_date"),
                "step",
                "forecast_value",
                "standard_error",
                (col("forecast_value") - margin).alias("lower_bound"),
                (col("forecast_value") + margin).alias("upper_bound"),
                lit(level).alias("confidence_level"),
                col("history.days").alias("history_days"),
                col("history.revenue").alias("history_revenue"),
            )
        )

    def save(self, path: str) -> None:
        self.models.write.mode("overwrite").parquet(f"{path}/series")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        return cls(spark.read.parquet(f"{path}/series"))


def fit_baseline(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ARIMA(1,1,0) per series in closed form by regressing the first difference on its lag."""
    window = Window.partitionBy(*keys)
    current, lag_1, lag_2 = (
        lag(REVENUE, offset).over(window.orderBy(DAY)) for offset in range(3)
    )
    diff = col("change")
    lagged_diff = col("previous")
    slope = ratio_or_zero(
        F.sum(diff * lagged_diff).over(window), F.sum(lagged_diff**2).over(window)
    )
    fitted_df = (
        series_df.withColumns({"change": current - lag_1, "previous": lag_1 - lag_2})
        .withColumn("phi", slope)
        .groupBy(*keys)
        .agg(
            sum_units(REVENUE).alias(REVENUE),
            F.max("phi").alias("phi"),
            avg((diff - col("phi") * lagged_diff) ** 2).alias("variance"),
            count(lagged_diff).alias("pairs"),
        )
    )
    metrics = _fit_metrics(col("variance"), col("pairs"), lit(2))
    return fitted_df.select(*keys, REVENUE, "phi", *metrics)


def _fit_metrics(
    variance: Column, num_observations: Column, num_params: Column
) -> list[Column]:
    """Return the variance, Gaussian log-likelihood and AIC; the last two are null for a perfect fit."""
    log_likelihood = -num_observations / 2 * (log(2 * math.pi * variance) + 1)
    return [
        variance.alias("variance"),
        log_likelihood.alias("log_likelihood"),
        (2 * num_params - 2 * log_likelihood).alias("aic"),
    ]
