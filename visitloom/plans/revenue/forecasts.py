"""Daily revenue time series and forecasts, overall and per country."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.evaluation.forecasts import forecast_errors
from visitloom.features.customers import customer_transactions
from visitloom.features.series import DAY, revenue_series
from visitloom.features.sessions import sales_sessions
from visitloom.functions.sessions import session_day
from visitloom.models.forecasting import (
    CONFIDENCE_LEVEL,
    HORIZON_DAYS,
    Forecaster,
    fit_baseline,
)
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace


def daily_revenue(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Aggregate sessions and revenue by calendar day, including days with no activity."""
    return revenue_series(customer_transactions(read_sessions(spark, data_dir, period)))


def _read_revenue_series(
    spark: SparkSession, data_dir: str, period: Period, key: str
) -> DataFrame:
    sales_df = sales_sessions(
        read_sessions(spark, data_dir, period), keep=[session_day().alias(DAY)]
    )
    return revenue_series(sales_df, [key], period)


def _store_forecast(
    name: str, forecaster: Forecaster, horizon: int, level: float, workspace: Workspace
) -> DataFrame:
    forecaster.save(workspace.model_path(name))
    tables = {
        name: forecaster.forecast(horizon, level),
        f"{name}_evaluation": forecaster.evaluation(),
    }
    return workspace.save_tables(**tables)[name]


def revenue_forecast_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    horizon: int = HORIZON_DAYS,
    level: float = CONFIDENCE_LEVEL,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Forecast total daily revenue for the next ``horizon`` days, with prediction intervals.

    Saves the ``revenue_forecast`` model and table, and ``revenue_forecast_evaluation``.
    """
    workspace = workspace or Workspace.scratch(spark)
    forecaster = Forecaster.fit(daily_revenue(spark, data_dir, period=period))
    return _store_forecast("revenue_forecast", forecaster, horizon, level, workspace)


def country_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    key: str = "country",
    horizon: int = HORIZON_DAYS,
    level: float = CONFIDENCE_LEVEL,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Forecast revenue separately for each value of ``key`` (country by default).

    ``key`` may also be ``device_type``, ``traffic_source`` or ``traffic_medium``. Saves the models
    and table as ``<key>_forecast``, and the model orders and AIC as ``<key>_forecast_evaluation``.
    """
    workspace = workspace or Workspace.scratch(spark)
    forecaster = Forecaster.fit(
        _read_revenue_series(spark, data_dir, period, key), [key]
    )
    forecast_df = _store_forecast(
        f"{key}_forecast", forecaster, horizon, level, workspace
    )
    return forecast_df.drop("confidence_level", "history_days")


def country_revenue_arima_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    key: str = "country",
) -> DataFrame:
    """Fit a baseline ARIMA model to each country's revenue and report its goodness of fit."""
    return fit_baseline(_read_revenue_series(spark, data_dir, period, key), [key])


def revenue_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    key: str = "country",
    horizon: int = HORIZON_DAYS,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute forecast errors per country, holding out the last ``horizon`` days of the period."""
    series_df = _read_revenue_series(spark, data_dir, period, key)
    train_df = series_df.filter(col(DAY) <= period.last_day - timedelta(horizon))
    return forecast_errors(
        Forecaster.fit(train_df, [key]).forecast(horizon, level), series_df, [key]
    )
