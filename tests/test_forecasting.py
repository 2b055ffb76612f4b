"""Tests for ARIMA on series from known processes, and for the forecast jobs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same_rows, load_training_sessions
from visitloom import plans
from visitloom.models.arima import Arima, fit_arima
from visitloom.models.forecasting import Forecaster
from visitloom.runtime import create_local_dataframe


def simulate_arma(ar, ma, days, seed=0):
    shocks = np.random.default_rng(seed).normal(size=days + 1)
    values = [0.0]
    for day in range(1, days + 1):
        values.append(ar * values[-1] + shocks[day] + ma * shocks[day - 1])
    return np.array(values[1:])


def assert_valid_prediction_intervals(forecast):
    assert np.isfinite(forecast.select_dtypes(float)).all(axis=None)
    margin = pytest.approx(
        1.2816 * forecast.standard_error.to_numpy(), rel=1e-4, abs=1e-9
    )
    assert (forecast.upper_bound - forecast.forecast_value).to_numpy() == margin
    assert (forecast.forecast_value - forecast.lower_bound).to_numpy() == margin
    assert forecast.sort_values("step").standard_error.is_monotonic_increasing
    assert sorted(forecast.step) == list(range(1, 31))


def test_forecasts_match_closed_form_solutions():
    values, std_errors = Arima(0, 10.0, [0.5], [], 4.0, 99, 18.0, [8.0], []).forecast(3)
    assert values == pytest.approx([14, 12, 11])
    assert std_errors**2 == pytest.approx([4, 5, 5.25])
    values, std_errors = Arima(1, 0.0, [], [-0.5], 4.0, 99, 18.0, [], [2.0]).forecast(3)
    assert values == pytest.approx([17, 17, 17])
    assert std_errors**2 == pytest.approx([4, 5, 6])


def test_fit_recovers_known_arma_process():
    model = fit_arima(50 + simulate_arma(ar=0.5, ma=0.4, days=3000))
    values, std_errors = model.forecast(60)
    assert model.d == 0
    assert std_errors[:3] ** 2 == pytest.approx(
        np.cumsum([1, 0.9**2, 0.45**2]), rel=0.08
    )
    assert values[-1] == pytest.approx(50, abs=0.3)


def test_random_walk_is_differenced():
    assert fit_arima(simulate_arma(ar=1.0, ma=0.0, days=365)).d == 1


def test_forecast_captures_weekly_seasonality():
    seasonal = np.tile([10.0, 10, 10, 10, 10, 30, 40], 54)
    values, _ = fit_arima(seasonal[:-14] + simulate_arma(0, 0, 364)).forecast(14)
    assert np.abs(values - seasonal[-14:]).mean() < 2


def test_prediction_intervals_have_nominal_coverage_on_holdout():
    covered = []
    for seed in range(60):
        series = simulate_arma(ar=0.4, ma=0.0, days=395, seed=seed)
        values, std_errors = fit_arima(series[:365]).forecast(30)
        covered.append(np.abs(series[365:] - values) <= 1.2816 * std_errors)
    assert np.mean(covered) == pytest.approx(0.8, abs=0.05)


def test_degenerate_series_get_finite_independent_forecasts(spark):
    histories = {
        "constant": [0.1] * 40,
        "one day": [3.0],
        "two days": [3.0, 9.0],
        "line": list(map(float, range(40))),
        "first day only": [5e6] + [0.0] * 39,
        None: [0.0] * 39 + [5e6],
    }
    rows = [
        (key, date(2017, 1, 1) + timedelta(day), value)
        for key, values in histories.items()
        for day, value in enumerate(values)
    ]
    schema = "key string, transaction_date date, total_revenue double"
    series_df = create_local_dataframe(spark, rows[::-1], schema)
    forecasts = Forecaster.fit(series_df, ["key"]).forecast().toPandas()
    for key, values in histories.items():
        key_forecast = forecasts[
            [row_key == key for row_key in forecasts.key]
        ].sort_values("step")
        assert_valid_prediction_intervals(key_forecast)
        expected, _ = fit_arima(np.array(values)).forecast(30)
        assert list(key_forecast.forecast_value) == pytest.approx(expected)
    assert set(forecasts[forecasts.key == "constant"].upper_bound) == {0.1}


def test_revenue_forecast_is_reproducible_from_saved_model(
    spark, medium_dir, workspace
):
    result_df = plans.revenue_forecast_job(spark, medium_dir, workspace=workspace)
    forecast = result_df.toPandas()
    history = plans.daily_revenue(spark, medium_dir).toPandas()
    assert_valid_prediction_intervals(forecast)
    assert forecast.forecast_date.min() == history.transaction_date.max() + timedelta(1)
    assert forecast.history_revenue[0] == pytest.approx(history.total_revenue.sum())
    assert set(forecast.history_days) == {len(history)}

    loaded_model = Forecaster.load(spark, workspace.model_path("revenue_forecast"))
    assert_same_rows(loaded_model.forecast().collect(), result_df.collect())
    assert np.isfinite(workspace.table("revenue_forecast_evaluation").first().aic)


def test_country_forecasts_use_per_country_revenue(spark, awkward_dir):
    forecasts = plans.country_revenue_forecast(spark, awkward_dir)
    totals = plans.country_revenue_arima_fit(spark, awkward_dir).select(
        "country", "total_revenue"
    )
    history_totals = forecasts.select("country", "history_revenue").distinct()
    assert_same_rows(history_totals.collect(), totals.collect())
    for _, forecast in forecasts.toPandas().groupby("country", dropna=False):
        assert_valid_prediction_intervals(forecast)
        assert forecast.forecast_date.min() == date(2017, 8, 1)


def test_backtest_reports_out_of_sample_metrics(spark, medium_dir):
    sessions = load_training_sessions(medium_dir).query("country == 'United States'")
    dates = pd.date_range("2016-08-01", "2017-07-31")
    series = (
        sessions.groupby("date").revenue.sum().reindex(dates, fill_value=0).to_numpy()
    )
    values, std_errors = fit_arima(series[:-30]).forecast(30)
    abs_errors = np.abs(series[-30:] - values)
    result_df = plans.revenue_forecast_backtest(spark, medium_dir)
    row = result_df.where("country = 'United States'").first()
    assert (row.days, row.mean_revenue) == pytest.approx((30, series[-30:].mean()))
    assert row.mean_absolute_error == pytest.approx(abs_errors.mean())
    assert row.root_mean_squared_error**2 == pytest.approx(np.mean(abs_errors**2))
    assert row.coverage == pytest.approx(np.mean(abs_errors <= 1.2816 * std_errors))
