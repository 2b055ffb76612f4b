"""The arithmetic for one daily series, which runs inside the task that holds the series."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# Seven autoregressive lags reach the same weekday of the week before.
MAX_AR_ORDER = 7
MAX_MA_ORDER = 2

_LONG_AR_ORDER = 21
_DAYS_PER_COEFFICIENT = 5

# The 5% critical value of the KPSS test for a stationary level.
_KPSS_CRITICAL_VALUE = 0.463


@dataclass(frozen=True)
class Arima:
    """An ARIMA(p, d, q) model and the end of its series, from which a forecast starts.

    ``recent_values`` are differenced ``d`` times and centred; like the shocks, newest first.
    """

    d: int
    mean: float
    ar: Sequence[float]
    ma: Sequence[float]
    variance: float
    observations: int
    last_value: float
    recent_values: Sequence[float]
    recent_shocks: Sequence[float]

    def forecast(self, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """Point forecasts and their standard errors for the next days (Box and Jenkins, 1970)."""
        values = (
            self._run_on(self.recent_values, self.recent_shocks, horizon) + self.mean
        )
        echoes = np.r_[1.0, self._run_on([1.0], [1.0], horizon - 1)]
        if self.d:
            values = self.last_value + values.cumsum()
            echoes = echoes.cumsum()
        return values, np.sqrt(self.variance * np.square(echoes).cumsum())

    def _run_on(
        self, values: Sequence[float], shocks: Sequence[float], days: int
    ) -> np.ndarray:
        values, shocks = list(values), list(shocks)
        for _ in range(days):
            values.insert(
                0, _weighted_sum(self.ar, values) + _weighted_sum(self.ma, shocks)
            )
            shocks.insert(0, 0.0)
        return np.array(values[:days][::-1])


def fit_arima(series: np.ndarray) -> Arima:
    """Difference a series that wanders, and choose the other two orders by AIC.

    Coefficients come from two regressions (Hannan and Rissanen, 1982): a long autoregression
    estimates the shocks, and the series is then regressed on its own past and on theirs.
    """
    if np.ptp(series) == 0:
        return Arima(0, series[0], [], [], 0.0, len(series), series[0], [], [])
    d = int(_is_nonstationary(series))
    mean = 0.0 if d else series.mean()
    values = np.diff(series, d) - mean
    affordable = len(values) // _DAYS_PER_COEFFICIENT
    history = _lag_matrix(values, min(_LONG_AR_ORDER, affordable))
    rough_shocks = values - history @ np.linalg.lstsq(history, values)[0]

    candidates = []
    for p, q in product(range(MAX_AR_ORDER + 1), range(MAX_MA_ORDER + 1)):
        inputs = np.hstack([_lag_matrix(values, p), _lag_matrix(rough_shocks, q)])
        ar, ma = np.split(np.linalg.lstsq(inputs, values)[0], [p])
        if p + q > affordable or not (_is_stable(ar) and _is_stable(-ma)):
            continue
        shocks = _compute_innovations(values - inputs[:, :p] @ ar, ma.tolist())
        variance = np.square(shocks).mean()
        ending = (series[-1], values[::-1][:p], shocks[:q])
        candidates.append(Arima(d, mean, ar, ma, variance, len(values), *ending))
    return min(candidates, key=_penalised_variance)


def _penalised_variance(model: Arima) -> float:
    """Orders models as the AIC does, without taking the logarithm of a perfect fit's 0."""
    return model.variance * math.exp(
        2 * (len(model.ar) + len(model.ma)) / model.observations
    )


def _is_nonstationary(series: np.ndarray) -> bool:
    """Whether the KPSS test (Kwiatkowski et al., 1992) rejects a constant level."""
    centred = series - series.mean()
    days = len(series)
    window = int(4 * (days / 100) ** 0.25) + 1
    long_run_variance = np.square(np.convolve(centred, np.ones(window))).sum() / (
        days * window
    )
    return (
        np.square(centred.cumsum()).sum()
        > _KPSS_CRITICAL_VALUE * days**2 * long_run_variance
    )


def _lag_matrix(values: np.ndarray, count: int) -> np.ndarray:
    """Column k holds the values k + 1 days earlier, with 0 before the start."""
    earlier = np.arange(len(values))[:, None] - np.arange(1, count + 1)
    return np.where(earlier >= 0, values[earlier.clip(0)], 0.0)


def _is_stable(coefficients: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots(np.r_[1.0, -coefficients])) < 1))


def _compute_innovations(unexplained: np.ndarray, ma: Sequence[float]) -> list[float]:
    """The one-step errors, newest first."""
    shocks: list[float] = []
    for value in unexplained.tolist():
        shocks.insert(0, value - _weighted_sum(ma, shocks))
    return shocks


def _weighted_sum(
    coefficients: Sequence[float], newest_first: Sequence[float]
) -> float:
    return sum(
        coefficient * value for coefficient, value in zip(coefficients, newest_first)
    )
