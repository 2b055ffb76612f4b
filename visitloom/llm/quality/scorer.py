"""Logistic regression on soft labels, for a sample of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from visitloom.llm.common.arrays import offsets_to_run_ids
from visitloom.llm.quality.label_model import logistic

REG_PARAM = 1e-4

_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A CSR matrix: row i spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.features] * self.values
        return np.bincount(
            offsets_to_run_ids(self.bounds), products, len(self.bounds) - 1
        )


def fit_logistic(
    batches: Sequence[tuple[SparseRows, np.ndarray]], n_features: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and an unregularised intercept by minimising soft-label log loss."""
    n_examples = sum(len(labels) for _, labels in batches)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        loss = REG_PARAM * weights @ weights / 2
        gradient = np.append(REG_PARAM * weights, 0)
        for rows, labels in batches:
            margins = rows.times(weights) + intercept
            errors = (logistic(margins) - labels) / n_examples
            loss += (np.logaddexp(0, margins) - labels * margins).sum() / n_examples
            gradient_terms = np.repeat(errors, np.diff(rows.bounds)) * rows.values
            gradient += np.append(
                np.bincount(rows.features, gradient_terms, n_features), errors.sum()
            )
        return loss, gradient

    params = _minimise_lbfgs(compute_loss_and_gradient, np.zeros(n_features + 1))
    return params[:-1], float(params[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function by L-BFGS (Nocedal, 1980) with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while np.abs(gradient).max() > _TOLERANCE:
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over past parameter and gradient deltas."""
    step, alphas = -gradient, []
    for param_delta, gradient_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ gradient_delta))
        step = step - alphas[-1] * gradient_delta
    if history:
        param_delta, gradient_delta = history[-1]
        step = step * (param_delta @ gradient_delta) / (gradient_delta @ gradient_delta)
    for param_delta, gradient_delta in history:
        step = (
            step
            + (alphas.pop() - gradient_delta @ step / (param_delta @ gradient_delta))
            * param_delta
        )
    return step
