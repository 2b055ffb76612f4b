"""Fit MLlib's binary multilayer perceptron with sample weights, which MLlib does not support.

As in MLlib, the network has sigmoid layers and minimises cross-entropy loss with L-BFGS. Each
objective evaluation is one Spark pass that sums the loss and gradient over all rows.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from visitloom.models.blocks import add_over, to_blocks

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Small enough for a batch's activations to fit in the CPU cache.
_ROW_BATCH_SIZE = 1024

# Clip log probabilities to avoid subnormal floats, which slow down multiplication.
_MIN_LOG_PROBABILITY = -40.0

# History sizes and convergence criteria match MLlib's.
_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6
_MIN_GRADIENT_NORM = 1e-8

# Wolfe conditions for the line search.
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_MAX_LINE_SEARCH_STEPS = 20


def fit_weights(
    df: DataFrame,
    total_weight: float,
    layers: Sequence[int],
    initial_weights: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Fit the network to rows of float features, a 0/1 label and a sample weight.

    ``total_weight`` is the sum of the sample weights.
    """
    blocks = to_blocks(df)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            add_over(blocks, lambda block: _loss_and_gradient(block, layers, weights))
            / total_weight
        )
        return means[0], means[1:]

    return _minimise(objective, initial_weights, max_iterations)


def _loss_and_gradient(
    block: tuple, layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the summed loss, then its gradient in MLlib's order (matrix, then biases, per layer).

    Hidden layers are computed in place, as allocating at every step would nearly double the runtime.
    """
    layer_params = _split_by_layer(weights.astype(np.float32), layers)
    totals = np.zeros(1 + len(weights))
    gradients = _split_by_layer(totals[1:], layers)
    # Compute sigmoid(x) as (1 + tanh(x / 2)) / 2 to avoid overflow.
    halved_params = [
        (layer[:-1] / 2, np.tile(layer[-1] / 2, (_ROW_BATCH_SIZE, 1)))
        for layer in layer_params[:-1]
    ]
    activation_buffers, delta_buffers = (
        [np.empty_like(biases) for _, biases in halved_params] for _ in range(2)
    )
    for start in range(0, len(block[0]), _ROW_BATCH_SIZE):
        inputs, labels, sample_weights = (
            column[start : start + _ROW_BATCH_SIZE] for column in block
        )
        activations, num_rows = [inputs], len(inputs)
        for (matrix, biases), buffer in zip(halved_params, activation_buffers):
            hidden = np.matmul(activations[-1], matrix, out=buffer[:num_rows])
            hidden += biases[:num_rows]
            np.tanh(hidden, out=hidden)
            hidden *= 0.5
            hidden += 0.5
            activations.append(hidden)
        logits = activations[-1] @ layer_params[-1][:-1] + layer_params[-1][-1]
        signs = 2 * labels - 1
        neg_margins = signs * (logits[:, 0] - logits[:, 1])
        losses = np.logaddexp(0, neg_margins)
        totals[0] += sample_weights @ losses
        logit_gradient = (
            sample_weights
            * signs
            * np.exp((neg_margins - losses).clip(_MIN_LOG_PROBABILITY))
        )
        deltas = np.column_stack([logit_gradient, -logit_gradient]).astype(np.float32)
        for i, layer_input in reversed(list(enumerate(activations))):
            gradients[i][:-1] += layer_input.T @ deltas
            gradients[i][-1] += np.einsum("ij->j", deltas)
            if layer_input is not inputs:
                deltas = np.matmul(
                    deltas, layer_params[i][:-1].T, out=delta_buffers[i - 1][:num_rows]
                )
                deltas *= layer_input
                deltas *= np.subtract(1, layer_input, out=layer_input)
    return totals


def _split_by_layer(flat_array: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """Return one view per layer: its weight matrix with the biases as the last row."""
    ends = np.cumsum([(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layers)])
    parts = np.split(flat_array, ends[:-1])
    return [part.reshape(-1, fan_out) for part, fan_out in zip(parts, layers[1:])]


def _minimise(
    objective: Objective, point: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise the objective with L-BFGS (Nocedal and Wright, 2006, algorithm 7.5)."""
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = [loss]
    while len(losses) <= max_iterations and not _has_converged(losses, gradient):
        if result := _line_search(
            objective, point, losses[-1], gradient, _search_direction(gradient, history)
        ):
            step, loss, next_gradient = result
            history.append((step, next_gradient - gradient))
            losses.append(loss)
            point, gradient = point + step, next_gradient
        elif history:
            history.clear()
        else:
            break
    return point


def _has_converged(losses: Sequence[float], gradient: np.ndarray) -> bool:
    recent = losses[-_LOSS_HISTORY_SIZE - 1 :]
    stalled = (
        len(recent) > _LOSS_HISTORY_SIZE
        and recent[0] - recent[-1] <= _TOLERANCE * losses[0]
    )
    return stalled or np.linalg.norm(gradient) <= max(
        _TOLERANCE * losses[-1], _MIN_GRADIENT_NORM
    )


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent steps and gradient changes."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - gradient_diff @ direction / (step @ gradient_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a step satisfying the Wolfe conditions with the new loss and gradient, or None."""
    slope = gradient @ direction
    lower = 0.0
    upper = math.inf
    step_size = 1.0
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        next_loss, next_gradient = objective(point + step_size * direction)
        if not next_loss <= loss + _WOLFE_C1 * step_size * slope:
            upper = step_size
        elif next_gradient @ direction < _WOLFE_C2 * slope:
            lower = step_size
        else:
            return step_size * direction, next_loss, next_gradient
        step_size = min(2 * step_size, (lower + upper) / 2)
    return None
