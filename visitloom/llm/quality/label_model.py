"""Estimate the accuracy of heuristic labellers from their agreement, without ground truth.

This is the one-coin model of Dawid and Skene (1979), fitted by expectation-maximisation: each
labeller has its own probability of voting correctly, independently of the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior pseudo-counts: 16 of 20 votes are correct for each labeller, and 10 of 20 texts are good.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20

# Cap the estimated accuracy, because overlapping labellers are not truly independent.
_MAX_ACCURACY = 0.99
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to distinct vote patterns (rows of 1, -1 or 0) and their text counts."""
        model = cls(0.5, np.full(patterns.shape[1], _PRIOR_ACCURACY))
        total_votes = counts @ (patterns != 0) + _PRIOR_VOTES
        while True:
            good_counts = counts * model.posterior(patterns)
            correct_votes = good_counts @ (patterns > 0) + (counts - good_counts) @ (
                patterns < 0
            )
            accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes
            good_share = (good_counts.sum() + _PRIOR_VOTES / 2) / (
                counts.sum() + _PRIOR_VOTES
            )
            previous = model
            model = cls(float(good_share), accuracies.clip(0.5, _MAX_ACCURACY))
            deltas = np.append(
                model.accuracies - previous.accuracies, good_share - previous.good_share
            )
            if np.abs(deltas).max() < _TOLERANCE:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        return logistic(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
