"""Class predictions and log loss from classifier probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, log

from visitloom.functions.arithmetic import flag

DECISION_THRESHOLD = 0.5

# Probabilities are clipped to this minimum to keep the log loss finite.
_MIN_PROBABILITY = 1e-15


def predicted_class(probability_col: str) -> Column:
    """Return 1 if the probability is strictly above the decision threshold, otherwise 0."""
    return flag(col(probability_col) > DECISION_THRESHOLD)


def log_loss(probability: Column) -> Column:
    """Compute the log loss from the probability assigned to the true class."""
    return -log(greatest(probability, lit(_MIN_PROBABILITY)))
