"""Currency helpers. Source amounts are integer micros (millionths of a currency unit)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, rint, when

from visitloom.functions.arithmetic import zero_if_null

MICROS_PER_UNIT = 1_000_000

# Value in micros substituted for null or non-positive revenue before the log transform.
ZERO_REVENUE_THRESHOLD = 1e-6


def to_units(micros: Column | str) -> Column:
    """Convert micros to currency units, treating null as 0."""
    return zero_if_null(micros) / MICROS_PER_UNIT


def sum_micros_as_units(micros: Column) -> Column:
    """Sum micros, then convert the total to currency units. Return null if all values are null.

    Integer micros sum exactly as doubles, in any order, up to nine billion units. Larger sums
    lose precision, but avoid the overflow risk of a 64-bit integer.
    """
    return F.sum(micros.cast("double")) / MICROS_PER_UNIT


def sum_units(amount_col: str) -> Column:
    """Sum currency amounts via micros so that totals are identical regardless of row order."""
    return sum_micros_as_units(rint(col(amount_col) * MICROS_PER_UNIT))


def log_revenue(micros: Column) -> Column:
    """Compute ln(1 + micros) to compress the long tail of revenue for regression."""
    return log1p(when(micros > 0, micros).otherwise(ZERO_REVENUE_THRESHOLD))
