"""Feature scaling with column statistics that are computed once and applied as literals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    var_pop,
)

from visitloom.functions.arithmetic import to_finite_double


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a column. ``variance`` is the population variance."""

    count: int = 0
    mean: float | None = None
    variance: float | None = None
    least: float | None = None
    greatest: float | None = None
    missing: int = 0

    @classmethod
    def pooled(cls, partials: Iterable[Moments]) -> Moments:
        """Merge partial statistics into the moments of all their non-missing values."""
        partials = [stats for stats in partials if stats.count]
        if len(partials) < 2:
            return replace(partials[0], missing=0) if partials else cls()
        count = sum(stats.count for stats in partials)
        mean = sum(stats.count * stats.mean for stats in partials) / count
        sum_squares = sum(
            stats.count * (stats.variance + (stats.mean - mean) ** 2)
            for stats in partials
        )
        min_value = min(stats.least for stats in partials)
        max_value = max(stats.greatest for stats in partials)
        return cls(count, mean, sum_squares / count, min_value, max_value)

    @property
    def varies(self) -> bool:
        """Whether min and max differ. Variance can be nonzero for a constant due to rounding."""
        return self.least != self.greatest

    @property
    def population_deviation(self) -> float:
        return math.sqrt(self.variance) if self.varies else 0.0

    @property
    def sample_deviation(self) -> float:
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.varies
            else 0.0
        )

    def filled_with(self, value: float | None) -> Moments:
        """Return the moments after imputing missing values with ``value``, without another scan."""
        if value is None:
            return self
        return Moments.pooled([self, Moments(self.missing, value, 0.0, value, value)])


def measure(
    df: DataFrame, columns: Sequence[str], frequency_col: str | None = None
) -> dict[str, Moments]:
    """Compute the moments of all ``columns`` in a single pass.

    ``frequency_col`` names a column of frequency weights. Rows are aggregated per distinct weight
    and the results are merged; n examples have fewer than sqrt(2n) distinct weights.
    """
    if not columns:
        return {}
    # Grouping by position keeps the aggregate small enough for codegen with any number of columns.
    values = posexplode(array(*[col(name).cast("double") for name in columns]))
    value = to_finite_double("value")
    frequency = col("times")
    stats_df = (
        df.select(
            values.alias("position", "value"), expr(frequency_col or "1").alias("times")
        )
        .groupBy("position", frequency)
        .agg(
            F.count(value) * frequency,
            avg(value),
            var_pop(value),
            F.min(value),
            F.max(value),
            count_if(value.isNull()) * frequency,
        )
    )
    partials_by_col = [[] for _ in columns]
    for position, _, *summary in sorted(stats_df.collect()):
        partials_by_col[position].append(Moments(*summary))
    return {
        name: replace(
            Moments.pooled(partials), missing=sum(stats.missing for stats in partials)
        )
        for name, partials in zip(columns, partials_by_col)
    }


def z_score(column: str, moments: Moments) -> Column:
    """Standardize with the sample standard deviation; null for missing values or constant columns."""
    if not moments.varies:
        return lit(None).cast("double")
    return (to_finite_double(column) - moments.mean) / moments.sample_deviation


def standardized(column: str, moments: Moments) -> Column:
    """Standardize with the population standard deviation; 0 for constant columns."""
    if not moments.varies:
        return lit(0.0)
    return (to_finite_double(column) - moments.mean) / moments.population_deviation


def with_z_scores(df: DataFrame, **input_cols: str) -> DataFrame:
    """Add z-score columns fitted on ``df``, specified as ``output_col="input_col"``."""
    moments = measure(df, list(input_cols.values()))
    return df.withColumns(
        {
            output_col: z_score(input_col, moments[input_col])
            for output_col, input_col in input_cols.items()
        }
    )
