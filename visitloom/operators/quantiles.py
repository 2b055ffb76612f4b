"""Distributed exact quantiles and sketch-based approximate quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, percentile_approx, when

from visitloom.functions.arithmetic import to_finite_double, integer_divide
from visitloom.operators.ordering import with_running_totals

HALF = Fraction(1, 2)

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated ``quantiles`` for each group and ``column_name``.

    The array has one entry per probability. Missing values are ignored, and a column with no
    values produces no row.
    """
    keys = [*group_cols, "column_name"]
    counts_df = (
        df.select(
            *group_cols, *[to_finite_double(name).alias(name) for name in columns]
        )
        .unpivot(list(group_cols), list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .count()
    )
    ranked_df = with_running_totals(counts_df, keys, ["value"], ["count"])
    return ranked_df.groupBy(*keys).agg(
        array(*map(_interpolate_quantile, probabilities)).alias("quantiles")
    )


def _interpolate_quantile(share: Fraction) -> Column:
    scaled_index = (col("count_in_all") - 1) * share.numerator
    index = integer_divide(scaled_index, share.denominator)
    lower = F.min(when(col("count_so_far") > index, col("value")))
    upper = coalesce(F.min(when(col("count_so_far") > index + 1, col("value"))), lower)
    remainder = F.max(scaled_index - index * share.denominator)
    return lower + (upper - lower) * remainder / share.denominator


def with_quantile_segments(
    df: DataFrame, segments: Mapping[str, tuple[Column, Sequence[str]]]
) -> DataFrame:
    """Add a quantile bucket column for each ``name: (value, labels)`` entry in ``segments``.

    A value gets the label of the first bucket whose upper bound is at least that value. Duplicate
    bounds are therefore allowed, for example when revenue is mostly zero.
    """
    probs_by_col = {
        name: [Fraction(i, len(labels)) for i in range(1, len(labels))]
        for name, (_, labels) in segments.items()
    }
    probabilities = sorted(
        {prob for col_probs in probs_by_col.values() for prob in col_probs}
    )
    values_df = df.select(*[value.alias(name) for name, (value, _) in segments.items()])
    quantiles = dict(
        exact_quantiles(values_df, list(segments), probabilities).collect()
    )

    def bucketize(name: str) -> Column:
        value, labels = segments[name]
        bounds = dict(zip(probabilities, quantiles.get(name, [])))
        cases = [
            when(value <= bounds.get(prob), label)
            for prob, label in zip(probs_by_col[name], labels)
        ]
        return coalesce(*cases, when(value.isNotNull(), labels[-1]))

    return df.withColumns({name: bucketize(name) for name in segments})


def approximate_quantile(column: Column | str, share: float | list[float]) -> Column:
    """Return an aggregate that estimates quantiles with a fixed-size sketch, without interpolation."""
    return percentile_approx(column, share, SKETCH_ACCURACY)


def approximate_boundaries(column: str, num_buckets: int) -> Column:
    """Return an aggregate of ``num_buckets + 1`` quantile boundaries. The min and max are exact."""
    inner_bounds = approximate_quantile(
        column, [i / num_buckets for i in range(1, num_buckets)]
    )
    return concat(array(F.min(column)), inner_bounds, array(F.max(column)))
