"""Pearson correlations between many columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, try_divide, when

from visitloom.operators.scaling import measure

HIGH_CORRELATION = 0.8

_SUMS = ("row_count", "sum_a", "sum_b", "squares_a", "squares_b", "products")

# A centred sum of squares below this fraction of the raw one is rounding error on a constant.
_ROUNDING_TOLERANCE = 1e-11


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Return the column pairs whose absolute correlation exceeds the threshold.

    Pairs with a constant column are excluded because their correlation is undefined.
    """
    sums_df = (
        _centred_sums_per_task(df, sorted(columns))
        .groupBy("feature_a", "feature_b")
        .agg(*[F.sum(name).alias(name) for name in _SUMS])
    )
    co_moment = col("products") - try_divide(col("sum_a") * col("sum_b"), "row_count")
    correlation = co_moment / sqrt(
        _centred_sum_of_squares("a") * _centred_sum_of_squares("b")
    )
    return sums_df.filter(F.abs(correlation) > threshold).select(
        "feature_a",
        "feature_b",
        greatest(least(correlation, lit(1.0)), lit(-1.0)).alias("correlation"),
        col("row_count").cast("long"),
    )


def _centred_sum_of_squares(suffix: str) -> Column:
    sum_squares = col(f"squares_{suffix}")
    centred = sum_squares - try_divide(col(f"sum_{suffix}") ** 2, "row_count")
    return when(centred > sum_squares * _ROUNDING_TOLERANCE, centred)


def _centred_sums_per_task(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-partition sums of mean-centred values for each column pair.

    Four matrix products per batch replace hundreds of separate aggregates.
    """
    means = np.array(
        [[moments.mean or 0.0] for moments in measure(df, columns).values()]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, len(columns), len(columns)))
        for batch in batches:
            centred = np.stack(batch.columns) - means
            finite_mask = np.isfinite(centred).astype(float)
            values = np.where(finite_mask, centred, 0.0)
            counts += finite_mask @ finite_mask.T
            sums += values @ finite_mask.T
            squares += np.square(values) @ finite_mask.T
            products += values @ values.T
        a, b = np.triu_indices(len(columns), 1)
        pair_sums = [
            matrix[a, b]
            for matrix in (counts, sums, sums.T, squares, squares.T, products)
        ]
        pair_names = {
            "feature_a": np.take(columns, a),
            "feature_b": np.take(columns, b),
        }
        yield pa.record_batch(pair_names | dict(zip(_SUMS, pair_sums)))

    sum_fields = ", ".join(f"{name} double" for name in _SUMS)
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    return numeric_df.mapInArrow(
        aggregate_partition, f"feature_a string, feature_b string, {sum_fields}"
    )
