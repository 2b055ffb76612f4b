"""Missing value imputation. The fill value of an all-null column is None."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from visitloom.functions.arithmetic import to_finite_double
from visitloom.operators.codes import most_frequent_value, value_counts
from visitloom.operators.quantiles import HALF, exact_quantiles
from visitloom.operators.scaling import measure

FillValue = float | int | str | None


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, FillValue]:
    """Return each column's exact median, averaging the two middle values for an even count."""
    if not columns:
        return {}
    quantiles = dict(exact_quantiles(rows, columns, [HALF]).collect())
    return {name: quantiles[name][0] if name in quantiles else None for name in columns}


def means(rows: DataFrame, columns: Sequence[str]) -> dict[str, FillValue]:
    """Return each column's mean, ignoring missing values."""
    return {name: moments.mean for name, moments in measure(rows, columns).items()}


def modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, FillValue]:
    """Return each string column's mode. Ties go to the first value in code-point order."""
    modes_df = (
        value_counts(rows, columns).groupBy("column_name").agg(most_frequent_value())
    )
    return {**dict.fromkeys(columns), **dict(modes_df.collect())}


def fill_column(column: str, fill_value: FillValue) -> Column:
    """Replace nulls with ``fill_value``. A float fill value also replaces NaN."""
    return coalesce(
        to_finite_double(column) if isinstance(fill_value, float) else column,
        lit(fill_value),
    )


def fill_missing(rows: DataFrame, fill_values: Mapping[str, FillValue]) -> DataFrame:
    """Replace missing values in the given columns with their fill values."""
    return rows.withColumns(
        {name: fill_column(name, value) for name, value in fill_values.items()}
    )
