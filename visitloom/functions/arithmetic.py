"""Flags, ratios and rounding with well-defined results for nulls and zeros."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def map_values(column: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the column's values in a small mapping, returning null for unmapped values."""
    return coalesce(
        *[when(col(column) == key, value) for key, value in mapping.items()]
    )


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def to_finite_double(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = col(column).cast("double")
    return when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from integers, rounded exactly to two decimals, half away from zero."""
    basis_points = integer_divide(
        F.abs(numerator) * 20_000 + denominator, denominator * 2
    )
    return when(numerator < 0, -basis_points).otherwise(basis_points) / 100


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
