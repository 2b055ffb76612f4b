"""Validation, profiling and compaction for the columns of a flat table."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

_INT32 = range(-(2**31), 2**31)
_PROFILE_SCHEMA = (
    "column_name string, data_type string, role string, row_count bigint, non_null bigint,"
    " min_value bigint, max_value bigint"
)


class Role(StrEnum):
    """How a column is treated in cleaning and modelling."""

    DATE = "date"
    LIST = "list"
    NUMERIC = "numeric"
    CATEGORICAL = "categorical"


class Compaction(StrEnum):
    """The action applied to a column during compaction."""

    DROP_LIST = "drop_list"
    DROP_EMPTY = "drop_empty"
    NARROW = "narrow"
    KEEP = "keep"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def infer_role(field: StructField) -> Role:
    """Infer a column's role from its data type. A column named ``date`` is always a date."""
    if field.name == "date" or isinstance(field.dataType, DateType | TimestampType):
        return Role.DATE
    if isinstance(field.dataType, ArrayType):
        return Role.LIST
    return Role.NUMERIC if isinstance(field.dataType, NumericType) else Role.CATEGORICAL


def columns_with_role(
    df: DataFrame, role: Role, exclude: Collection[str] = ()
) -> list[str]:
    return [
        f.name for f in df.schema if infer_role(f) is role and f.name not in exclude
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, role, counts and, for integers, min and max."""
    profiles = array(*map(_profile_field, df.schema)).cast(
        f"array<struct<{_PROFILE_SCHEMA}>>"
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _profile_field(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    type_name = data_type.simpleString()
    if isinstance(data_type, ArrayType):
        type_name = data_type.typeName()
        if isinstance(data_type.elementType, StructType):
            # One nested field is enough to tell if the array is null, so the rest can be pruned.
            value = value[data_type.elementType.names[0]]
    int_value = (value if isinstance(data_type, IntegralType) else lit(None)).cast(
        "long"
    )
    return struct(
        lit(field.name),
        lit(type_name),
        lit(infer_role(field).value),
        F.count("*"),
        F.count(value),
        F.min(int_value),
        F.max(int_value),
    )


def drop_list_columns(df: DataFrame) -> DataFrame:
    return df.drop(*columns_with_role(df, Role.LIST))


def find_all_null_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that contain only nulls."""
    counts = df.agg(*map(F.count, df.columns)).first()
    return [name for name, count in zip(df.columns, counts, strict=True) if count == 0]


def choose_compaction(df: DataFrame) -> dict[str, Compaction]:
    """Scan all rows to decide which columns to drop and which to downcast to 32-bit integers."""
    return {
        row.column_name: _choose_column_compaction(row)
        for row in profile_columns(df).collect()
    }


def _choose_column_compaction(profile: Row) -> Compaction:
    if profile.role == Role.LIST:
        return Compaction.DROP_LIST
    if profile.non_null == 0:
        return Compaction.DROP_EMPTY
    bounds = (profile.min_value, profile.max_value)
    fits_int32 = all(value is not None and value in _INT32 for value in bounds)
    return Compaction.NARROW if fits_int32 else Compaction.KEEP


def compact(df: DataFrame, actions: Mapping[str, Compaction]) -> DataFrame:
    """Drop and downcast columns according to the actions from ``choose_compaction``."""
    return df.select(
        *[
            col(name).cast("int") if action is Compaction.NARROW else col(name)
            for name, action in actions.items()
            if action in (Compaction.NARROW, Compaction.KEEP)
        ]
    )
