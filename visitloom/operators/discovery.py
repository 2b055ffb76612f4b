"""Field discovery and flattening for nested JSON records without a predefined schema."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    isnotnull,
    lit,
    pandas_udf,
    schema_of_variant,
    struct,
    to_date,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from visitloom.functions import json_text
from visitloom.sources.schemas import SESSION_STRUCTS

# Records with more leaf fields than this use keys as data, and are rejected as too wide to flatten.
MAX_LEAF_COLUMNS = 10_000

# Metadata key that stores the original leaf field name of a flattened column.
LEAF = "leaf"


def discover_fields(
    exports_df: DataFrame, record_cols: Sequence[str] = tuple(SESSION_STRUCTS)
) -> DataFrame:
    """Return one row per JSON leaf field at any depth, with occurrence counts and date range."""
    date_bounds = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    return (
        _leaves_by_shape(
            exports_df, record_cols, F.count("*").alias("rows"), *date_bounds
        )
        .groupBy(concat_ws("_", "record", "path").alias("column_name"))
        .agg(
            F.sum("rows").alias("present"),
            F.sum(when(isnotnull("value"), col("rows")).otherwise(0)).alias("non_null"),
            to_date(F.min("first_date"), "yyyyMMdd").alias("first_date"),
            to_date(F.max("last_date"), "yyyyMMdd").alias("last_date"),
        )
    )


def flatten_discovered(
    df: DataFrame, record_cols: Sequence[str] = tuple(SESSION_STRUCTS)
) -> DataFrame:
    """Flatten each record column present into one ``<record>_<path>`` column per leaf field.

    JSON leaves become strings, while struct leaves keep their types. Spark column names are
    case-insensitive, so colliding names are suffixed with ``#2``, ``#3`` and so on. The original
    name is always stored in the column metadata under ``LEAF``.
    """
    record_fields = [df.schema[name] for name in record_cols if name in df.columns]
    json_cols = [
        field.name for field in record_fields if isinstance(field.dataType, StringType)
    ]
    leaf_exprs = {
        f"{name}_{path}": col(name)[path] for name, path in _leaf_paths(df, json_cols)
    }
    for field in record_fields:
        if field.name not in json_cols:
            leaf_exprs |= _struct_leaves(
                f"{field.name}_", col(field.name), field.dataType
            )

    passthrough_cols = [name for name in df.columns if name not in record_cols]
    used_names = {name.lower() for name in passthrough_cols}
    leaf_cols = [
        expr.alias(_reserve_unique_name(leaf, used_names), metadata={LEAF: leaf})
        for leaf, expr in leaf_exprs.items()
    ]
    parsed_df = df.withColumns(
        {
            name: _extract_json_leaves(_valid_json_or_null(col(name)))
            for name in json_cols
        }
    )
    return parsed_df.select(*map(_quoted_col, passthrough_cols), *leaf_cols)


def unpivot_leaves(flat_df: DataFrame, id_cols: Sequence[Column | str]) -> DataFrame:
    """Unpivot a flattened table's leaf columns into ``column_name`` and a string ``value``."""
    entries = []
    for field in flat_df.schema:
        if LEAF in field.metadata:
            value = _quoted_col(field.name)
            is_nested = isinstance(field.dataType, ArrayType | MapType)
            string_value = to_json(value) if is_nested else value.cast("string")
            name = lit(field.metadata[LEAF])
            entries.append(
                struct(name.alias("column_name"), string_value.alias("value"))
            )
    entries_array = array(*entries).cast(
        "array<struct<column_name string, value string>>"
    )
    return flat_df.select(*id_cols, inline(entries_array))


def _valid_json_or_null(json_col: Column) -> Column:
    return when(json_text.is_valid_json(json_col, StructType()), json_col)


def _extract_json_leaves(valid_json: Column) -> Column:
    """Parse JSON into a map from leaf path to string value.

    Spark's parsers either need a schema up front, or reject duplicate keys and round large
    integers. This uses a pandas UDF instead, parsing each distinct string once per batch.
    """

    @pandas_udf("map<string, string>")
    def extract_leaves(json_strings: pd.Series) -> pd.Series:
        def replace_surrogates(text: str) -> str:
            # A JSON escape can produce an unpaired surrogate, which Spark strings cannot hold.
            return text.encode(errors="replace").decode()

        def flatten_json(text: str) -> dict[str, str | None]:
            leaves, stack = {}, list(json.loads(text).items())
            while stack:
                path, value = stack.pop()
                if isinstance(value, dict):
                    stack += [
                        (f"{path}.{name}", child) for name, child in value.items()
                    ]
                elif value is None:
                    leaves.setdefault(replace_surrogates(path), None)
                else:
                    is_string = isinstance(value, str)
                    leaves[replace_surrogates(path)] = (
                        replace_surrogates(value) if is_string else json.dumps(value)
                    )
            return leaves

        leaves_by_json = {
            text: flatten_json(text) for text in json_strings.dropna().unique()
        }
        return json_strings.map(leaves_by_json.get)

    return extract_leaves(valid_json)


def _leaves_by_shape(
    df: DataFrame, record_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate valid JSON by ``record`` and schema; explode one sample into ``path, value``."""
    json_col = col("text")
    # JSON with duplicate keys is valid but cannot be parsed as a variant, so group it by raw text.
    schema_key = coalesce(schema_of_variant(try_parse_json(json_col)), json_col)
    return (
        df.unpivot(["date"] if agg_exprs else [], list(record_cols), "record", "text")
        .where(json_text.is_valid_json(json_col, StructType()))
        .groupBy("record", schema_key)
        .agg(any_value(json_col).alias("text"), *agg_exprs)
        .select("*", explode(_extract_json_leaves(json_col)).alias("path", "value"))
    )


def _leaf_paths(df: DataFrame, record_cols: Sequence[str]) -> list[tuple[str, str]]:
    if not record_cols:
        return []
    paths_df = _leaves_by_shape(df, record_cols).select("record", "path").distinct()
    paths = paths_df.take(MAX_LEAF_COLUMNS + 1)
    if len(paths) > MAX_LEAF_COLUMNS:
        raise ValueError(
            f"The records have more than {MAX_LEAF_COLUMNS} different leaves"
        )
    return sorted(paths)


def _struct_leaves(
    prefix: str, struct_col: Column, schema: StructType
) -> Iterator[tuple[str, Column]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _struct_leaves(
                f"{prefix}{field.name}.", struct_col[field.name], field.dataType
            )
        else:
            yield prefix + field.name, struct_col[field.name]


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    candidates = (
        base_name if suffix == 1 else f"{base_name}#{suffix}" for suffix in count(1)
    )
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
