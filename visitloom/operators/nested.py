"""Flatten nested sessions, stored as structs or JSON strings, into columns and rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, posexplode
from pyspark.sql.types import ArrayType, StringType, StructType

from visitloom.functions import json_text
from visitloom.functions.sessions import session_day, session_key
from visitloom.sources.schemas import HIT_SCHEMA, SESSION_STRUCTS

# Hit fields included in the flattened hit table.
HIT_TABLE_FIELDS = (
    "hitNumber",
    "time",
    "hour",
    "minute",
    "isEntrance",
    "isExit",
    "page.pagePath",
    "page.pageTitle",
    "eventInfo.eventCategory",
    "eventInfo.eventAction",
    "eventInfo.eventLabel",
    "transaction.transactionId",
    "transaction.transactionRevenue",
    "item.productName",
    "item.productCategory",
    "item.productSKU",
    "item.itemRevenue",
)


def decode_json_columns(
    df: DataFrame, schemas: Mapping[str, StructType | ArrayType]
) -> DataFrame:
    """Parse any string columns named in ``schemas`` as JSON. Malformed JSON becomes null."""
    json_cols = [
        name for name, dtype in df.dtypes if name in schemas and dtype == "string"
    ]
    return df.withColumns(
        {name: json_text.decode(col(name), schemas[name]) for name in json_cols}
    )


def flatten_records(
    sessions: DataFrame, schemas: Mapping[str, StructType] = SESSION_STRUCTS
) -> DataFrame:
    """Flatten each struct named in ``schemas``, if present, to ``<struct>_<field>`` columns."""
    decoded_df = decode_json_columns(sessions, schemas)
    columns = []
    for field in decoded_df.schema:
        if field.name in schemas:
            struct = col(field.name)
            columns += [
                struct[name].alias(f"{field.name}_{name}")
                for name in field.dataType.names
            ]
        else:
            columns.append(col(field.name))
    return decoded_df.select(*columns)


def unnest_hits(
    sessions: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode sessions to one row per hit, retaining the session columns in ``keep``.

    Nested paths are flattened, so ``page.pagePath`` becomes ``page_pagePath``. Exploding whole hit
    structs would prevent nested column pruning, so only one field's array is exploded and the
    others are indexed by position.
    """
    arrays_df = sessions.select(*keep, *_leaf_columns("hits", fields))
    session_cols, (first_col, *other_cols) = (
        arrays_df.columns[: len(keep)],
        arrays_df.columns[len(keep) :],
    )
    exploded_df = arrays_df.select(
        *session_cols, posexplode(first_col).alias("_at", first_col), *other_cols
    )
    return exploded_df.select(
        *session_cols, first_col, *[get(name, "_at").alias(name) for name in other_cols]
    )


def hit_table(
    sessions: DataFrame, fields: Sequence[str] = HIT_TABLE_FIELDS
) -> DataFrame:
    """Return one flattened, typed row per hit. Null flags default to false."""
    keep = [session_key(), "fullVisitorId", "visitId", session_day()]
    is_json = isinstance(sessions.schema["hits"].dataType, StringType)
    hits_df = (_unnest_json_hits if is_json else unnest_hits)(sessions, fields, keep)
    return hits_df.fillna(False)


def _unnest_json_hits(
    sessions: DataFrame, fields: Sequence[str], keep: Sequence[Column | str]
) -> DataFrame:
    root_fields = {path.partition(".")[0] for path in fields}
    hit_type = StructType([field for field in HIT_SCHEMA if field.name in root_fields])
    json_df = sessions.select(*keep, "hits")
    session_cols = json_df.columns[:-1]
    hit = explode(json_text.decode(col("hits"), ArrayType(hit_type))).alias("hit")
    return json_df.select(*session_cols, hit).select(
        *session_cols, *_leaf_columns("hit", fields)
    )


def _leaf_columns(column: str, paths: Sequence[str]) -> list[Column]:
    return [col(f"{column}.{path}").alias(path.replace(".", "_")) for path in paths]
