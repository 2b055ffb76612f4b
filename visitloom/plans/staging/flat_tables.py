"""Flattened session tables with unneeded columns dropped and data types downcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.features.sessions import flatten_sessions
from visitloom.operators.columns import choose_compaction, compact, profile_columns
from visitloom.operators.nested import flatten_records
from visitloom.runtime import create_local_dataframe
from visitloom.sources.partitions import (
    read_partitions,
    overwrite_partitions_without_null_columns,
    require_partitions,
)
from visitloom.sources.schemas import SCHEMA_DRIFT_STRUCTS
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace

SCHEMA_DRIFT_COLUMNS = (
    "totals_pageviews",
    "totals_newVisits",
    "device_browser",
    "geoNetwork_country",
)


def combine_drifting_chunks(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write JSON sessions to date partitions with per-day schemas and read them as one table."""
    folder = folder or Workspace.scratch(spark).table_path("daily_deliveries")
    exports = read_table(spark, data_dir, "session_exports")
    flat_df = flatten_sessions(exports, SCHEMA_DRIFT_STRUCTS).select(
        "session_id", "date", *SCHEMA_DRIFT_COLUMNS
    )
    overwrite_partitions_without_null_columns(
        flat_df, folder, "date", SCHEMA_DRIFT_COLUMNS
    )
    require_partitions(spark, folder, "date")
    return read_partitions(spark, folder, flat_df.schema).select(*flat_df.columns)


def compact_session_columns(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Flatten sessions, drop or downcast columns where safe, and report the action per column.

    Saves ``compact_sessions``; the reported types and min/max values come from the saved table.
    """
    workspace = workspace or Workspace.scratch(spark)
    flat_df = flatten_records(read_sessions(spark, data_dir))
    actions = choose_compaction(flat_df)
    compacted_df = compact(flat_df, actions)
    stored_df = (
        workspace.save_table("compact_sessions", compacted_df)
        if compacted_df.columns
        else compacted_df
    )
    return (
        create_local_dataframe(
            spark, actions.items(), "column_name string, action string"
        )
        .join(profile_columns(stored_df), "column_name", "left")
        .withColumnRenamed("data_type", "stored_type")
        .select("column_name", "action", "stored_type", "min_value", "max_value")
    )
