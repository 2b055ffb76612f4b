"""Jobs that flatten nested sessions and JSON session exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.features.sessions import flatten_sessions
from visitloom.features.visitors import hit_summary
from visitloom.functions.sessions import session_day
from visitloom.operators.discovery import flatten_discovered, unpivot_leaves
from visitloom.operators.nested import hit_table
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace


def flatten_session_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON sessions to typed columns. Malformed records yield nulls; no row is dropped."""
    exports_df = read_table(spark, data_dir, "session_exports")
    return flatten_sessions(exports_df).drop("session_id", "visitorId", "hits")


def flatten_discovered_fields_job(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Discover all JSON fields at any depth and extract them as strings for every session.

    Saves ``flat_exports`` with one column per field, and returns one row per session and field.
    """
    workspace = workspace or Workspace.scratch(spark)
    flat_df = flatten_discovered(read_table(spark, data_dir, "session_exports"))
    saved_df = workspace.save_table("flat_exports", flat_df)
    return unpivot_leaves(saved_df, ["fullVisitorId", "visitId", session_day()])


def hit_level_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten sessions to one row per hit."""
    return hit_table(read_sessions(spark, data_dir))


def hit_table_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON sessions to one row per hit. A malformed hits array produces no rows."""
    return hit_table(read_table(spark, data_dir, "session_exports"))


def visitor_hit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hit-level activity, such as entrances and orders, per visitor."""
    return hit_summary(read_sessions(spark, data_dir))
