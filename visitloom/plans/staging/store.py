"""Ingest session batches into a date-partitioned store so jobs read only the days they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.reports.audits import summarize_by_day
from visitloom.sources.session_store import SessionStore
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace


def store_sessions_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery: str | None = None,
    replace_days: str | None = None,
) -> DataFrame:
    """Idempotently ingest a batch into the session store and return counts for each stored day.

    ``delivery`` is the batch ID and defaults to a hash of its rows. ``replace_days`` is a
    comma-separated list of days to overwrite; the batch must contain all rows for those days.
    """
    store = SessionStore(
        spark, folder or Workspace.scratch(spark).table_path("session_store")
    )
    days_to_overwrite = replace_days.split(",") if replace_days else ()
    store.deliver(read_sessions(spark, data_dir), delivery, days_to_overwrite)
    return summarize_by_day(store.read())
