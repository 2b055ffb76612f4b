"""Derived session columns shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, to_date

from visitloom.functions.arithmetic import flag


def session_key() -> Column:
    """Concatenate the visitor ID and visit ID into a session key.

    There is no separator and rows may be duplicated, so this is a grouping key, not a unique key.
    """
    return concat("fullVisitorId", col("visitId").cast("string")).alias("session_id")


def session_day() -> Column:
    """Parse the ``yyyyMMdd`` string in ``date`` as a date."""
    return to_date("date", "yyyyMMdd").alias("date")


def made_purchase(transactions: Column) -> Column:
    """Return 1 if there is at least one transaction, otherwise 0."""
    return flag(transactions > 0).alias("made_purchase")
