"""Top-N items per visitor, from rows of ``fullVisitorId``, ``item_id`` and ``confidence``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, desc, sort_array, struct

from visitloom.functions.arithmetic import is_finite
from visitloom.operators.ordering import top_per_group

TOP_N = 5


def get_ranking_order() -> list[Column]:
    """Return the item sort order: descending confidence, with ties broken by item ID."""
    return [desc("confidence"), asc("item_id")]


def clean_candidates(candidates: DataFrame) -> DataFrame:
    """Drop null items and deduplicate visitor-item pairs, keeping the highest finite confidence."""
    valid_candidates = candidates.filter(
        col("item_id").isNotNull() & is_finite("confidence")
    )
    return valid_candidates.groupBy("fullVisitorId", "item_id").agg(
        F.max("confidence").alias("confidence")
    )


def get_top_items(candidates: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each visitor's top items, one per row, with a 1-based rank in ``position``."""
    top_items = top_per_group(
        clean_candidates(candidates), ["fullVisitorId"], get_ranking_order(), limit
    )
    return top_items.select(
        col("fullVisitorId").alias("user_id"), "position", "item_id", "confidence"
    )


def collect_ranked_lists(top_items: DataFrame) -> DataFrame:
    """Collect the output of ``get_top_items`` into one array per visitor, sorted by rank."""
    recommendations = collect_list(struct("position", "item_id", "confidence"))
    return top_items.groupBy("user_id").agg(
        sort_array(recommendations).alias("recommendations")
    )
