"""Visitor-item purchase interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, lit

from visitloom.functions.money import sum_micros_as_units
from visitloom.operators.nested import unnest_hits

VISITOR_ITEM_KEY = ("fullVisitorId", "item_id")

# The tracker's action type for a completed purchase.
COMPLETED_PURCHASE = "6"


def purchase_totals(sessions_df: DataFrame) -> DataFrame:
    """Aggregate net quantity and revenue by visitor and item from batch or streaming sessions.

    ``item_id`` combines the SKU and product name, and is null if either is missing. Returned
    items reduce the totals.
    """
    products_df = (
        unnest_hits(
            sessions_df, ["eCommerceAction.action_type", "product"], ["fullVisitorId"]
        )
        .filter(col("eCommerceAction_action_type") == COMPLETED_PURCHASE)
        .select("fullVisitorId", inline("product"))
    )
    item_id = concat("productSKU", lit("_"), "v2ProductName").alias("item_id")
    revenue_micros = col("productPrice").cast("double") * col("productQuantity")
    return products_df.groupBy("fullVisitorId", item_id).agg(
        F.sum("productQuantity").alias("interaction_count"),
        sum_micros_as_units(revenue_micros).alias("total_revenue"),
    )


def filter_net_purchases(totals_df: DataFrame) -> DataFrame:
    """Keep visitor-item pairs with a positive net quantity."""
    return totals_df.filter(col("interaction_count") > 0)


def interactions(sessions_df: DataFrame) -> DataFrame:
    """Return one row per visitor-item pair with a positive net purchase quantity."""
    return filter_net_purchases(purchase_totals(sessions_df))


def filter_known_items(interactions_df: DataFrame) -> DataFrame:
    """Drop interactions with a null ``item_id``, since those items cannot be recommended."""
    return interactions_df.filter(col("item_id").isNotNull())
