"""Sales breakdown reports, built on the flattened output of ``features.sessions.sales_sessions``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from visitloom.functions.money import sum_units
from visitloom.operators.ordering import top_rows_where

DIMENSIONS = {"source": "traffic_source", "device": "device_type", "country": "country"}


def aggregate_sales(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate visits, transactions, conversion rate and revenue for each dimension value."""
    dimension_cols = [col(DIMENSIONS[name]).alias(name) for name in dimensions]
    return (
        sales.unpivot(["transactions", "revenue"], dimension_cols, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            count("*").alias("total_visits"),
            F.sum("transactions").alias("total_transactions"),
            (F.sum("transactions") / count("*")).alias("conversion_rate"),
            sum_units("revenue").alias("total_revenue"),
        )
    )


def build_sales_breakdown(sales: DataFrame, max_countries: int = 10) -> DataFrame:
    """Aggregate sales for all sources, all devices and the top countries by revenue in one pass."""
    totals = aggregate_sales(sales, *DIMENSIONS)
    is_country = col("dimension") == "country"
    return top_rows_where(totals, is_country, "total_revenue", ["label"], max_countries)
