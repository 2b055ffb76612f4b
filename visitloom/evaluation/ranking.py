"""Ranking metrics that evaluate a recommender's scored candidates against purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log2,
    row_number,
    sequence,
    transform,
    try_divide,
    when,
)

from visitloom.features.interactions import VISITOR_ITEM_KEY
from visitloom.functions.arithmetic import array_sum, zero_if_null, ratio_or_zero
from visitloom.operators.ordering import with_running_totals
from visitloom.reports.recommendations import get_ranking_order, clean_candidates


def ranking_metrics(candidates_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Compute ranking metrics over visitors who have both candidates and purchases.

    ``purchases_df`` has one row per visitor-item pair. A purchase missing from the visitor's
    candidates lowers average precision and NDCG. ``average_rank`` ranges from 0 (top) to 1.
    """
    labeled_df = (
        clean_candidates(candidates_df)
        .join(
            purchases_df.select(*VISITOR_ITEM_KEY, lit(1).alias("hit")),
            list(VISITOR_ITEM_KEY),
            "left",
        )
        .withColumns({"hit": zero_if_null("hit"), "listed": lit(1)})
    )
    ranked_df = with_running_totals(
        labeled_df, ["fullVisitorId"], get_ranking_order(), ["listed", "hit"]
    )
    hit, rank = col("hit"), col("listed_so_far")
    visitor_stats_df = ranked_df.groupBy("fullVisitorId").agg(
        count("*").alias("listed"),
        F.sum(hit).alias("hits"),
        F.sum(hit * col("hit_so_far") / rank).alias("precisions"),
        F.sum(hit * _discounted_gain(rank)).alias("gain"),
        F.sum(hit * ratio_or_zero(rank - 1, col("listed_in_all") - 1)).alias("ranks"),
        F.sum((col("confidence") - hit) ** 2).alias("squared_error"),
    )
    relevant_counts_df = purchases_df.groupBy("fullVisitorId").agg(
        count("*").alias("relevant")
    )
    return visitor_stats_df.join(relevant_counts_df, "fullVisitorId").agg(
        count("*").alias("visitors"),
        avg(col("precisions") / col("relevant")).alias("mean_average_precision"),
        avg(col("gain") / _ideal_dcg("relevant")).alias("ndcg"),
        try_divide(F.sum("ranks"), F.sum("hits")).alias("average_rank"),
        try_divide(F.sum("squared_error"), F.sum("listed")).alias("mean_squared_error"),
    )


def catalogue_metrics(
    ranked_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ranking metrics from each purchased item's rank in the full catalogue.

    ``ranked_df`` has one row per purchased visitor-item pair, with the columns from
    ``Recommender.rank``. Pairs where those are null are counted as ``unknown`` to the model and
    excluded from the metrics. A visitor's known pairs are bounded by the catalogue size.
    """
    keys = [*group_cols, "fullVisitorId"]
    position = col("position")
    hit_count = row_number().over(
        Window.partitionBy(*keys).orderBy(position.asc_nulls_last())
    )
    visitor_stats_df = (
        ranked_df.withColumn("so_far", hit_count)
        .groupBy(*keys)
        .agg(
            count("*").alias("pairs"),
            count(position).alias("hits"),
            avg(col("so_far") / position).alias("precision"),
            F.sum(_discounted_gain(position)).alias("gain"),
            F.sum("percentile_rank").alias("ranks"),
            F.sum((1 - col("score")) ** 2).alias("squared_error"),
        )
    )
    return visitor_stats_df.groupBy(*group_cols).agg(
        zero_if_null(F.sum("pairs")).alias("interactions"),
        zero_if_null(F.sum(col("pairs") - col("hits"))).alias("unknown"),
        count("precision").alias("visitors"),
        avg("precision").alias("mean_average_precision"),
        avg(when(col("hits") > 0, col("gain") / _ideal_dcg("hits"))).alias("ndcg"),
        try_divide(F.sum("ranks"), F.sum("hits")).alias("average_rank"),
        try_divide(F.sum("squared_error"), F.sum("hits")).alias("mean_squared_error"),
    )


def _ideal_dcg(relevant_count_col: str) -> Column:
    return array_sum(transform(sequence(lit(1), relevant_count_col), _discounted_gain))


def _discounted_gain(rank: Column) -> Column:
    return 1 / log2(rank + 1)
