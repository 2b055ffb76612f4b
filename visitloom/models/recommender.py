"""Matrix factorisation on string IDs, with scoring, ranking and top-N recommendations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, zip_with

from visitloom.features.interactions import VISITOR_ITEM_KEY
from visitloom.functions.arithmetic import array_sum, ratio_or_zero
from visitloom.models.factorisation import Factorisation
from visitloom.operators.joins import LookupTable
from visitloom.reports.recommendations import TOP_N, get_top_items
from visitloom.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    get_task_count,
)

VISITOR, ITEM = VISITOR_ITEM_KEY

VISITORS_PER_TILE = 100_000
ITEMS_PER_TILE = 20_000

_VISITORS_PER_PRODUCT = 256


@dataclass(frozen=True)
class Recommender:
    """A fitted model with two tables of latent ``factors``, keyed by visitor and by item."""

    visitors: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        interactions_df: DataFrame,
        rank: int = 16,
        iterations: int = 10,
        confidence: float = 10.0,
        reg_param: float = 0.1,
    ) -> Recommender:
        """Fit on one row per visitor-item pair. Each unit purchased adds ``confidence`` weight."""
        pairs_df = interactions_df.select(*VISITOR_ITEM_KEY, "interaction_count")
        fitted = Factorisation(rank, iterations, confidence, reg_param).fit(pairs_df)
        factor_dfs = [
            df.toDF(key, "factors") for key, df in zip(VISITOR_ITEM_KEY, fitted)
        ]
        return cls(
            *map_concurrently(interactions_df.sparkSession, materialize, factor_dfs)
        )

    def score(self, pairs_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each pair's confidence score, or null if the visitor or item is unknown."""
        return self._with_factors(pairs_df).select(
            *pairs_df.columns, col("_score").alias(output_col)
        )

    def rank(self, pairs_df: DataFrame) -> DataFrame:
        """Return each distinct known pair's ``score`` and rank among all items for that visitor.

        ``position`` is 1-based, with ties broken by item ID. ``percentile_rank`` is the fraction
        of other items that score higher, with ties counted as half. Each tile returns only
        partial counts.
        """
        scored_df = self._with_factors(pairs_df.select(*VISITOR_ITEM_KEY).distinct())
        known_df = scored_df.where(col("_score").isNotNull())
        query_df = known_df.select(
            *VISITOR_ITEM_KEY, f"_{VISITOR}_factors", "_score"
        ).toDF(*VISITOR_ITEM_KEY, "factors", "score")
        count_cols = ("higher", "tied", "tied_before", "items")
        schema = ", ".join(
            [
                f"{VISITOR} string, {ITEM} string, score double",
                *(f"{c} long" for c in count_cols),
            ]
        )
        tile_counts_df = self._tiles(
            materialize(query_df), VISITOR_ITEM_KEY
        ).applyInPandas(_make_tile_ranker(), schema)
        totals_df = tile_counts_df.groupBy(*VISITOR_ITEM_KEY, "score").agg(
            *[F.sum(c).alias(c) for c in count_cols]
        )
        higher, tied, tied_before, num_items = map(col, count_cols)
        return totals_df.select(
            *VISITOR_ITEM_KEY,
            "score",
            (higher + tied_before + 1).alias("position"),
            ratio_or_zero(higher + (tied - 1) / 2, num_items - 1).alias(
                "percentile_rank"
            ),
        )

    def recommend(self, count: int = TOP_N) -> DataFrame:
        """Return each visitor's top items from the full catalogue, including purchased items.

        The factor tables are multiplied in tiles of bounded size, each pairing a visitor block
        with an item block. A tile returns only its top items per visitor, so the full cross join
        is never materialized.
        """
        schema = f"{VISITOR} string, {ITEM} string, confidence double"
        tiles = self._tiles(self.visitors, [VISITOR])
        return get_top_items(
            tiles.applyInPandas(_make_tile_top_k(count), schema), count
        )

    def _with_factors(self, pairs_df: DataFrame) -> DataFrame:
        factor_tables = zip(VISITOR_ITEM_KEY, (self.visitors, self.items))
        lookups = [
            partial(LookupTable.of, df.toDF(key, f"_{key}_factors"), [key])
            for key, df in factor_tables
        ]
        for lookup in run_concurrently(pairs_df.sparkSession, *lookups):
            pairs_df = lookup.attach_to(pairs_df)
        products = zip_with(
            *[f"_{key}_factors" for key in VISITOR_ITEM_KEY], _multiply_as_double
        )
        return pairs_df.withColumn("_score", array_sum(products))

    def _tiles(
        self, visitor_factors_df: DataFrame, keys: Sequence[str]
    ) -> PandasCogroupedOps:
        """Cogroup each block of visitor factors (``band``) with every item block (``shelf``)."""
        spark = visitor_factors_df.sparkSession
        num_rows, num_items = run_concurrently(
            spark, visitor_factors_df.count, self.items.count
        )
        num_visitor_blocks = max(
            get_task_count(spark, num_rows), math.ceil(num_rows / VISITORS_PER_TILE)
        )
        num_item_blocks = max(1, math.ceil(num_items / ITEMS_PER_TILE))
        visitor_blocks_df = visitor_factors_df.withColumn(
            "band", pmod(F.hash(*keys), num_visitor_blocks)
        )
        item_blocks_df = self.items.withColumn(
            "shelf", pmod(F.hash(ITEM), num_item_blocks)
        )
        return _replicate_across_tiles(
            visitor_blocks_df, "shelf", num_item_blocks
        ).cogroup(
            _replicate_across_tiles(
                item_blocks_df.repartition(num_visitor_blocks),
                "band",
                num_visitor_blocks,
            )
        )

    def save(self, path: str) -> None:
        run_concurrently(
            self.visitors.sparkSession,
            lambda: self.visitors.write.mode("overwrite").parquet(f"{path}/visitors"),
            lambda: self.items.write.mode("overwrite").parquet(f"{path}/items"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        return cls(
            spark.read.parquet(f"{path}/visitors"), spark.read.parquet(f"{path}/items")
        )


def _multiply_as_double(left: Column, right: Column) -> Column:
    return left.cast("double") * right


def _replicate_across_tiles(
    factors_df: DataFrame, block_col: str, num_blocks: int
) -> GroupedData:
    replicated_df = factors_df.withColumn(
        block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return replicated_df.groupBy("band", "shelf")


def _make_tile_top_k(
    count: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def select_top_k(
        visitors_pdf: pd.DataFrame, items_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if visitors_pdf.empty or items_pdf.empty:
            return pd.DataFrame()
        visitor_factors, item_factors = (
            np.stack(pdf["factors"]).astype(float) for pdf in (visitors_pdf, items_pdf)
        )
        k = min(count, len(items_pdf))
        top_indices = []
        top_scores = []
        for start in range(0, len(visitors_pdf), _VISITORS_PER_PRODUCT):
            all_scores = (
                visitor_factors[start : start + _VISITORS_PER_PRODUCT] @ item_factors.T
            )
            top_indices.append(np.argpartition(all_scores, -k)[:, -k:].copy())
            top_scores.append(np.take_along_axis(all_scores, top_indices[-1], axis=1))
        return pd.DataFrame(
            {
                VISITOR: visitors_pdf[VISITOR].to_numpy().repeat(k),
                ITEM: items_pdf[ITEM].to_numpy()[
                    np.concatenate(top_indices, axis=None)
                ],
                "confidence": np.concatenate(top_scores, axis=None),
            }
        )

    return select_top_k


def _make_tile_ranker() -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compute_rank_counts(
        query_pdf: pd.DataFrame, items_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or items_pdf.empty:
            return pd.DataFrame()
        items_pdf = items_pdf.sort_values(ITEM)
        visitor_factors, item_factors = (
            np.stack(pdf["factors"]).astype(float) for pdf in (query_pdf, items_pdf)
        )
        query_scores = query_pdf["score"].to_numpy()
        insertion_points = items_pdf[ITEM].searchsorted(query_pdf[ITEM])
        tolerances = (
            1e-12 * np.abs(visitor_factors).sum(axis=1) * np.abs(item_factors).max()
        )
        counts = []
        for start in range(0, len(query_pdf), _VISITORS_PER_PRODUCT):
            batch = slice(start, start + _VISITORS_PER_PRODUCT)
            score_diffs = (
                visitor_factors[batch] @ item_factors.T - query_scores[batch, None]
            )
            # Recompute near-ties by summing left to right, to match the query score's rounding.
            rows, cols = np.nonzero(np.abs(score_diffs) <= tolerances[batch, None])
            terms = (
                u[rows] * v[cols]
                for u, v in zip(visitor_factors[batch].T, item_factors.T)
            )
            score_diffs[rows, cols] = sum(terms) - query_scores[batch][rows]
            has_lower_id = np.arange(len(items_pdf)) < insertion_points[batch, None]
            counts.append(
                np.sum(
                    [
                        score_diffs > 0,
                        score_diffs == 0,
                        (score_diffs == 0) & has_lower_id,
                    ],
                    axis=2,
                )
            )
        higher, tied, tied_before = np.concatenate(counts, axis=1)
        pairs_pdf = query_pdf[[VISITOR, ITEM, "score"]]
        return pairs_pdf.assign(
            higher=higher, tied=tied, tied_before=tied_before, items=len(items_pdf)
        )

    return compute_rank_counts
