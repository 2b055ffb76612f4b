"""Clustering metrics based on point-to-centroid distances rather than pairwise distances."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    sqrt,
    try_divide,
    when,
)

from visitloom.functions.arithmetic import map_values
from visitloom.models.centres import Centres
from visitloom.runtime import create_local_dataframe


def cluster_quality(
    assigned_df: DataFrame, centroids: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Compute the mean squared distance and Davies-Bouldin index (1979); lower is better for both.

    ``assigned_df`` holds each point's ``cluster_id`` and its ``distance`` to that centroid. Empty
    clusters are ignored, and the index is null for fewer than two clusters.
    """
    cluster_stats = (
        assigned_df.groupBy("cluster_id")
        .agg(
            count("*").alias("points"),
            avg("distance").alias("spread"),
            F.sum(col("distance") ** 2).alias("squares"),
        )
        .collect()
    )
    num_points = sum(row.points for row in cluster_stats)
    mean_sq = (
        math.fsum(row.squares for row in cluster_stats) / num_points
        if num_points
        else None
    )
    dispersions = {row.cluster_id: row.spread for row in cluster_stats}
    return create_local_dataframe(
        assigned_df.sparkSession,
        [
            (
                num_points,
                len(cluster_stats),
                mean_sq,
                _davies_bouldin(dispersions, centroids),
            )
        ],
        "points bigint, clusters int, mean_squared_distance double, davies_bouldin_index double",
    )


def _davies_bouldin(
    dispersions: Mapping[int, float], centroids: Mapping[int, Sequence[float]]
) -> float | None:
    def similarity(i: int, j: int) -> float:
        return (dispersions[i] + dispersions[j]) / math.dist(centroids[i], centroids[j])

    if len(dispersions) < 2:
        return None
    return fmean(
        max(similarity(i, j) for j in dispersions if j != i) for i in dispersions
    )


def silhouette(assigned_df: DataFrame, centroids: Centres) -> DataFrame:
    """Compute the mean simplified silhouette score, from -1 to 1.

    The score compares a point's distances to its assigned centroid and the nearest other one.
    Points that have a missing coordinate or coincide with both centroids are excluded.
    """
    squared_distances = centroids.squared_distances()
    other_sq_distances = [
        when(col("cluster_id") != i, d) for i, d in squared_distances.items()
    ]
    distances_df = assigned_df.select(
        sqrt(map_values("cluster_id", squared_distances)).alias("own"),
        sqrt(array_min(array(*other_sq_distances))).alias("next"),
    )
    score = try_divide(col("next") - col("own"), greatest("own", "next"))
    return distances_df.agg(
        count(score).alias("points"), avg(score).alias("silhouette_score")
    )
