"""Cluster centroids over named columns, inlined in the query plan as literals to avoid a join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    element_at,
    lit,
    sqrt,
)

from visitloom.functions.arithmetic import sum_columns, map_values
from visitloom.runtime import materialize, create_local_dataframe

MAX_CENTRES = 200


@dataclass(frozen=True)
class Centres:
    """Cluster centroids. ``positions`` maps each id to its coordinates, in ``features`` order."""

    features: Sequence[str]
    positions: Mapping[int, Sequence[float]]

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> Centres:
        """Load centroids from rows of ``centroid_id``, ``feature`` and ``numerical_value``."""
        pivoted_df = (
            df.groupBy("centroid_id")
            .pivot("feature", list(features))
            .max("numerical_value")
        )
        positions = {
            centroid_id: coords
            for centroid_id, *coords in pivoted_df.take(MAX_CENTRES + 1)
        }
        if not 0 < len(positions) <= MAX_CENTRES:
            raise ValueError(f"Expected from 1 to {MAX_CENTRES} centres")
        if incomplete := [
            centroid_id for centroid_id, coords in positions.items() if None in coords
        ]:
            raise ValueError(f"These centres lack a coordinate: {sorted(incomplete)}")
        return cls(features, positions)

    def profiles(self, spark: SparkSession) -> DataFrame:
        """Return a row per centroid and a column per feature, sorted by first feature descending."""
        rows = [
            (centroid_id, *coords) for centroid_id, coords in self.positions.items()
        ]
        schema = ", ".join(
            ["centroid_id bigint", *(f"{name} double" for name in self.features)]
        )
        return create_local_dataframe(spark, rows, schema).orderBy(
            desc(self.features[0])
        )

    def squared_distances(self) -> dict[int, Column]:
        """Return a squared Euclidean distance column for each centroid, in ascending id order."""
        return {
            centroid_id: self._squared_distance(centroid_id)
            for centroid_id in sorted(self.positions)
        }

    def _squared_distance(self, centroid_id: int) -> Column:
        diffs = [
            col(name) - coord
            for name, coord in zip(self.features, self.positions[centroid_id])
        ]
        return sum_columns(diff * diff for diff in diffs)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and ``distance``; break ties by lowest id."""
        distances = self.squared_distances()
        ids = lit(list(distances)).cast("array<bigint>")
        min_squared_distance = array_min("_squares")
        nearest_index = array_position("_squares", min_squared_distance).cast("int")
        return points.withColumn("_squares", array(*distances.values())).select(
            *points.columns,
            element_at(ids, nearest_index).alias("cluster_id"),
            sqrt(min_squared_distance).alias("distance"),
        )


def refine_centres(
    points: DataFrame, initial_centroids: Centres, iterations: int = 20
) -> DataFrame:
    """Run Lloyd's k-means from given centroids, which MLlib's DataFrame API does not support.

    Returns each centroid's final coordinates and its cluster size (``members``) in the last
    iteration. Empty clusters keep their centroid. Points are deduplicated once and weighted by
    count, and each iteration is a single aggregation over them.
    """
    weighted_df = materialize(points.groupBy(*initial_centroids.features).count())
    means = [
        F.sum(col(name) * col("count")) / F.sum("count")
        for name in initial_centroids.features
    ]
    centroids, clusters = initial_centroids, []
    for _ in range(iterations):
        by_cluster = centroids.assign(weighted_df).groupBy("cluster_id")
        clusters = by_cluster.agg(F.sum("count"), array(*means)).collect()
        new_positions = {
            **centroids.positions,
            **{centroid_id: mean for centroid_id, _, mean in clusters},
        }
        if new_positions == centroids.positions:
            break
        centroids = Centres(initial_centroids.features, new_positions)
    sizes = dict.fromkeys(initial_centroids.positions, 0) | {
        centroid_id: size for centroid_id, size, _ in clusters
    }
    members = map_values("centroid_id", sizes).cast("long").alias("members")
    profiles_df = centroids.profiles(points.sparkSession).orderBy("centroid_id")
    return profiles_df.select("centroid_id", members, *initial_centroids.features)
