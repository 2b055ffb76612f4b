"""K-means clustering on numeric and categorical features, with per-cluster summary statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import clustering as mllib
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sqrt, struct, zip_with

from visitloom.functions.arithmetic import array_sum, map_values
from visitloom.functions.draws import SEED
from visitloom.models.centres import Centres
from visitloom.models.inputs import VECTOR_COL, Features, CategoryEncoding
from visitloom.models.predictor import Predictor
from visitloom.models.training import WEIGHT_COL, TrainingSet
from visitloom.operators.joins import LookupTable
from visitloom.runtime import materialize, create_local_dataframe

CLUSTERS = 5

_MAX_INITIALISATIONS = 5


@dataclass(frozen=True)
class KMeans:
    """K-means estimator that retries with a new seed if Lloyd's algorithm leaves a cluster empty.

    The model has fewer clusters than requested only if there are too few distinct points.
    Otherwise, ``fit`` raises an error if every initialisation leaves a cluster empty.
    """

    clusters: int = CLUSTERS
    iterations: int = 50

    def fit(self, training_set: TrainingSet) -> Predictor:
        vectors_df = training_set.distinct_vectors(CategoryEncoding.INDICATORS)
        estimator = mllib.KMeans(
            k=self.clusters,
            maxIter=self.iterations,
            # A few extreme outliers can dominate a sampling step, so run one step per cluster.
            initSteps=self.clusters,
            # The block solver fails when there are fewer distinct points than clusters.
            solver="row",
            featuresCol=VECTOR_COL,
            weightCol=WEIGHT_COL,
            predictionCol="_cluster",
        )
        for seed in range(SEED, SEED + _MAX_INITIALISATIONS):
            model = estimator.setSeed(seed).fit(vectors_df)
            num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
            distinct_points_df = vectors_df.select(
                vector_to_array(VECTOR_COL)
            ).distinct()
            if (
                num_non_empty == self.clusters
                or num_non_empty == distinct_points_df.count()
            ):
                return Predictor(
                    training_set.encoder, CategoryEncoding.INDICATORS, model
                )
        raise RuntimeError(
            f"k-means left a cluster empty from each of {_MAX_INITIALISATIONS} starts"
        )


def fit_clusters(
    df: DataFrame, features: Features, num_clusters: int = CLUSTERS
) -> Predictor:
    """Fit a k-means model. Missing numeric values are mean-imputed before any standardisation."""
    training_set = TrainingSet.of(df, features)
    return KMeans(num_clusters).fit(
        replace(training_set, encoder=training_set.encoder.scaled_after_filling())
    )


def centre_vectors(predictor: Predictor) -> dict[int, list[float]]:
    """Return the centroids in the encoded feature space, keyed by 1-based cluster ID."""
    centroids = predictor.model.clusterCenters()
    return {
        cluster_id: centroid.tolist()
        for cluster_id, centroid in enumerate(centroids, start=1)
    }


def centres_in_input_units(predictor: Predictor) -> Centres:
    """Return the numeric coordinates of the centroids on the original feature scale."""
    features = predictor.encoder.features
    moments = predictor.encoder.moments

    def unscale(name: str, value: float) -> float:
        if not features.standardize:
            return value
        stats = moments[name]
        if not stats.count:
            return 0.0
        # Clamp so that rounding error cannot push a centroid outside the observed range.
        return min(
            max(stats.mean + value * stats.sample_deviation, stats.least),
            stats.greatest,
        )

    centroids = centre_vectors(predictor).items()
    coordinates = {
        cluster_id: tuple(map(unscale, features.numeric, vector))
        for cluster_id, vector in centroids
    }
    return Centres(features.numeric, coordinates)


def with_distances(predictor: Predictor, df: DataFrame) -> DataFrame:
    """Add each point's ``cluster_id`` and its ``distance`` to the centroid in the encoded space."""
    centroids_df = create_local_dataframe(
        predictor.spark,
        centre_vectors(predictor).items(),
        "cluster_id int, centre array<double>",
    )
    vectors_df = predictor.encoder.with_vectors(df, predictor.layout)
    assigned_df = predictor.model.transform(vectors_df).withColumn(
        "cluster_id", col("_cluster") + 1
    )
    squared_diffs = zip_with(
        vector_to_array(VECTOR_COL), "centre", lambda a, b: (a - b) * (a - b)
    )
    joined_df = LookupTable.of(centroids_df, ["cluster_id"]).attach_to(assigned_df)
    distance = sqrt(array_sum(squared_diffs)).alias("distance")
    return joined_df.select(*df.columns, "cluster_id", distance)


def describe_clusters(predictor: Predictor, df: DataFrame) -> DataFrame:
    """Return the mean of each numeric feature and the proportion of each category, per cluster."""
    features = predictor.encoder.features
    point_counts_df = df.groupBy(*features.names).count()
    assigned_df = materialize(predictor.score(point_counts_df, "centroid_id"))
    cluster_sizes = dict(assigned_df.groupBy("centroid_id").sum("count").collect())
    member_count = map_values("centroid_id", cluster_sizes).cast("long")

    numeric_cols = zip(features.numeric, predictor.encoder.numbers)
    stat_structs = [_cell(name, lit(None), value) for name, value in numeric_cols]
    stat_structs += [_cell(name, col(name), lit(1.0)) for name in features.categorical]
    return (
        assigned_df.select("centroid_id", "count", inline(array(*stat_structs)))
        .groupBy("centroid_id", "feature", "category")
        .agg(
            (F.sum(col("value") * col("count")) / member_count).alias(
                "numerical_value"
            ),
            member_count.alias("members"),
            lit(sum(cluster_sizes.values())).cast("long").alias("examples"),
        )
    )


def _cell(feature: str, category: Column, value: Column) -> Column:
    category_str = category.cast("string").alias("category")
    return struct(lit(feature).alias("feature"), category_str, value.alias("value"))
