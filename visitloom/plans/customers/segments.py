"""Customer segmentation by clustering on spending and session duration.

Each session is treated as a customer unless ``customer`` names another key column, such as
``fullVisitorId``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitloom.evaluation.clusters import silhouette
from visitloom.features.customers import SEGMENT_KEY, SEGMENT_MEASURES, segment_features
from visitloom.functions.arithmetic import map_values
from visitloom.models.clustering import (
    CLUSTERS,
    centres_in_input_units,
    fit_clusters,
    with_distances,
)
from visitloom.models.components import PrincipalComponents
from visitloom.models.inputs import Features
from visitloom.models.predictor import Predictor
from visitloom.periods import AFTER_TRAINING_YEAR, TRAINING_YEAR, Period
from visitloom.runtime import materialize, run_concurrently
from visitloom.sources.folders import read_json, write_json
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

MEASURES = Features(SEGMENT_MEASURES, standardize=True)

# Maps each feature to the output column that holds its centroid coordinate.
_CENTRE_COLUMNS = {
    "total_revenue": "centre_total_revenue",
    "avg_transaction_value": "centre_avg_value",
    "transaction_count": "centre_transaction_count",
    "avg_session_duration": "centre_duration",
}


def segmentation_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Save spending and duration by customer, device and country as ``segment_features``."""
    workspace = workspace or Workspace.scratch(spark)
    sessions_df = read_sessions(spark, data_dir, period)
    return workspace.save_table(
        "segment_features", segment_features(sessions_df, customer)
    )


def _fit_segments(
    name: str, df: DataFrame, features: Features, clusters: int, workspace: Workspace
) -> DataFrame:
    """Fit k-means and save the model, assignments, profiles and silhouette scores.

    If the input is empty, saves only an empty assignments table and no model.
    """
    df = df.select(*SEGMENT_KEY, *features.names)
    if df.isEmpty():
        return workspace.save_table(
            name, df.withColumn("cluster_id", lit(None).cast("int"))
        )
    spark = workspace.spark
    model = fit_clusters(df, features, clusters)
    assignments_df = model.score(df, "cluster_id")
    saved_df, _ = run_concurrently(
        spark,
        lambda: workspace.save_table(name, assignments_df),
        lambda: model.save(workspace.model_path(name)),
    )
    centres = centres_in_input_units(model)
    reports = {
        f"{name}_profiles": centres.profiles(spark),
        f"{name}_silhouette": silhouette(saved_df, centres),
    }
    workspace.save_tables(**reports)
    return saved_df


def customer_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    clusters: int = CLUSTERS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Segment customers with k-means on standardised features (five clusters by default).

    Saves ``segment_features`` and the ``segments`` model and table, plus ``segments_profiles`` and
    ``segments_silhouette``, both computed in raw units.
    """
    workspace = workspace or Workspace.scratch(spark)
    customers_df = segmentation_features(
        spark, data_dir, period=period, customer=customer, workspace=workspace
    )
    segments_df = _fit_segments("segments", customers_df, MEASURES, clusters, workspace)
    if not segments_df.isEmpty():
        write_json(spark, _key_path(workspace), {"customer": customer})
    return segments_df


def stored_segment_model_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AFTER_TRAINING_YEAR,
    trained: bool = False,
    customer: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score customers with the saved model, returning their segment, centroid and distance to it.

    If ``trained`` is set, reuses the model and customer key saved by ``customer_segmentation_job``
    and reads only ``period``. Otherwise, first runs that job on the default training year. Saves
    ``segment_assignments``.
    """
    workspace = workspace or Workspace.scratch(spark)
    if not trained:
        customer_segmentation_job(
            spark, data_dir, customer=customer, workspace=workspace
        )
    model = Predictor.load(spark, workspace.model_path("segments"))
    customer_key = read_json(spark, _key_path(workspace))["customer"]
    if customer not in (None, customer_key):
        raise ValueError(
            f"The segments were not learned with the customer key {customer}"
        )

    customers_df = segment_features(
        read_sessions(spark, data_dir, period), customer_key
    )
    centres = centres_in_input_units(model).positions
    coordinates = [
        map_values(
            "cluster_id",
            {i: pos[SEGMENT_MEASURES.index(feature)] for i, pos in centres.items()},
        )
        for feature in _CENTRE_COLUMNS
    ]
    assignments_df = with_distances(model, customers_df).select(
        *SEGMENT_KEY,
        "cluster_id",
        *[
            value.alias(name)
            for value, name in zip(coordinates, _CENTRE_COLUMNS.values())
        ],
        "distance",
    )
    return workspace.save_table("segment_assignments", assignments_df)


def _key_path(workspace: Workspace) -> str:
    return f"{workspace.model_path('segments')}/key.json"


def customer_principal_components(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
) -> DataFrame:
    """Return the loadings of the top three principal components of the customer features."""
    customers_df = segment_features(read_sessions(spark, data_dir, period), customer)
    features_df = materialize(customers_df.select(*SEGMENT_MEASURES))
    return PrincipalComponents.fit(features_df, SEGMENT_MEASURES).loadings()


def pca_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    customer: str | None = None,
    clusters: int = CLUSTERS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Segment customers with k-means on three principal components (five clusters by default).

    Saves ``segment_features``, the ``components`` and ``component_segments`` models and tables,
    and the segment profiles and silhouette scores.
    """
    workspace = workspace or Workspace.scratch(spark)
    customers_df = segmentation_features(
        spark, data_dir, period=period, customer=customer, workspace=workspace
    )
    pca = PrincipalComponents.fit(customers_df, SEGMENT_MEASURES)
    pca.save(workspace.model_path("components"))
    projected_df = pca.project(customers_df).select(*SEGMENT_KEY, *pca.columns)
    saved_df = workspace.save_table("components", projected_df)
    return _fit_segments(
        "component_segments", saved_df, Features(pca.columns), clusters, workspace
    )
