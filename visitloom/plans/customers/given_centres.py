"""Segmentation using predefined centroids, given in raw units in the ``segment_centres`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.evaluation.clusters import cluster_quality, silhouette
from visitloom.features.customers import (
    SEGMENT_KEY,
    SEGMENT_MEASURES,
    segment_features,
    impute_mean_duration,
)
from visitloom.models.centres import Centres, refine_centres
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.sources.tables import read_sessions, read_table
from visitloom.sources.workspace import Workspace


def _read_centres(spark: SparkSession, data_dir: str) -> Centres:
    return Centres.from_table(
        read_table(spark, data_dir, "segment_centres"), SEGMENT_MEASURES
    )


def _read_segment_features(
    spark: SparkSession, data_dir: str, period: Period, *keys: str
) -> DataFrame:
    return segment_features(read_sessions(spark, data_dir, period)).select(
        *keys, *SEGMENT_MEASURES
    )


def assign_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Assign each customer to the nearest predefined centroid.

    Saves the assignments and distances as ``segment_assignments``.
    """
    workspace = workspace or Workspace.scratch(spark)
    features_df = impute_mean_duration(
        _read_segment_features(spark, data_dir, period, *SEGMENT_KEY)
    )
    assignments_df = _read_centres(spark, data_dir).assign(features_df)
    return workspace.save_table(
        "segment_assignments", assignments_df.drop(*SEGMENT_MEASURES)
    )


def refine_segment_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    iterations: int = 20,
) -> DataFrame:
    """Refine the predefined centroids with k-means, preserving the IDs that identify segments."""
    features_df = impute_mean_duration(_read_segment_features(spark, data_dir, period))
    return refine_centres(features_df, _read_centres(spark, data_dir), iterations)


def segment_quality(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Compute cohesion and separation metrics for the predefined segments."""
    centres = _read_centres(spark, data_dir)
    features_df = impute_mean_duration(_read_segment_features(spark, data_dir, period))
    return cluster_quality(centres.assign(features_df), centres.positions)


def centroid_silhouette(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Compute the centroid-based silhouette score over customers with a non-null duration."""
    centres = _read_centres(spark, data_dir)
    return silhouette(
        centres.assign(_read_segment_features(spark, data_dir, period)), centres
    )
