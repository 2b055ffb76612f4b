"""Principal component analysis (PCA) on a small number of standardised features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from visitloom.functions.arithmetic import sum_columns, zero_if_null
from visitloom.models.inputs import Features, InputEncoder
from visitloom.runtime import create_local_dataframe
from visitloom.sources.folders import read_json, write_json

COMPONENTS = 3


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading eigenvectors of the correlation matrix, with missing values mean-imputed.

    Each component's largest-magnitude loading is made positive, so its sign is deterministic.
    """

    encoder: InputEncoder
    axes: Sequence[Sequence[float]]
    variance_shares: Sequence[float]
    points: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_names: Sequence[str],
        num_components: int = COMPONENTS,
    ) -> PrincipalComponents:
        features = Features(feature_names, standardize=True)
        encoder = InputEncoder.learn(df, features).scaled_after_filling()
        z_scores = encoder.numbers
        cross_products = [
            array(*[zero_if_null(F.sum(x * y)) for y in z_scores]) for x in z_scores
        ]
        row_count, *scatter_matrix = df.agg(count("*"), *cross_products).first()
        eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
        eigenvalues, axes = eigenvalues.clip(0)[::-1], eigenvectors.T[::-1]
        axes = [
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
            for axis in axes[:num_components]
        ]
        variance_ratios = eigenvalues[:num_components] / (eigenvalues.sum() or 1.0)
        return cls(encoder, axes, variance_ratios.tolist(), row_count)

    @property
    def columns(self) -> list[str]:
        return [
            f"principal_component_{component}"
            for component in range(1, len(self.axes) + 1)
        ]

    def project(self, df: DataFrame) -> DataFrame:
        """Project each row onto the principal components, adding one column per component."""
        z_scores = self.encoder.numbers
        return df.withColumns(
            {
                name: sum_columns(
                    z_score * loading for z_score, loading in zip(z_scores, axis)
                )
                for name, axis in zip(self.columns, self.axes)
            }
        )

    def loadings(self) -> DataFrame:
        """Return the loadings, with one row per component and feature."""
        rows = [
            (component, feature, loading, abs(loading), variance_ratio, self.points)
            for component, (axis, variance_ratio) in enumerate(
                zip(self.axes, self.variance_shares), start=1
            )
            for feature, loading in zip(self.encoder.features.numeric, axis)
        ]
        return create_local_dataframe(
            self.encoder.spark,
            rows,
            "component int, feature string, loading double, abs_loading double,"
            " explained_variance_ratio double, points bigint",
        )

    def save(self, path: str) -> None:
        self.encoder.save(path)
        metadata = {
            "axes": self.axes,
            "variance_shares": self.variance_shares,
            "points": self.points,
        }
        write_json(self.encoder.spark, f"{path}/components.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalComponents:
        metadata = read_json(spark, f"{path}/components.json")
        return cls(InputEncoder.load(spark, path), **metadata)
