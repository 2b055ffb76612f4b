"""Fitted models bundled with the preprocessing needed to score raw rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from visitloom.functions.arithmetic import sum_columns
from visitloom.functions.scores import predicted_class
from visitloom.models.boosting import BoostedTrees
from visitloom.models.forests import RandomForest
from visitloom.models.inputs import VECTOR_COL, InputEncoder, CategoryEncoding
from visitloom.runtime import run_concurrently
from visitloom.sources.folders import exists, read_json, write_json


class Scorer(Protocol):
    """Interface for models that add a score column to a DataFrame."""

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame: ...


@dataclass(frozen=True)
class Predictor:
    """A fitted model with the encoder and category encoding that build its feature vectors."""

    encoder: InputEncoder
    layout: CategoryEncoding
    model: Model | BoostedTrees | RandomForest

    @property
    def spark(self) -> SparkSession:
        return self.encoder.spark

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability, prediction or 1-based cluster ID."""
        return with_model_scores({output_col: self}, df)

    def score_vectors(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Like ``score``, but for rows that already have encoded feature vectors."""
        if isinstance(self.model, BoostedTrees | RandomForest):
            return vectors.withColumn(output_col, self.model.prediction())
        return self.model.transform(vectors).select(
            *vectors.columns, self._result().alias(output_col)
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a classifier's ``probability`` and its predicted class, ``predicted_<label>``."""
        scored_df = self.score(df, "probability")
        return scored_df.withColumn(
            f"predicted_{self.encoder.label}", predicted_class("probability")
        )

    def _result(self) -> Column:
        if isinstance(self.model, ProbabilisticClassificationModel):
            return vector_to_array(self.model.getProbabilityCol())[1]
        prediction = col(self.model.getPredictionCol())
        return prediction + 1 if isinstance(self.model, KMeansModel) else prediction

    def save(self, path: str) -> None:
        """Save the model with its imputation values and encodings, overwriting any existing one."""
        metadata = {"layout": self.layout}
        writes = [lambda: self.encoder.save(path)]
        if isinstance(self.model, BoostedTrees):
            metadata["boosted_trees"] = self.model.as_note()
        elif isinstance(self.model, RandomForest):
            metadata["forest"] = self.model.as_note()
            writes.append(lambda: self.model.save_nodes(self.spark, f"{path}/nodes"))
        else:
            pipeline = PipelineModel([self.model])
            writes.append(lambda: pipeline.write().overwrite().save(f"{path}/mllib"))
        run_concurrently(self.spark, *writes)
        write_json(self.spark, f"{path}/predictor.json", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return exists(spark, f"{path}/predictor.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        metadata = read_json(spark, f"{path}/predictor.json")
        if "boosted_trees" in metadata:
            model = BoostedTrees.from_note(metadata["boosted_trees"])
        elif "forest" in metadata:
            model = RandomForest.load(spark, metadata["forest"], f"{path}/nodes")
        else:
            (model,) = PipelineModel.load(f"{path}/mllib").stages
        return cls(
            InputEncoder.load(spark, path), CategoryEncoding(metadata["layout"]), model
        )


@dataclass(frozen=True)
class Ensemble:
    """Averages its members' predictions with equal weights."""

    members: Mapping[str, Predictor]

    def score_with_members(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score column named after each member, plus their mean in ``output_col``."""
        mean = sum_columns(map(col, self.members)) / len(self.members)
        return with_model_scores(self.members, df).withColumn(output_col, mean)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        return self.score_with_members(df, output_col).drop(*self.members)


def with_model_scores(models: Mapping[str, Scorer], df: DataFrame) -> DataFrame:
    """Add a score column per model, named by its key. Shared feature vectors are built once."""
    input_cols = df.columns
    models_by_encoding = defaultdict(dict)
    for output_col, model in models.items():
        if isinstance(model, Predictor):
            models_by_encoding[id(model.encoder), model.layout][output_col] = model
        else:
            df = model.score(df, output_col)
    for group in models_by_encoding.values():
        first_model = next(iter(group.values()))
        df = first_model.encoder.with_vectors(df, first_model.layout)
        for output_col, model in group.items():
            df = model.score_vectors(df, output_col)
        df = df.drop(VECTOR_COL)
    return df.select(*input_cols, *models)


def scores_by_model(
    models: Mapping[str, Scorer],
    df: DataFrame,
    label: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Score all models in one pass and return the results in long format.

    The output columns are ``passthrough_cols`` followed by ``actual``, ``model`` and ``score``.
    """
    output_cols = {name: f"_score_{i}" for i, name in enumerate(models)}
    df = with_model_scores(
        {output_cols[name]: model for name, model in models.items()}, df
    )
    scores = [
        struct(lit(name).alias("model"), col(output_col).alias("score"))
        for name, output_col in output_cols.items()
    ]
    return df.select(
        *passthrough_cols, col(label).alias("actual"), inline(array(*scores))
    )
