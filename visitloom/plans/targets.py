"""Model training, persistence and evaluation steps shared by all supervised learning jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from visitloom.evaluation.classification import CONFUSION_CELLS, METRIC_NAMES
from visitloom.models.inputs import Features
from visitloom.models.predictor import Predictor, scores_by_model
from visitloom.models.training import Learner, TrainingSet
from visitloom.operators.columns import require_columns
from visitloom.runtime import map_concurrently, materialize
from visitloom.sources.workspace import Workspace

CLASSIFIER_METRICS = (*CONFUSION_CELLS, *METRIC_NAMES, "roc_auc")


def parse_feature_names(features: str | Sequence[str]) -> list[str]:
    """Parse feature names from a sequence or a comma-separated command-line string."""
    return features.split(",") if isinstance(features, str) else list(features)


@dataclass(frozen=True)
class Target:
    """A prediction target: its label, input features and name prefix for saved artifacts."""

    name: str
    label: str
    features: Features

    def with_inputs(
        self, features: str | Sequence[str] | None, examples: DataFrame
    ) -> Target:
        """Return a copy of this target that uses the given columns of ``examples`` as features.

        String columns are categorical and all others numeric. None keeps the current features.
        """
        if features is None:
            return self
        feature_names = parse_feature_names(features)
        require_columns(examples, feature_names)
        if not feature_names or self.label in feature_names:
            raise ValueError(f"Name at least one input, and not the label {self.label}")
        categorical_cols = [
            name for name in feature_names if dict(examples.dtypes)[name] == "string"
        ]
        numeric_cols = [name for name in feature_names if name not in categorical_cols]
        return replace(
            self,
            features=replace(
                self.features, numeric=numeric_cols, categorical=categorical_cols
            ),
        )

    def training_set(self, examples: DataFrame) -> TrainingSet:
        return TrainingSet.of(examples, self.features, self.label)

    def model_name(self, display_name: str) -> str:
        """Return the name a model is saved under, such as ``churn_random_forest``."""
        return "_".join([self.name, *display_name.lower().split()])

    def train(
        self, learners: Mapping[str, Learner], examples: DataFrame, workspace: Workspace
    ) -> dict[str, Predictor]:
        """Fit the models concurrently and save each, overwriting any model of the same name."""
        training = self.training_set(examples)

        def fit_and_save(display_name: str) -> Predictor:
            predictor = learners[display_name].fit(training)
            predictor.save(workspace.model_path(self.model_name(display_name)))
            return predictor

        return dict(
            zip(learners, map_concurrently(workspace.spark, fit_and_save, learners))
        )

    def load(
        self, display_names: Iterable[str], workspace: Workspace
    ) -> dict[str, Predictor]:
        """Load models saved by ``train``, each with its own features, statistics and encodings."""
        paths = {
            name: workspace.model_path(self.model_name(name)) for name in display_names
        }
        load_model = partial(Predictor.load, workspace.spark)
        return dict(
            zip(paths, map_concurrently(workspace.spark, load_model, paths.values()))
        )

    def scores(
        self,
        models: Mapping[str, Predictor],
        examples: DataFrame,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize each model's ``score`` and the ``actual`` label for reuse across reports."""
        return materialize(
            scores_by_model(models, examples, self.label, passthrough_cols)
        )

    def judge(
        self,
        display_names: Iterable[str],
        scores: DataFrame,
        metrics_fn: Callable[[DataFrame], DataFrame],
        workspace: Workspace,
    ) -> DataFrame:
        """Save and return ``<name>_comparison``, and save a ``<model>_evaluation`` per model."""
        comparison = workspace.save_table(f"{self.name}_comparison", metrics_fn(scores))
        evaluations = {
            f"{self.model_name(name)}_evaluation": comparison.filter(
                col("model") == name
            )
            for name in display_names
        }
        workspace.save_tables(**evaluations)
        return comparison
