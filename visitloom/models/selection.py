"""Cross-validated feature selection and hyperparameter search for regressors."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product
from statistics import fmean
from typing import Any

from pyspark.sql import SparkSession

from visitloom.functions.draws import SEED
from visitloom.models.forests import BinnedExamples, RandomForest
from visitloom.models.inspection import importance_shares
from visitloom.models.regressors import Booster, Forest
from visitloom.models.training import Learner, TrainingSet
from visitloom.operators.scaling import Moments
from visitloom.runtime import map_concurrently, run_concurrently

Fold = tuple[TrainingSet, TrainingSet]


@dataclass(frozen=True)
class EliminationStep:
    """A feature subset, its cross-validated error and the next feature to drop."""

    features: Sequence[str]
    cv_mse: float
    dropped: str | None


def eliminate_features(
    training: TrainingSet, forest: Forest = Forest(trees=30), folds: int = 3
) -> list[EliminationStep]:
    """Run recursive feature elimination (Guyon et al., 2002), cross-validating each subset.

    Each round ranks features with a forest fitted on all examples, and scores them with one per fold.
    The next round depends only on the ranking, so folds are fitted concurrently with later rounds.
    Large datasets are encoded and binned once, and each round re-aggregates the previous round's data.
    """
    if training.is_large:
        initial_examples, fit, get_importances = (
            training.binned_folds(folds),
            forest.grow,
            RandomForest.importance_shares,
        )
    else:
        initial_examples, fit, get_importances = training, forest.fit, importance_shares
    rounds = []

    def iter_elimination_folds(
        examples: TrainingSet | BinnedExamples,
    ) -> Iterator[tuple]:
        features = training.encoder.features.names
        yield from examples.folds(folds)
        while len(features) > 1:
            importances = get_importances(fit(examples))
            dropped = min(importances, key=importances.get)
            rounds.append((features, dropped))
            features = [name for name in features if name != dropped]
            examples = examples.keeping(features)
            yield from examples.folds(folds)
        rounds.append((features, None))

    def evaluate_fold(fold: tuple) -> float:
        train, test = fold
        return test.mean_squared_error(fit(train))

    errors = map_concurrently(
        training.spark, evaluate_fold, iter_elimination_folds(initial_examples)
    )
    return [
        EliminationStep(features, fmean(fold_errors), dropped)
        for (features, dropped), fold_errors in zip(
            rounds, batched(errors, folds), strict=True
        )
    ]


def best_step(steps: Sequence[EliminationStep]) -> EliminationStep:
    """Return the step with the lowest error, breaking ties by fewest features."""
    return min(steps, key=lambda step: (step.cv_mse, len(step.features)))


@dataclass(frozen=True)
class SearchSpace:
    """A learner factory and the candidate values for each hyperparameter."""

    learner: Callable[..., Learner]
    choices: Mapping[str, Sequence[Any]]

    def draw(self, count: int, seed: int = SEED) -> list[dict[str, Any]]:
        """Sample up to ``count`` hyperparameter combinations without replacement."""
        grid = [
            dict(zip(self.choices, values))
            for values in product(*self.choices.values())
        ]
        return random.Random(seed).sample(grid, min(count, len(grid)))


@dataclass(frozen=True)
class Trial:
    """A learner, its sampled hyperparameters and its mean R2 across folds."""

    settings: Mapping[str, Any]
    learner: Learner
    cv_r2: float

    def __str__(self) -> str:
        values = {
            name: "unlimited" if v is None else v for name, v in self.settings.items()
        }
        return ", ".join(f"{name}={value}" for name, value in values.items())


def random_search(
    training: TrainingSet, space: SearchSpace, trials: int = 10, folds: int = 5
) -> list[Trial]:
    """Cross-validate randomly sampled hyperparameters and return trials by descending mean R2."""
    splits = training.folds(folds)
    sampled_params = space.draw(trials)
    learners = [space.learner(**params) for params in sampled_params]
    can_share_passes = len(set(map(type, learners))) == 1 and isinstance(
        learners[0], Booster
    )
    errors = (_errors_by_fold if can_share_passes else _errors_by_fit)(
        training.spark, learners, splits
    )
    labels = [test.labels for _, test in splits]
    scores = [fmean(map(_r2, fold_errors, labels)) for fold_errors in errors]
    return sorted(
        map(Trial, sampled_params, learners, scores), key=lambda trial: -trial.cv_r2
    )


def _errors_by_fold(
    spark: SparkSession, boosters: Sequence[Booster], folds: Sequence[Fold]
) -> list[Sequence[float]]:
    """Return each booster's error per fold, fitting all boosters in shared passes over each fold."""

    def evaluate_fold(fold: Fold) -> list[float]:
        train, test = fold
        curves = boosters[0].learning_curves(boosters, train)
        return test.boosted_errors([curve.predictor.model for curve in curves])

    return list(zip(*map_concurrently(spark, evaluate_fold, folds), strict=True))


def _errors_by_fit(
    spark: SparkSession, learners: Sequence[Learner], folds: Sequence[Fold]
) -> list[Sequence[float]]:
    """Return each learner's error per fold.

    Deep forests grow with the training data, so they run sequentially while the rest run concurrently.
    """

    def evaluate_task(task: tuple[int, int]) -> float:
        return _held_out_error(learners[task[0]], folds[task[1]])

    tasks = list(product(range(len(learners)), range(len(folds))))
    sequential_tasks = [task for task in tasks if _is_deep_forest(learners[task[0]])]
    concurrent_tasks = [task for task in tasks if task not in sequential_tasks]
    sequential_errors, concurrent_errors = run_concurrently(
        spark,
        lambda: list(map(evaluate_task, sequential_tasks)),
        lambda: map_concurrently(spark, evaluate_task, concurrent_tasks),
    )
    errors = dict(
        zip(
            sequential_tasks + concurrent_tasks,
            sequential_errors + concurrent_errors,
            strict=True,
        )
    )
    return list(batched(map(errors.get, tasks), len(folds)))


def _is_deep_forest(learner: Learner) -> bool:
    return isinstance(learner, Forest) and learner.is_deep


def _held_out_error(learner: Learner, fold: Fold) -> float:
    train, test = fold
    return test.mean_squared_error(learner.fit(train))


def _r2(error: float, labels: Moments) -> float:
    """Convert MSE to R2. A fold with a constant label scores 0, so it favours no configuration."""
    return 1 - error / labels.variance if labels.varies else 0.0
