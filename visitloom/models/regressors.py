"""Regression learners, all of which minimise squared error."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.ml import regression as mllib
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from visitloom.functions.draws import SEED
from visitloom.models.boosting import BoostedTrees
from visitloom.models.forests import MAX_SHALLOW_DEPTH, BinnedExamples, RandomForest
from visitloom.models.groves import TreeParams
from visitloom.models.inputs import CategoryEncoding
from visitloom.models.predictor import Predictor
from visitloom.models.training import (
    COLUMN_PARAMS,
    LABEL_COL,
    WEIGHT_COL,
    TrainingSet,
    mllib_tree_params,
)
from visitloom.models.trees import TreeLimits

# MLlib's maximum supported tree depth, used when the depth is unlimited.
_MAX_TREE_DEPTH = 30

# Early stopping holds out one of this many folds as the validation set.
_VALIDATION_PARTS = 10

# A full one-hot encoding is collinear with the intercept. A tiny L2 penalty makes the solution
# unique.
_MIN_PENALTY = 1e-9

# Up to this many features, one pass builds the normal equations and iterations need no more scans.
# Above it, each iteration scans the data. Both solvers use the same convergence criterion.
_MAX_NORMAL_SOLVER_FEATURES = 1_500
_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ElasticNet:
    """Minimises half the mean squared error plus ``penalty``. The intercept is not penalised.

    ``alpha=0`` is least squares, ``l1_ratio=0`` is ridge and ``l1_ratio=1`` is lasso. Fitting
    raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """

    alpha: float = 1.0
    l1_ratio: float = 0.5
    max_iterations: int = 10_000

    def penalty(self, weights: Sequence[float]) -> float:
        """Return ``alpha`` times a weighted sum of the L1 norm and half the squared L2 norm."""
        l1_norm = sum(map(abs, weights))
        squared_l2_norm = sum(weight**2 for weight in weights)
        return float(
            self.alpha
            * (self.l1_ratio * l1_norm + (1 - self.l1_ratio) * squared_l2_norm / 2)
        )

    def fit(self, training: TrainingSet) -> Predictor:
        l1 = self.alpha * self.l1_ratio
        l2 = self.alpha - l1 if self.alpha else _MIN_PENALTY
        use_normal_solver = (
            training.encoder.width(CategoryEncoding.INDICATORS)
            <= _MAX_NORMAL_SOLVER_FEATURES
        )
        vectors = (
            training.vectors if use_normal_solver else training.distinct_vectors
        )(CategoryEncoding.INDICATORS)
        # Compensate for MLlib dividing the L2 penalty by the label's standard deviation.
        label_stddev = (
            training.labels.population_deviation
            if use_normal_solver
            else _label_sample_stddev(vectors)
        )
        reg_param = l1 + l2 * label_stddev
        estimator = mllib.LinearRegression(
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if reg_param else 0.0,
            standardization=not self.alpha,
            weightCol=WEIGHT_COL,
            solver="normal" if use_normal_solver else "l-bfgs",
            maxIter=self.max_iterations,
            tol=_TOLERANCE,
            **COLUMN_PARAMS,
        )
        model = estimator.fit(vectors)
        if model.summary.totalIterations >= self.max_iterations:
            raise RuntimeError(f"{self} did not converge")
        return Predictor(training.encoder, CategoryEncoding.INDICATORS, model)


def _label_sample_stddev(vectors: DataFrame) -> float:
    """Return the label's weighted sample standard deviation, as used by MLlib's iterative solver."""
    stddev = Summarizer.std(
        array_to_vector(array(LABEL_COL)), col(WEIGHT_COL).cast("double")
    )
    return float(vectors.agg(stddev).first()[0][0])


@dataclass(frozen=True)
class Forest:
    """A random forest that tries all features at each split. ``max_depth=None`` is unlimited."""

    trees: int = 20
    max_depth: int | None = 5
    min_split: int = 2
    min_leaf: int = 1

    @property
    def fitted_min_leaf(self) -> int:
        """The effective minimum leaf size.

        MLlib only limits leaf size, so half of ``min_split`` per leaf stops smaller nodes splitting.
        """
        return max(self.min_leaf, math.ceil(self.min_split / 2))

    @property
    def is_deep(self) -> bool:
        """Whether model size can grow with the training data instead of being bounded by depth."""
        return (self.max_depth or _MAX_TREE_DEPTH) > MAX_SHALLOW_DEPTH

    def grow(self, examples: BinnedExamples) -> RandomForest:
        """Fit on binned, aggregated examples, using the same tree limits as the MLlib forest."""
        params = TreeParams(
            self.max_depth or _MAX_TREE_DEPTH, self.fitted_min_leaf, len(examples.edges)
        )
        return examples.grow_forest(self.trees, params)

    def fit(self, training: TrainingSet) -> Predictor:
        if training.is_large:
            forest = self.grow(training.binned_examples())
            return Predictor(training.encoder, CategoryEncoding.EFFECTS, forest)
        estimator = mllib.RandomForestRegressor(
            numTrees=self.trees,
            featureSubsetStrategy="all",
            cacheNodeIds=self.is_deep,
            seed=SEED,
            **mllib_tree_params(
                self.max_depth or _MAX_TREE_DEPTH, self.fitted_min_leaf
            ),
            **COLUMN_PARAMS,
        )
        model = estimator.fit(training.example_vectors())
        return Predictor(training.encoder, CategoryEncoding.EFFECTS, model)


@dataclass(frozen=True)
class LearningCurve:
    """A boosted model and its mean squared errors after each boosting round."""

    predictor: Predictor
    train_errors: Sequence[float]
    validation_errors: Sequence[float] = ()


@dataclass(frozen=True)
class LeafLimitedBoosting:
    """Boosted trees grown leaf-wise by highest split gain, up to ``leaves`` leaves per tree."""

    trees: int = 20
    max_depth: int | None = None
    rate: float = 0.1
    leaves: int = 31
    min_leaf: int = 20

    def fit(self, training: TrainingSet) -> Predictor:
        return self.learning_curve(training).predictor

    def learning_curve(self, training: TrainingSet) -> LearningCurve:
        """Fit the model and record the training error after each round."""
        return self.learning_curves([self], training)[0]

    @staticmethod
    def learning_curves(
        learners: Sequence[LeafLimitedBoosting], training: TrainingSet
    ) -> list[LearningCurve]:
        """Fit several configurations in shared passes over the data."""
        return _fit_learning_curves(learners, training)

    @property
    def limits(self) -> TreeLimits:
        return TreeLimits(self.max_depth or math.inf, self.leaves, 2, self.min_leaf)

    def ends_after(self, rounds: Sequence[tuple]) -> bool:
        return len(rounds) >= self.trees


@dataclass(frozen=True)
class Boosting:
    """Boosted trees that stop early after ``patience`` rounds without improving on a 10% holdout."""

    trees: int = 100
    max_depth: int = 3
    rate: float = 0.1
    min_split: int = 2
    min_leaf: int = 1
    patience: int = 5
    tolerance: float = 1e-4

    def fit(self, training: TrainingSet) -> Predictor:
        return self.learning_curve(training).predictor

    def learning_curve(self, training: TrainingSet) -> LearningCurve:
        """Fit the model and record the training and validation errors after each round."""
        return self.learning_curves([self], training)[0]

    @staticmethod
    def learning_curves(
        learners: Sequence[Boosting], training: TrainingSet
    ) -> list[LearningCurve]:
        """Fit several configurations in shared passes, with independent early stopping."""
        return _fit_learning_curves(learners, *training.hold_out(0, _VALIDATION_PARTS))

    @property
    def limits(self) -> TreeLimits:
        return TreeLimits(self.max_depth, math.inf, self.min_split, self.min_leaf)

    def ends_after(self, rounds: Sequence[tuple]) -> bool:
        return bool(
            self.last_tree([validation_error for *_, validation_error in rounds])
        )

    def last_tree(self, validation_errors: Sequence[float]) -> int | None:
        """Return the 1-based round at which training stops, or None if it should continue."""
        best_error, last_improved_round = math.inf, 0
        for round_num, error in enumerate(validation_errors, start=1):
            if error < best_error - self.tolerance:
                last_improved_round = round_num
            best_error = min(best_error, error)
            if (
                round_num - last_improved_round == self.patience
                or round_num == self.trees
            ):
                return round_num
        return None


Booster = Boosting | LeafLimitedBoosting


def _fit_learning_curves(
    learners: Sequence[Booster], train: TrainingSet, *eval_sets: TrainingSet
) -> list[LearningCurve]:
    """Fit the boosters, recording the mean squared error on each dataset after every round."""
    datasets = [train, *eval_sets]
    residuals = [
        dataset.residuals(train).for_fits(len(learners)) for dataset in datasets
    ]
    # No tree can reduce the error within a cell (examples that share the same feature bins).
    irreducible_errors = [
        dataset.labels.variance
        + (dataset.labels.mean - train.labels.mean) ** 2
        - residual.squared_means()[0] / dataset.size
        for dataset, residual in zip(datasets, residuals)
    ]
    sizes = [dataset.size for dataset in datasets]
    histories = [[] for _ in learners]
    for round_num in count(1):
        active_params = {
            i: (learner.limits, learner.rate)
            for i, learner in enumerate(learners)
            if not learner.ends_after(histories[i])
        }
        if not active_params:
            break
        new_trees = residuals[0].next_trees(active_params)
        residuals = [residual.after(new_trees, round_num) for residual in residuals]
        sums_of_squares = [residual.squared_means() for residual in residuals]
        for i, tree in new_trees.items():
            errors = (
                irreducible + sums[i] / n
                for irreducible, sums, n in zip(
                    irreducible_errors, sums_of_squares, sizes
                )
            )
            histories[i].append((tree, *(max(error, 0.0) for error in errors)))
    return [_build_learning_curve(train, history) for history in histories]


def _build_learning_curve(train: TrainingSet, rounds: Sequence[tuple]) -> LearningCurve:
    trees, *errors = map(list, zip(*rounds))
    model = BoostedTrees(train.bin_edges(), train.labels.mean, trees)
    return LearningCurve(
        Predictor(train.encoder, CategoryEncoding.EFFECTS, model), *errors
    )
