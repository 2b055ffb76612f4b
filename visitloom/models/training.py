"""Training data that is prepared once and reused across model fits and solver iterations."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Protocol, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, get, greatest, lit

from visitloom.functions.draws import SEED, uniform_draw
from visitloom.models.boosting import BoostedTrees, Residuals, bin_edges, binned
from visitloom.models.forests import BinnedExamples, RandomForest, compute_bin_edges
from visitloom.models.inputs import VECTOR_COL, Features, InputEncoder, CategoryEncoding
from visitloom.models.predictor import Predictor
from visitloom.operators.columns import require_columns
from visitloom.operators.sampling import repeat_rows
from visitloom.operators.scaling import Moments
from visitloom.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    get_task_count,
)

Derived = TypeVar("Derived")

LABEL_COL = "_label"
WEIGHT_COL = "_weight"

# Column params for MLlib estimators that are fitted on a TrainingSet.
COLUMN_PARAMS = {
    "featuresCol": VECTOR_COL,
    "labelCol": LABEL_COL,
    "predictionCol": "_prediction",
}

SPLIT_BUCKETS = 50

# Up to this size, an MLlib pass over one row per example is faster than starting Python tasks.
# Larger sets are fitted on aggregated rows, which produces the same kind of model.
MAX_SINGLE_EXAMPLES = 2**15

_BUCKET_COL = "_lot"

# Rounding error gives even a constant label a tiny gain, so trees would otherwise keep splitting.
_MIN_INFO_GAIN = 1e-12


@dataclass(frozen=True)
class TrainingSet:
    """Training examples, deduplicated into weighted rows and checkpointed.

    Many sessions have identical features, so each solver pass reads far fewer rows than there are
    examples. To support holdout splits, examples are bucketed by a hash of their ``keys`` before
    deduplication. Folds and validation sets consist of whole buckets, so duplicates of an example
    never leak across a split. Splits reuse the feature vectors cached by their parent set,
    ``whole``, and ``side_by_side`` is the number of splits that are fitted concurrently.
    """

    encoder: InputEncoder
    table: DataFrame
    labels_by_lot: Mapping[int, Moments]
    side_by_side: int = 1
    whole: TrainingSet | None = field(default=None, repr=False, compare=False)
    _derived: dict[Hashable, Any] = field(default_factory=dict, init=False, repr=False)
    _lock: threading.RLock = field(
        default_factory=threading.RLock, init=False, repr=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Features,
        label_col: str | None = None,
        keys: Sequence[str] = (),
        seed: int = SEED,
    ) -> TrainingSet:
        """Build a training set. Without ``keys`` it has a single bucket and cannot be split."""
        require_columns(
            df, [*keys, *features.names, *([label_col] if label_col else [])]
        )
        bucket = floor(uniform_draw("lot", keys, seed) * SPLIT_BUCKETS).alias(
            _BUCKET_COL
        )
        target = (
            (col(label_col) if label_col else lit(0)).cast("double").alias(LABEL_COL)
        )
        deduped_df = df.groupBy(*features.names, target, bucket).agg(
            count("*").alias(WEIGHT_COL)
        )
        table = materialize(deduped_df)
        weighted_df = (
            table.withColumn(label_col, col(LABEL_COL)) if label_col else table
        )
        encoder, moments_by_bucket = run_concurrently(
            df.sparkSession,
            lambda: InputEncoder.learn(weighted_df, features, label_col, WEIGHT_COL),
            lambda: _label_moments_by_bucket(table),
        )
        if not moments_by_bucket:
            raise ValueError("There are no examples to train on")
        return cls(encoder, table, moments_by_bucket)

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def labels(self) -> Moments:
        return Moments.pooled(self.labels_by_lot.values())

    @property
    def size(self) -> int:
        """The number of examples."""
        return self.labels.count

    @property
    def is_large(self) -> bool:
        """Whether one row per example is too expensive. Folds use their parent set's size."""
        return (self.whole or self).size > MAX_SINGLE_EXAMPLES

    def hold_out(self, fold: int, num_folds: int) -> tuple[TrainingSet, TrainingSet]:
        """Return the (train, test) split for one of ``num_folds`` roughly equal random folds."""
        buckets = sorted(self.labels_by_lot)
        if len(buckets) < 2:
            raise ValueError("There are too few examples to hold some out")
        test_buckets = buckets[fold::num_folds]
        splits = set(buckets).difference(test_buckets), test_buckets
        return self._once(
            ("held out", fold, num_folds),
            lambda: tuple(self._of_lots(split, num_folds) for split in splits),
        )

    def folds(self, num_folds: int) -> list[tuple[TrainingSet, TrainingSet]]:
        """Return the (train, test) split for each fold."""
        if len(self.labels_by_lot) < num_folds:
            raise ValueError(f"There are too few examples for {num_folds} folds")
        return [self.hold_out(fold, num_folds) for fold in range(num_folds)]

    def _of_lots(self, buckets: Collection[int], parallelism: int) -> TrainingSet:
        subset_df = self.table.filter(col(_BUCKET_COL).isin(sorted(buckets)))
        moments_by_bucket = {bucket: self.labels_by_lot[bucket] for bucket in buckets}
        return TrainingSet(
            self.encoder, subset_df, moments_by_bucket, parallelism, self._source
        )

    def keeping(self, feature_names: Collection[str]) -> TrainingSet:
        """Select a subset of the features and merge the rows that become duplicates."""
        features = self.encoder.features.keeping(feature_names)
        merged_df = self.table.groupBy(*features.names, LABEL_COL, _BUCKET_COL).agg(
            F.sum(WEIGHT_COL).alias(WEIGHT_COL)
        )
        encoder = replace(self.encoder, features=features)
        return TrainingSet(encoder, materialize(merged_df), self.labels_by_lot)

    def vectors(self, layout: CategoryEncoding) -> DataFrame:
        """Return the encoded rows as ``VECTOR_COL``, ``LABEL_COL`` and ``WEIGHT_COL``."""
        return self.encoder.with_vectors(self.table, layout).select(
            VECTOR_COL, LABEL_COL, WEIGHT_COL
        )

    def distinct_vectors(self, layout: CategoryEncoding) -> DataFrame:
        """Deduplicate vectors across buckets, for iterative solvers that rely only on weights."""
        return materialize(
            replace(self, table=self._merged_across_lots()).vectors(layout)
        )

    def example_vectors(self) -> DataFrame:
        """Return one row per example, since MLlib's random forest bootstraps by row."""

        def expand(source: TrainingSet) -> DataFrame:
            num_tasks = get_task_count(self.spark, source.size)
            expanded_df = repeat_rows(
                source._stored_vectors(CategoryEncoding.EFFECTS),
                col(WEIGHT_COL),
                num_tasks,
            )
            return expanded_df.drop(WEIGHT_COL)

        examples_df = self._share_of("example vectors", expand).drop(_BUCKET_COL)
        return examples_df.coalesce(
            get_task_count(self.spark, self.size, self.side_by_side)
        )

    def evenly_weighted_vectors(self) -> DataFrame:
        """Return weighted vectors for trees, splitting rows so that none exceeds the mean weight.

        MLlib picks split thresholds from a sample of rows, which could miss a row that represents
        most of the examples. Splitting at most doubles the row count.
        """
        row_count = self.table.count()
        num_copies = ceil(col(WEIGHT_COL) / math.ceil(self.size / row_count))
        num_tasks = get_task_count(
            self.spark, min(2 * row_count, self.size), self.side_by_side
        )
        expanded_df = repeat_rows(
            self._stored_vectors(CategoryEncoding.EFFECTS), num_copies, num_tasks
        )
        return materialize(
            expanded_df.select(
                VECTOR_COL, LABEL_COL, (col(WEIGHT_COL) / num_copies).alias(WEIGHT_COL)
            )
        )

    def binned_examples(self) -> BinnedExamples:
        """Bin the examples for random forests, using bin edges shared by all folds."""
        return self._once("binned", lambda: self._in_forest_bins(lit(0)))

    def binned_folds(self, num_folds: int) -> BinnedExamples:
        """Like ``binned_examples``, but aggregate each of the ``num_folds`` folds separately."""
        test_sets = enumerate(test for _, test in self.folds(num_folds))
        fold_by_bucket = {
            bucket: fold for fold, test in test_sets for bucket in test.labels_by_lot
        }
        fold_lookup = lit(
            [fold_by_bucket.get(bucket) for bucket in range(SPLIT_BUCKETS)]
        )
        return self._in_forest_bins(get(fold_lookup, col(_BUCKET_COL).cast("int")))

    def _in_forest_bins(self, fold: Column) -> BinnedExamples:
        source = self._source
        feature_names = self.encoder.features.names
        vectors_df = source._stored_vectors(CategoryEncoding.EFFECTS)
        edges = source._once(
            "forest edges",
            lambda: compute_bin_edges(vectors_df, WEIGHT_COL, feature_names),
        )
        binned_df = self._stored_vectors(CategoryEncoding.EFFECTS).withColumn(
            "bins", binned([*edges.values()])
        )
        columns = {"copies": col(WEIGHT_COL), "label": col(LABEL_COL), "fold": fold}
        return BinnedExamples.of(binned_df.withColumns(columns), edges)

    def bin_edges(self) -> list[list[float]]:
        """Return each feature's candidate split thresholds for boosted trees."""
        vectors_df = self._stored_vectors(CategoryEncoding.EFFECTS)
        num_features = self.encoder.width(CategoryEncoding.EFFECTS)
        return self._once("bin edges", lambda: bin_edges(vectors_df, num_features))

    def residuals(self, train: TrainingSet) -> Residuals:
        """Return residuals from the mean label of ``train``, aggregated using its bin edges."""

        def aggregate_residuals() -> Residuals:
            edges = train.bin_edges()
            weight = col(WEIGHT_COL)
            binned_df = self._stored_vectors(CategoryEncoding.EFFECTS).withColumn(
                "bins", binned(edges)
            )
            cells_df = binned_df.groupBy("bins").agg(
                F.sum(weight), F.sum(weight * col(LABEL_COL))
            )
            return Residuals(
                materialize(cells_df), train.labels.mean, self.side_by_side
            )

        return self._once(
            ("residuals", *sorted(train.labels_by_lot)), aggregate_residuals
        )

    @property
    def _source(self) -> TrainingSet:
        """The parent set if it uses the same encoder, otherwise this set."""
        return self.whole if self.whole and self.whole.encoder is self.encoder else self

    def _stored_vectors(self, layout: CategoryEncoding) -> DataFrame:
        def encode(source: TrainingSet) -> DataFrame:
            encoded_df = source.encoder.with_vectors(source.table, layout)
            return encoded_df.select(VECTOR_COL, LABEL_COL, WEIGHT_COL, _BUCKET_COL)

        return self._share_of(layout, encode)

    def _share_of(
        self, cache_key: Hashable, compute: Callable[[TrainingSet], DataFrame]
    ) -> DataFrame:
        """Materialize a DataFrame once for all folds and filter it to this set's buckets."""
        source = self._source
        shared_df = source._once(cache_key, lambda: materialize(compute(source)))
        if source is self:
            return shared_df
        return self._once(
            cache_key,
            lambda: shared_df.filter(col(_BUCKET_COL).isin(sorted(self.labels_by_lot))),
        )

    def _once(self, cache_key: Hashable, compute: Callable[[], Derived]) -> Derived:
        """Compute and cache a value. Concurrent fits block until the first has computed it."""
        with self._lock:
            if cache_key not in self._derived:
                self._derived[cache_key] = compute()
            return self._derived[cache_key]

    def _merged_across_lots(self) -> DataFrame:
        feature_names = self.encoder.features.names
        return self.table.groupBy(*feature_names, LABEL_COL).agg(
            F.sum(WEIGHT_COL).alias(WEIGHT_COL)
        )

    def mean_squared_error(self, predictor: Predictor) -> float:
        """Compute a regressor's mean squared error on this set."""
        if predictor.encoder is self.encoder and isinstance(
            predictor.model, RandomForest
        ):
            return self.binned_examples().mean_squared_error(predictor.model)
        squared_error = col(WEIGHT_COL) * (col(LABEL_COL) - col("score")) ** 2
        if predictor.encoder is self.encoder:
            scored_df = predictor.score_vectors(
                self._stored_vectors(predictor.layout), "score"
            )
        else:
            scored_df = predictor.score(self.table)
        return scored_df.agg(F.sum(squared_error)).first()[0] / self.size

    def boosted_errors(self, models: Sequence[BoostedTrees]) -> list[float]:
        """Compute every model's MSE in a single pass. The models must use this set's encoder."""
        scores = {f"_score_{i}": model.prediction() for i, model in enumerate(models)}
        squared_error_sums = [
            F.sum(col(WEIGHT_COL) * (col(LABEL_COL) - col(name)) ** 2)
            for name in scores
        ]
        scored_df = self._stored_vectors(CategoryEncoding.EFFECTS).withColumns(scores)
        return [
            total / self.size for total in scored_df.agg(*squared_error_sums).first()
        ]


def mllib_tree_params(max_depth: int, min_leaf: int = 1) -> dict[str, float]:
    """Return MLlib tree params for a maximum depth and a minimum number of examples per leaf."""
    return {
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
        "minInfoGain": _MIN_INFO_GAIN,
    }


def _label_moments_by_bucket(df: DataFrame) -> dict[int, Moments]:
    weight = col(WEIGHT_COL)
    label = col(LABEL_COL)
    mean = F.sum(weight * label) / F.sum(weight)
    variance = greatest(
        F.sum(weight * label * label) / F.sum(weight) - mean * mean, lit(0.0)
    )
    stats_df = df.groupBy(_BUCKET_COL).agg(
        F.sum(weight), mean, variance, F.min(label), F.max(label)
    )
    return {bucket: Moments(*stats) for bucket, *stats in stats_df.collect()}


class Learner(Protocol):
    """A learning algorithm and its hyperparameters."""

    def fit(self, training: TrainingSet) -> Predictor: ...


def fit_all(
    learners: Mapping[str, Learner], training: TrainingSet
) -> dict[str, Predictor]:
    """Fit several models concurrently."""
    predictors = map_concurrently(
        training.spark, lambda learner: learner.fit(training), learners.values()
    )
    return dict(zip(learners, predictors, strict=True))
