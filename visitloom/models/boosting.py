"""Gradient boosting with squared-error loss and a constant learning rate, starting from the mean.

MLlib's boosting gives its first tree full weight, has no leaf limit and cannot warm-start, so the
boosting loop is implemented here. Spark bins the features and aggregates the examples into cells;
each level of each tree then takes one pass that sums the histograms of all cells. Fits that differ
only in their hyperparameters share these passes.
"""

from __future__ import annotations

import copy
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, percentile_approx, posexplode

from visitloom.models import trees
from visitloom.models.inputs import VECTOR_COL
from visitloom.models.trees import (
    BINS,
    Cells,
    TreeLimits,
    HistogramRequests,
    Tree,
    grow_trees,
    to_bins,
)
from visitloom.runtime import get_tasks_per_fit

# Pickle the task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(trees)

# Up to this many cells are no larger than the histograms returned by a single pass, so they are
# collected to the driver once instead. The resulting trees are the same either way.
MAX_FETCHED_CELLS = 2**15

_TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class BoostedTrees:
    """Predicts the label as ``mean`` plus the sum of the tree outputs for the binned features."""

    edges: Sequence[Sequence[float]]
    mean: float
    trees: Sequence[Tree]

    def prediction(self) -> Column:
        """Return the prediction for each row's feature vector."""
        mean, fitted_trees = self.mean, self.trees
        return self._from_bins(
            lambda bins: pa.array(
                sum((t.predict(bins) for t in fitted_trees), np.full(len(bins), mean))
            ),
            "double",
        )

    def leaves(self) -> Column:
        """Return the leaf index in each tree for each row's feature vector."""
        fitted_trees = self.trees
        return self._from_bins(
            lambda bins: pa.array(
                list(np.column_stack([t.leaves_of(bins) for t in fitted_trees]))
            ),
            "array<long>",
        )

    def as_note(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_note(cls, data: dict[str, Any]) -> BoostedTrees:
        return cls(
            data["edges"], data["mean"], [Tree(**tree) for tree in data["trees"]]
        )

    def _from_bins(
        self, result: Callable[[np.ndarray], pa.Array], result_type: str
    ) -> Column:
        edges = self.edges

        @arrow_udf(result_type)
        def apply_trees(vectors: pa.Array) -> pa.Array:
            return result(
                to_bins(vectors.flatten().to_numpy().reshape(-1, len(edges)), edges)
            )

        return apply_trees(vector_to_array(VECTOR_COL))


def bin_edges(vectors: DataFrame, width: int) -> list[list[float]]:
    """Compute each feature's upper bin edges as quantiles of its distinct values.

    A feature with at most ``BINS`` distinct values gets one bin per value, regardless of frequency.
    """
    values_df = vectors.select(
        posexplode(vector_to_array(VECTOR_COL)).alias("entry", "value")
    )
    quantiles = percentile_approx("value", [i / BINS for i in range(1, BINS)])
    quantiles_by_feature = dict(
        values_df.distinct().groupBy("entry").agg(quantiles).collect()
    )
    return [sorted(set(quantiles_by_feature[feature])) for feature in range(width)]


def binned(edges: Sequence[Sequence[float]]) -> Column:
    """Encode each row's feature vector as bin indices, one byte per feature."""

    @arrow_udf("binary")
    def bins(vectors: pa.Array) -> pa.Array:
        rows = to_bins(vectors.flatten().to_numpy().reshape(-1, len(edges)), edges)
        packed = pa.Array.from_buffers(
            pa.binary(len(edges)), len(rows), [None, pa.py_buffer(rows)]
        )
        return packed.cast(pa.binary())

    return bins(vector_to_array(VECTOR_COL))


class Residuals:
    """Tracks the residuals of cells (``bins, count, label sum``) across boosting rounds.

    Each block maps the id of every active fit to its cells, which differ only in their residual
    sums. ``parallelism`` is the number of ``Residuals`` datasets processed concurrently.
    """

    def __init__(self, cells: DataFrame, mean: float, parallelism: int = 1) -> None:
        def to_block(rows: Iterator[Row]) -> Iterator[dict[int, Cells]]:
            if columns := list(zip(*rows)):
                bins = columns[0]
                counts = np.array(columns[1], float)
                sums = np.array(columns[2])
                matrix = np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), -1)
                yield {
                    0: Cells(np.asfortranarray(matrix), counts, sums - counts * mean)
                }

        self._fits = [0]
        self._fetched = self._blocks = self._source = None
        n_cells = cells.count()
        if n_cells <= MAX_FETCHED_CELLS:
            (self._fetched,) = to_block(sorted(cells.collect()))
        else:
            n_partitions = get_tasks_per_fit(cells.sparkSession, n_cells, parallelism)
            partitioned_df = cells.repartition(n_partitions, cells.columns[0])
            self._blocks = _persist_blocks(
                partitioned_df.rdd.mapPartitions(to_block), checkpoint=True
            )

    def for_fits(self, count: int) -> Residuals:
        """Initialize ``count`` fits with the same starting residuals."""
        fit_ids = list(range(count))
        return self._changed(fit_ids, lambda block: dict.fromkeys(fit_ids, block[0]))

    def total(self, map_func: Callable[[dict[int, Cells]], np.ndarray]) -> np.ndarray:
        """Apply ``map_func`` to each block of cells and sum the results."""
        if self._blocks is None:
            return map_func(self._fetched)
        return self._blocks.map(map_func).treeReduce(operator.add)

    def squared_means(self) -> dict[int, float]:
        """Return the part of each fit's residual sum of squares that trees can reduce."""
        totals = self.total(
            lambda block: np.array(
                [(cells.sums**2 / cells.counts).sum() for cells in block.values()]
            )
        )
        return dict(zip(self._fits, totals.tolist(), strict=True))

    def next_trees(
        self, fits: Mapping[int, tuple[TreeLimits, float]]
    ) -> dict[int, Tree]:
        def compute_histograms(requests: HistogramRequests) -> np.ndarray:
            return self.total(
                lambda block: np.concatenate(
                    [
                        block[fit_id].histograms(*request)
                        for fit_id, request in requests.items()
                    ]
                )
            )

        return grow_trees(compute_histograms, fits)

    def _changed(self, fit_ids: list[int], change: Callable[[dict], dict]) -> Residuals:
        updated = copy.copy(self)
        updated._fits = fit_ids
        if self._blocks is None:
            updated._fetched = change(self._fetched)
        else:
            updated._blocks = self._blocks.map(change)
        return updated

    def after(self, new_trees: Mapping[int, Tree], number: int) -> Residuals:
        """Return the residuals after round ``number`` (1-based), dropping fits with no new tree."""
        updated = self._changed(
            list(new_trees),
            lambda block: {
                fit_id: block[fit_id].after(tree) for fit_id, tree in new_trees.items()
            },
        )
        if self._blocks is None:
            return updated
        updated._blocks = _persist_blocks(
            updated._blocks, checkpoint=number % _TREES_PER_CHECKPOINT == 0
        )
        # A pass has already materialized the current blocks, so their parent can be unpersisted.
        if number > 2:
            self._source.unpersist()
        updated._source = self._blocks
        return updated


def _persist_blocks(blocks: RDD, checkpoint: bool) -> RDD:
    """Persist and optionally checkpoint the blocks.

    Using an RDD avoids query planning overhead on each of hundreds of short passes.
    """
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        blocks.checkpoint()
    return blocks
