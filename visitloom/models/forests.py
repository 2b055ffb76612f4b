"""Random forests on large training sets.

MLlib's random forest needs one row per example and traverses every tree for each row on every
pass. Here examples with the same bins and label are aggregated into one row, whose bootstrap count
is the sum of theirs. Each tree level is built by a histogram aggregation pass. Deep trees have many
small leaves, so each such leaf's rows are instead shuffled to a single task, which grows the
remaining subtree locally (Panda et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    floor,
    lit,
    posexplode,
    struct,
    substring,
    when,
)

from visitloom.functions.draws import SEED
from visitloom.models import groves, trees
from visitloom.models.blocks import add_over, to_blocks
from visitloom.models.groves import (
    BaggedBlock,
    ForestBuilder,
    TreeParams,
    draw_bootstrap,
    grow_subtree,
    predict_forest,
)
from visitloom.models.inputs import VECTOR_COL
from visitloom.models.trees import BINS, Cells, Tree, to_bins
from visitloom.operators.ordering import with_running_totals
from visitloom.runtime import materialize, get_task_count

# Pickle these modules by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(groves)
cloudpickle.register_pickle_by_value(trees)

BinEdges = Mapping[str, Sequence[float]]

# Trees deeper than this can have too many leaves to collect histograms for on the driver.
MAX_SHALLOW_DEPTH = 10

# In such trees, a leaf is grown by a single task once it meets these depth and size thresholds.
_MIN_SUBTREE_DEPTH = 3
MAX_SUBTREE_EXAMPLES = 2**18

_HISTOGRAMS_PER_PASS = 2**14

# Bin edges are approximate, accurate to within one of this many quantile intervals.
_QUANTILE_POINTS = 1024

# Seed components that give each use of randomness an independent stream.
_BOOTSTRAP, _UPPER_SPLITS, _BRANCH_SPLITS = range(3)


@dataclass(frozen=True, eq=False)
class ForestTree:
    """A view of one tree in a forest, for inspecting individual predictions."""

    forest: RandomForest
    root: int

    def predict(self, vector: Vector) -> float:
        bins = to_bins(vector.toArray()[None], list(self.forest.edges.values()))
        return float(self.forest.nodes.predict(bins, self.root)[0])


@dataclass(frozen=True, eq=False)
class RandomForest:
    """A fitted forest that averages its trees' predictions. ``gains`` is indexed by [tree, feature]."""

    edges: BinEdges
    nodes: Tree
    gains: np.ndarray

    @property
    def trees(self) -> list[ForestTree]:
        return [ForestTree(self, root) for root in range(len(self.gains))]

    def prediction(self) -> Column:
        """Return a column with the prediction for each row's feature vector."""
        edges = list(self.edges.values())
        nodes = self.nodes
        num_trees = len(self.gains)

        @arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            bins = to_bins(vectors.flatten().to_numpy().reshape(-1, len(edges)), edges)
            return pa.array(predict_forest(nodes, num_trees, bins))

        return predict_batch(vector_to_array(VECTOR_COL))

    def importance_shares(self) -> dict[str, float]:
        """Return feature importances: normalised gains averaged over trees with at least one split."""
        gains = self.gains[self.gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        return dict(zip(self.edges, importances.tolist(), strict=True))

    def as_note(self) -> dict[str, Any]:
        return {"edges": self.edges, "gains": self.gains.tolist()}

    def save_nodes(self, spark: SparkSession, path: str) -> None:
        node_table = pa.table(
            {"node": np.arange(len(self.nodes.values)), **vars(self.nodes)}
        )
        nodes_df = spark.createDataFrame(node_table).coalesce(
            get_task_count(spark, len(node_table))
        )
        nodes_df.write.mode("overwrite").parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, note: dict[str, Any], nodes_path: str
    ) -> RandomForest:
        node_table = (
            spark.read.parquet(nodes_path)
            .toArrow()
            .sort_by("node")
            .drop_columns("node")
        )
        nodes = Tree(
            **{name: node_table[name].to_numpy() for name in node_table.column_names}
        )
        return cls(note["edges"], nodes, np.array(note["gains"]))


def compute_bin_edges(
    vectors: DataFrame, copies: str, features: Sequence[str]
) -> BinEdges:
    """Compute each feature's candidate split thresholds by approximate equal-frequency binning.

    As in MLlib, edges are midpoints between adjacent values, and a feature with at most ``BINS``
    distinct values gets one bin per value. For high-cardinality features, consecutive values
    between the same two quantile points are aggregated into one run before being collected.
    """
    values_df = vectors.select(
        copies, posexplode(vector_to_array(VECTOR_COL)).alias("entry", "value")
    )
    counts_df = materialize(
        values_df.groupBy("entry", "value").agg(F.sum(copies).alias("examples"))
    )
    distinct_df = counts_df.withColumn("rows", lit(1))
    cumulative_df = with_running_totals(
        distinct_df, ["entry"], ["value"], ["examples", "rows"]
    )
    rank_bounds = col("examples_so_far") - col("examples"), col("examples_so_far")
    quantiles = [
        floor(rank * _QUANTILE_POINTS / col("examples_in_all")) for rank in rank_bounds
    ]
    run_key = struct(
        *quantiles, when(col("rows_in_all") <= _QUANTILE_POINTS, col("value"))
    )
    summary = struct(F.min("value"), F.max("value"), F.sum("examples")).alias("summary")
    runs = (
        cumulative_df.groupBy("entry", run_key)
        .agg(summary)
        .select("entry", "summary")
        .collect()
    )
    return {
        name: _equal_frequency_edges(
            sorted(tuple(run) for entry, run in runs if entry == feature_idx)
        )
        for feature_idx, name in enumerate(features)
    }


def _equal_frequency_edges(runs: Sequence[tuple[float, float, int]]) -> list[float]:
    """Return bin edges between sorted runs of values, each given as (min, max, example count)."""
    bin_size = sum(count for *_, count in runs) / BINS
    cumulative_count = 0
    edges = []
    for (_, run_max, count), (next_min, _, next_count) in pairwise(runs):
        cumulative_count += count
        if len(runs) <= BINS or cumulative_count + next_count / 2 > bin_size * (
            len(edges) + 1
        ):
            edges.append((run_max + next_min) / 2)
    return edges


@dataclass(frozen=True)
class BinnedExamples:
    """Examples aggregated by bins, label and fold, as both a DataFrame and an RDD of blocks."""

    edges: BinEdges
    table: DataFrame
    blocks: RDD

    @classmethod
    def of(cls, df: DataFrame, edges: BinEdges) -> BinnedExamples:
        """Group rows by ``bins``, ``label`` and holdout ``fold``, summing their ``copies``."""
        aggregated_df = df.groupBy("bins", "label", "fold").agg(
            F.sum("copies").alias("copies")
        )
        examples_df = materialize(
            aggregated_df.select("copies", "bins", "label", "fold")
        )
        return cls(edges, examples_df, to_blocks(examples_df))

    def keeping(self, feature_names: Collection[str]) -> BinnedExamples:
        """Select the given features and re-aggregate the examples into fewer rows."""
        positions = {
            name: pos
            for pos, name in enumerate(self.edges, start=1)
            if name in feature_names
        }
        bins = concat(*[substring("bins", pos, 1) for pos in positions.values()])
        edges = {name: self.edges[name] for name in positions}
        return self.of(self.table.withColumn("bins", bins), edges)

    def folds(self, count: int) -> list[tuple[BinnedExamples, BinnedExamples]]:
        """Return the (train, test) split for each fold. All splits share the underlying blocks."""
        return [
            (self._side(fold, False), self._side(fold, True)) for fold in range(count)
        ]

    def _side(self, fold: int, is_test: bool) -> BinnedExamples:
        def filter_block(block: tuple) -> tuple:
            rows = np.flatnonzero((block[-1] == fold) == is_test)
            return tuple(column.take(rows, axis=0) for column in block)

        split_df = self.table.filter((col("fold") == fold) == is_test)
        return BinnedExamples(self.edges, split_df, self.blocks.map(filter_block))

    def grow_forest(self, count: int, params: TreeParams) -> RandomForest:
        """Grow ``count`` trees, each on its own bootstrap sample of the examples."""

        def bootstrap_block(block_with_id: tuple[tuple, int]) -> tuple:
            (copies, bins, labels, *_), block_id = block_with_id
            if not np.isfinite(labels).all():
                raise ValueError("Labels must be finite numbers")
            sample_counts = draw_bootstrap(copies, count, (SEED, _BOOTSTRAP, block_id))
            return np.asfortranarray(bins), labels, sample_counts

        builder = ForestBuilder(count, len(self.edges), params, (SEED, _UPPER_SPLITS))
        bagged_rdd = (
            self.blocks.zipWithUniqueId()
            .map(bootstrap_block)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            small_leaves = _grow_level_wise(builder, bagged_rdd, params)
            if len(small_leaves):
                builder.graft(
                    small_leaves,
                    _grow_subtrees(builder.nodes, bagged_rdd, small_leaves, params),
                )
        finally:
            bagged_rdd.unpersist()
        return RandomForest(self.edges, builder.nodes, builder.gains)

    def mean_squared_error(self, forest: RandomForest) -> float:
        """Return the MSE of ``forest`` on these examples. Both must use the same bin edges."""
        broadcast_nodes = self.blocks.context.broadcast(vars(forest.nodes))
        num_trees = len(forest.gains)

        def compute_error_totals(block: tuple) -> np.ndarray:
            copies, bins, labels, *_ = block
            errors = labels - predict_forest(
                Tree(**broadcast_nodes.value), num_trees, bins
            )
            return np.array([(copies * errors**2).sum(), copies.sum()])

        sum_squared_errors, num_examples = add_over(
            self.blocks, compute_error_totals
        ).tolist()
        broadcast_nodes.destroy()
        return sum_squared_errors / num_examples


def _grow_level_wise(
    builder: ForestBuilder, bagged_rdd: RDD, params: TreeParams
) -> np.ndarray:
    """Grow the trees level by level and return the leaves deferred to local subtree training."""
    batch_size = max(_HISTOGRAMS_PER_PASS // builder.gains.shape[1], 1)

    def split_leaves(batch: np.ndarray) -> np.ndarray:
        nodes = builder.nodes
        return builder.split(
            batch,
            add_over(
                bagged_rdd, lambda block: BaggedBlock(*block).histograms(nodes, batch)
            ),
        )

    leaves, deferred_leaves = builder.roots(), []
    while len(leaves):
        starts = range(0, len(leaves), batch_size)
        leaves = np.concatenate(
            [split_leaves(leaves[start : start + batch_size]) for start in starts]
        )
        should_defer = (leaves["depth"] >= _MIN_SUBTREE_DEPTH) & (
            params.depth > MAX_SHALLOW_DEPTH
        )
        should_defer &= leaves["examples"] <= MAX_SUBTREE_EXAMPLES
        deferred_leaves.append(leaves[should_defer])
        leaves = leaves[~should_defer]
    return np.sort(np.concatenate(deferred_leaves), order=["tree", "node"])


def _grow_subtrees(
    nodes: Tree, bagged_rdd: RDD, leaves: np.ndarray, params: TreeParams
) -> list[tuple]:
    """Shuffle the sampled rows by leaf and grow each leaf's subtree within a single task."""

    def build_subtree(group: tuple[int, Iterable[tuple]]) -> tuple[int, tuple]:
        leaf_idx, chunks = group
        sorted_chunks = [chunk for _, chunk in sorted(chunks, key=lambda pair: pair[0])]
        cells = Cells(*map(np.concatenate, zip(*sorted_chunks)))
        return leaf_idx, grow_subtree(
            cells, leaves["depth"][leaf_idx], params, (SEED, _BRANCH_SPLITS, leaf_idx)
        )

    def key_by_leaf(block_with_id: tuple[tuple, int]) -> Iterable[tuple]:
        block, block_id = block_with_id
        return (
            (leaf_idx, (block_id, chunk))
            for leaf_idx, chunk in BaggedBlock(*block).by_leaf(nodes, leaves)
        )

    num_partitions = min(
        len(leaves), math.ceil(leaves["examples"].sum() / MAX_SUBTREE_EXAMPLES)
    )
    subtrees_rdd = (
        bagged_rdd.zipWithUniqueId()
        .flatMap(key_by_leaf)
        .groupByKey(num_partitions)
        .map(build_subtree)
    )
    subtrees = {}
    # Collect partitions in batches to limit each job's result size.
    for partition_ids in batched(
        range(num_partitions), 2 * bagged_rdd.context.defaultParallelism
    ):
        subtrees.update(
            bagged_rdd.context.runJob(subtrees_rdd, list, list(partition_ids))
        )
    return [subtrees[leaf_idx] for leaf_idx in range(len(leaves))]
