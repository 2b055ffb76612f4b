"""NumPy routines for random forest tasks: bootstrap sampling, histograms and split finding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from visitloom.models.trees import BINS, MIN_GAIN_PER_EXAMPLE, NO_CHILD, Cells, Tree

# A leaf that may still be split. Arrays of leaves are sorted by tree.
LEAF_DTYPE = np.dtype(
    [("node", int), ("tree", int), ("depth", int), ("examples", float)]
)


class TreeParams(NamedTuple):
    """Tree hyperparameters: maximum depth, minimum leaf size and features sampled per split."""

    depth: int
    min_leaf: int
    features: int


def draw_bootstrap(copies: np.ndarray, trees: int, seed: Sequence[int]) -> np.ndarray:
    """Return bootstrap counts by [tree, row], equivalent to summing one Poisson(1) draw per copy."""
    sample_counts = np.random.default_rng(seed).poisson(copies, (trees, len(copies)))
    return sample_counts.astype(np.min_scalar_type(sample_counts.max(initial=0)))


class BaggedBlock(NamedTuple):
    """A block's ``bins``, ``labels`` and bootstrap counts (``draws``, indexed by [tree, row])."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    def histograms(self, nodes: Tree, leaves: np.ndarray) -> np.ndarray:
        """Return counts and label sums, indexed by [feature, statistic, leaf, bin]."""
        tree_histograms = [
            np.array(list(cells.by_feature(row_to_leaf, len(leaf_range))), float)
            for leaf_range, cells, row_to_leaf in self._placed(nodes, leaves)
        ]
        return np.concatenate(tree_histograms, axis=2)

    def by_leaf(self, nodes: Tree, leaves: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Yield each leaf's sampled rows as cells, keyed by the leaf's index in ``leaves``."""
        for leaf_range, cells, row_to_leaf in self._placed(nodes, leaves):
            groups = np.split(
                np.argsort(row_to_leaf, kind="stable"),
                np.bincount(row_to_leaf).cumsum(),
            )
            yield from (
                (leaf_idx, tuple(cells.take(rows)))
                for leaf_idx, rows in zip(leaf_range, groups)
                if len(rows)
            )

    def _placed(
        self, nodes: Tree, leaves: np.ndarray
    ) -> Iterator[tuple[range, Cells, np.ndarray]]:
        """Yield each tree's index range in ``leaves``, their cells and each cell's offset in it."""
        node_to_leaf = np.full(len(nodes.values), -1)
        tree_spans = np.unique(leaves["tree"], return_index=True, return_counts=True)
        for tree, start, num_leaves in zip(*tree_spans):
            node_to_leaf[leaves["node"][start : start + num_leaves]] = np.arange(
                num_leaves
            )
            row_to_leaf = node_to_leaf[nodes.leaves_of(self.bins, tree)]
            rows = np.flatnonzero((row_to_leaf >= 0) & (self.draws[tree] > 0))
            counts = self.draws[tree][rows].astype(float)
            cells = Cells(
                self.bins.T.take(rows, axis=1).T, counts, counts * self.labels[rows]
            )
            yield range(start, start + num_leaves), cells, row_to_leaf[rows]


class ForestBuilder:
    """Builds trees level by level in a shared ``nodes`` table. Node n is the root of tree n."""

    def __init__(
        self, trees: int, width: int, params: TreeParams, seed: Sequence[int]
    ) -> None:
        self.nodes = Tree(*_make_leaf_nodes(np.zeros(trees)))
        self.gains = np.zeros((trees, width))
        self._rules = params
        self._chance = np.random.default_rng(seed)

    def roots(self, depth: int = 0) -> np.ndarray:
        return np.array(
            [(tree, tree, depth, np.inf) for tree in range(len(self.gains))], LEAF_DTYPE
        )

    def columns(self) -> tuple[np.ndarray, ...]:
        return (
            self.nodes.values,
            self.nodes.features,
            self.nodes.edges,
            self.nodes.children,
        )

    def split(
        self, leaves: np.ndarray, feature_histograms: Iterable[Sequence[np.ndarray]]
    ) -> np.ndarray:
        """Apply each leaf's highest-gain split and return the children that can be split further."""
        num_leaves, params = len(leaves), self._rules
        feature_mask = (
            self._chance.random((num_leaves, self.gains.shape[1])).argsort()
            < params.features
        )
        gains = np.zeros(num_leaves)
        best_histograms = np.zeros((2, num_leaves, BINS))
        features, edges = np.zeros((2, num_leaves), int)
        for feature, (counts, sums) in enumerate(feature_histograms):
            leaf_idx, edge, gain = _find_best_splits(counts, sums, params.min_leaf)
            is_better = (gain > gains[leaf_idx]) & feature_mask[leaf_idx, feature]
            leaf_idx = leaf_idx[is_better]
            gains[leaf_idx], features[leaf_idx], edges[leaf_idx] = (
                gain[is_better],
                feature,
                edge[is_better],
            )
            best_histograms[0, leaf_idx], best_histograms[1, leaf_idx] = (
                counts[leaf_idx],
                sums[leaf_idx],
            )
        self.nodes.values[leaves["node"]] = sums.sum(axis=1) / counts.sum(axis=1).clip(
            1
        )

        leaf_idx = np.flatnonzero(gains)
        parents = leaves[leaf_idx]
        children = leaves[leaf_idx].repeat(2)
        right_mask = np.arange(BINS) > edges[leaf_idx, None]
        child_stats = [
            (best_histograms[:, leaf_idx] * mask).sum(axis=2)
            for mask in (~right_mask, right_mask)
        ]
        counts, sums = np.stack(child_stats, axis=2).reshape(2, len(children))
        children["node"] = len(self.nodes.values) + np.arange(len(children))
        children["depth"] += 1
        children["examples"] = counts
        self._point(
            parents["node"], features[leaf_idx], edges[leaf_idx], children["node"][::2]
        )
        self._extend([_make_leaf_nodes(sums / counts)])
        np.add.at(self.gains, (parents["tree"], features[leaf_idx]), gains[leaf_idx])
        return children[
            (children["depth"] < params.depth) & (counts >= 2 * params.min_leaf)
        ]

    def graft(self, leaves: np.ndarray, subtrees: Iterable[tuple]) -> None:
        """Attach each subtree built by ``grow_subtree`` at its corresponding leaf."""
        node_chunks, offset = [], len(self.nodes.values)
        for leaf, (gains, values, features, edges, children) in zip(
            leaves, subtrees, strict=True
        ):
            children = np.where(children == NO_CHILD, children, children + offset)
            self._point(leaf["node"], features[0], edges[0], children[0])
            self.gains[leaf["tree"]] += gains
            node_chunks.append((values, features, edges, children))
            offset += len(values)
        self._extend(node_chunks)

    def _point(self, parents: np.ndarray, *split_fields: np.ndarray) -> None:
        for column, values in zip(self.columns()[1:], split_fields, strict=True):
            column[parents] = values

    def _extend(self, node_chunks: Sequence[tuple]) -> None:
        self.nodes = Tree(*map(np.concatenate, zip(self.columns(), *node_chunks)))


def grow_subtree(
    cells: Cells, depth: int, params: TreeParams, seed: Sequence[int]
) -> tuple:
    """Grow a leaf's full subtree from all its cells, and return the gains and node columns."""
    builder = ForestBuilder(1, cells.bins.shape[1], params, seed)
    leaves = builder.roots(depth)
    row_to_leaf = np.zeros(len(cells.bins), int)
    while len(leaves):
        node_ids = leaves["node"][row_to_leaf]
        leaves = builder.split(leaves, cells.by_feature(row_to_leaf, len(leaves)))
        _, features, edges, children = builder.columns()
        node_to_leaf = np.full(len(children), -1)
        node_to_leaf[leaves["node"]] = np.arange(len(leaves))
        row_to_leaf = node_to_leaf[
            children[node_ids]
            + (
                cells.bins[np.arange(len(node_ids)), features[node_ids]]
                > edges[node_ids]
            )
        ]
        active_rows = np.flatnonzero(
            (children[node_ids] != NO_CHILD) & (row_to_leaf >= 0)
        )
        cells = cells.take(active_rows)
        row_to_leaf = row_to_leaf[active_rows]
    return builder.gains[0], *builder.columns()


def predict_forest(nodes: Tree, trees: int, bins: np.ndarray) -> np.ndarray:
    bins = np.asfortranarray(bins)
    return sum(nodes.predict(bins, root) for root in range(trees)) / trees


def _make_leaf_nodes(values: np.ndarray) -> tuple[np.ndarray, ...]:
    zeros = np.zeros(len(values), np.int32)
    return values, zeros.astype(np.int16), zeros.astype(np.int8), zeros + NO_CHILD


def _find_best_splits(
    counts: np.ndarray, sums: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Return the leaves that can be split on one feature, with the best edge and gain for each.

    Histograms of deep leaves are sparse, so only non-empty bins are scanned.
    """
    non_empty_bins = np.flatnonzero(counts > 0)
    leaf_idx = non_empty_bins // BINS
    counts = counts.ravel()[non_empty_bins]
    sums = sums.ravel()[non_empty_bins]
    bins_per_leaf = np.bincount(leaf_idx)
    leaf_size = np.bincount(leaf_idx, counts)[leaf_idx]
    leaf_start = (bins_per_leaf.cumsum() - bins_per_leaf)[leaf_idx]
    # Centre the sums on the leaf mean so that rounding error does not carry over between leaves.
    centred_sums = sums - counts * (np.bincount(leaf_idx, sums)[leaf_idx] / leaf_size)

    def cumsum_by_leaf(values: np.ndarray) -> np.ndarray:
        cumulative = values.cumsum()
        return cumulative - (cumulative - values)[leaf_start]

    left_size = cumsum_by_leaf(counts)
    gains = (
        cumsum_by_leaf(centred_sums) ** 2
        * leaf_size
        / (left_size * (leaf_size - left_size)).clip(1)
    )
    gains *= np.minimum(left_size, leaf_size - left_size) >= min_leaf
    best_gains = np.zeros(len(bins_per_leaf))
    np.maximum.at(best_gains, leaf_idx, gains)
    best_idx = np.flatnonzero(
        (gains == best_gains[leaf_idx]) & (gains > MIN_GAIN_PER_EXAMPLE * leaf_size)
    )
    best_idx = best_idx[np.diff(leaf_idx[best_idx], prepend=-1) > 0]
    return leaf_idx[best_idx], non_empty_bins[best_idx] % BINS, gains[best_idx]
