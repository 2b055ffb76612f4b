"""Histogram-based regression trees with leaf-wise growth. MLlib only grows trees level-wise.

Examples are pre-aggregated into cells: one per combination of feature bins, with a count and a
label sum. Growing a tree only requires sums over cells, so the cells can be distributed across any
number of machines.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

BINS = 32

# Rounding error gives even a constant residual a tiny gain, so trees would otherwise keep splitting.
MIN_GAIN_PER_EXAMPLE = 1e-12
NO_CHILD = -1

# A node with at least this many rows is faster to partition on its own than batched with others.
_CROWD = 512


class Cells(NamedTuple):
    """Aggregated examples: a row of ``bins``, an example count and a residual sum per cell."""

    bins: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def after(self, tree: Tree) -> Cells:
        """Return the cells with the tree's predictions subtracted from their residuals."""
        return self._replace(sums=self.sums - self.counts * tree.predict(self.bins))

    def take(self, indices: np.ndarray) -> Cells:
        return Cells(
            self.bins.T.take(indices, axis=1).T,
            self.counts[indices],
            self.sums[indices],
        )

    def by_feature(self, slots: np.ndarray, size: int) -> Iterator[list[np.ndarray]]:
        """Yield counts and sums by [slot, bin] per feature. Each cell has one of ``size`` slots."""
        offsets = slots * BINS
        stats = (self.counts, self.sums)
        for feature_bins in self.bins.T:
            flat_indices = offsets + feature_bins
            yield [
                np.bincount(flat_indices, stat, size * BINS).reshape(size, BINS)
                for stat in stats
            ]

    def histograms(self, tree: Tree, leaves: Sequence[int]) -> np.ndarray:
        """Return counts and residual sums for ``leaves``, by [leaf, statistic, feature, bin]."""
        node_slots = np.full(len(tree.values), -1)
        node_slots[list(leaves)] = range(len(leaves))
        cell_slots = node_slots[tree.leaves_of(self.bins)]
        selected = np.flatnonzero(cell_slots >= 0)
        totals = self.take(selected).by_feature(cell_slots[selected], len(leaves))
        return np.array(list(totals), float).transpose(2, 1, 0, 3)


class TreeLimits(NamedTuple):
    """Maximum depth and leaf count, and minimum examples per split node and per leaf."""

    depth: float
    leaves: float
    min_split: int
    min_leaf: int


@dataclass
class Tree:
    """A binary tree stored as parallel lists, with the root at index 0.

    ``children`` holds each node's left child, and the right child is at the next index. Rows whose
    bin is greater than the node's edge go right.
    """

    values: list[float] = field(default_factory=lambda: [0.0])
    features: list[int] = field(default_factory=lambda: [0])
    edges: list[int] = field(default_factory=lambda: [0])
    children: list[int] = field(default_factory=lambda: [NO_CHILD])

    @property
    def leaves(self) -> int:
        return self.children.count(NO_CHILD)

    def depth(self, node: int = 0) -> int:
        left = self.children[node]
        return (
            0 if left == NO_CHILD else 1 + max(self.depth(left), self.depth(left + 1))
        )

    def leaves_of(self, bins: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the leaf index for each row of ``bins``."""
        features, edges, children = map(
            np.asarray, (self.features, self.edges, self.children)
        )
        nodes = np.empty(len(bins), np.int64)
        stack = [(root, np.arange(len(bins)))]
        deferred = [np.arange(0)]
        while stack:
            node, rows = stack.pop()
            left = int(children[node])
            if left == NO_CHILD:
                nodes[rows] = node
            elif len(rows) < _CROWD:
                nodes[rows] = node
                deferred.append(rows)
            else:
                goes_right = bins[:, features[node]][rows] > int(edges[node])
                stack += (left, rows.compress(~goes_right)), (
                    left + 1,
                    rows.compress(goes_right),
                )
        active = np.concatenate(deferred)
        while len(active := active[children[nodes[active]] != NO_CHILD]):
            current = nodes[active]
            nodes[active] = children[current] + (
                bins[active, features[current]] > edges[current]
            )
        return nodes

    def predict(self, bins: np.ndarray, root: int = 0) -> np.ndarray:
        return np.asarray(self.values)[self.leaves_of(bins, root)]

    def divide(
        self, leaf: int, feature: int, edge: int, values: Sequence[float]
    ) -> int:
        """Split a leaf into two children with these values and return the left child's index."""
        left = len(self.values)
        self.features[leaf], self.edges[leaf], self.children[leaf] = feature, edge, left
        self.values += values
        self.features += [0, 0]
        self.edges += [0, 0]
        self.children += [NO_CHILD, NO_CHILD]
        return left


class _Split(NamedTuple):
    gain: float
    feature: int
    edge: int
    means: tuple[float, float]


def to_bins(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Bin an [example, feature] matrix. A value's bin is the number of edges below it."""
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, values.T, strict=True)
    ]
    return np.column_stack(bins).astype(np.uint8)


HistogramRequests = Mapping[int, tuple[Tree, Sequence[int]]]


def grow_trees(
    compute_histograms: Callable[[HistogramRequests], np.ndarray],
    fit_params: Mapping[int, tuple[TreeLimits, float]],
) -> dict[int, Tree]:
    """Grow one tree per (limits, learning rate) pair. Leaf values are means scaled by the rate.

    The leaf with the highest gain is split until a limit is reached. Computing histograms one leaf
    at a time would take a pass per leaf. Instead, each iteration rebuilds the trees from the splits
    found so far and evaluates the pending leaves of all trees in a single pass, until none remain.
    The number of passes is roughly the depth of the deepest tree.
    """
    splits: dict[int, dict[str, _Split | None]] = {fit_id: {} for fit_id in fit_params}
    trees, active_fits = {}, list(fit_params)
    while True:
        requests, paths = {}, []
        for fit_id in active_fits:
            trees[fit_id], pending_leaves = _grow_best_first(
                splits[fit_id], *fit_params[fit_id]
            )
            if pending_leaves:
                requests[fit_id] = trees[fit_id], list(pending_leaves.values())
                paths += [(fit_id, path) for path in pending_leaves]
        if not (active_fits := list(requests)):
            return trees
        for (fit_id, path), histogram in zip(
            paths, compute_histograms(requests), strict=True
        ):
            splits[fit_id][path] = _find_best_split(histogram, fit_params[fit_id][0])


def _grow_best_first(
    splits: dict[str, _Split | None], limits: TreeLimits, rate: float
) -> tuple[Tree, dict[str, int]]:
    """Build a tree from the known splits and return it with the leaves to evaluate, by path."""
    tree, pending_leaves, split_heap = Tree(), {}, []

    def enqueue_leaf(path: str, leaf: int) -> None:
        if len(path) < limits.depth and tree.leaves < limits.leaves:
            if path not in splits:
                pending_leaves[path] = leaf
            elif splits[path]:
                heapq.heappush(split_heap, (-splits[path].gain, path, leaf))

    enqueue_leaf("", 0)
    while split_heap and tree.leaves < limits.leaves:
        _, path, leaf = heapq.heappop(split_heap)
        _, feature, edge, means = splits[path]
        left = tree.divide(leaf, feature, edge, [rate * mean for mean in means])
        enqueue_leaf(path + "<", left)
        enqueue_leaf(path + ">", left + 1)
    return tree, pending_leaves


def _find_best_split(histogram: np.ndarray, limits: TreeLimits) -> _Split | None:
    """Return the split that most reduces squared error, or None if no split meets the limits."""
    left_counts, left_sums = histogram.cumsum(axis=2)
    count = left_counts[0, -1]
    right_counts = count - left_counts
    right_sums = left_sums[:, -1:] - left_sums
    left_means = left_sums / left_counts.clip(1)
    right_means = right_sums / right_counts.clip(1)
    gains = left_counts * right_counts / count * (left_means - right_means) ** 2
    gains[np.minimum(left_counts, right_counts) < limits.min_leaf] = 0
    best = divmod(int(gains.argmax()), BINS)
    if count < limits.min_split or gains[best] <= MIN_GAIN_PER_EXAMPLE * count:
        return None
    return _Split(
        float(gains[best]), *best, (float(left_means[best]), float(right_means[best]))
    )
