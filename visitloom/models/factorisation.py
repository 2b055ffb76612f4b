"""Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008).

MLlib solves each item in a single task that receives the factors of all its buyers, so popular
items cause severe skew. Here visitors are hash-partitioned by ``band`` and items by ``shelf``.
Each visitor partition solves for its visitor factors and emits only the summed normal equations
for each item. The item partition combines these partial sums, solves for the item factors and
sends them back to the contributing partitions. A visitor has at most one row per catalogue item.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from visitloom.functions.draws import uniform_draw
from visitloom.runtime import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_BAND = 200_000
SUMS_PER_SHELF = 50_000

_PAIR_BATCH_SIZE = 4_096
_ITERATIONS_PER_CHECKPOINT = 5

# A message with a null id holds the Gram matrix of all the factors in its source partition.
_MESSAGE_SCHEMA = "band long, shelf long, id string, values array<double>"


@dataclass(frozen=True)
class Factorisation:
    """Implicit-feedback ALS estimator.

    ``confidence`` is the weight added per unit purchased. ``penalty`` is the L2 regularisation
    strength, applied once per visitor-item pair.
    """

    rank: int
    iterations: int
    confidence: float
    penalty: float

    def fit(self, pairs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit on (visitor, item, units) rows and return ``id, factors`` for visitors and items."""
        pairs_df = pairs_df.toDF("visitor", "item", "units")
        num_pairs, items = pairs_df.agg(
            count("*"), approx_count_distinct("item")
        ).first()
        visitor_partitions = max(math.ceil(num_pairs / PAIRS_PER_BAND), 1)
        item_partitions = max(
            math.ceil(min(num_pairs, items * visitor_partitions) / SUMS_PER_SHELF), 1
        )
        steps = _AlsSteps(
            self.rank,
            self.confidence,
            self.penalty,
            visitor_partitions,
            item_partitions,
        )
        bucketed_df = pairs_df.select(
            _lot("visitor", visitor_partitions, "band"),
            _lot("item", item_partitions, "shelf"),
            "*",
        )
        grouped_pairs = materialize(bucketed_df).groupBy("band")

        random_factors = [
            uniform_draw(f"factor {i}", ["item"]) - 0.5 for i in range(self.rank)
        ]
        routing_df = bucketed_df.select("band", "shelf", "item").distinct()
        initial_df = routing_df.withColumn(
            "values", array(*random_factors)
        ).withColumnRenamed("item", "id")
        item_messages_df = initial_df.groupBy("shelf").applyInArrow(
            lambda rows: steps.start(rows), _MESSAGE_SCHEMA
        )
        for iteration in range(1, self.iterations + 1):
            partial_sums_df = grouped_pairs.cogroup(
                item_messages_df.groupBy("band")
            ).applyInArrow(
                lambda band, messages: steps.sum_for_items(band, messages),
                _MESSAGE_SCHEMA,
            )
            item_messages_df = partial_sums_df.groupBy("shelf").applyInArrow(
                lambda messages: steps.solve_items(messages), _MESSAGE_SCHEMA
            )
            if (
                iteration % _ITERATIONS_PER_CHECKPOINT == 0
                or iteration == self.iterations
            ):
                item_messages_df = materialize(item_messages_df)

        visitors = grouped_pairs.cogroup(item_messages_df.groupBy("band")).applyInArrow(
            lambda band, messages: steps.solve_visitors(band, messages), _MESSAGE_SCHEMA
        )
        items = item_messages_df.filter(col("id").isNotNull()).dropDuplicates(["id"])
        factors = col("values").cast("array<float>").alias("factors")
        return visitors.select("id", factors), items.select("id", factors)


def _lot(key_col: str, num_partitions: int, name: str) -> Column:
    return pmod(xxhash64(key_col), lit(num_partitions)).alias(name)


@dataclass(frozen=True)
class _AlsSteps:
    """ALS steps that each process the messages of one visitor or item partition."""

    rank: int
    confidence: float
    penalty: float
    bands: int
    shelves: int

    def start(self, initial_factors: pa.Table) -> pa.Table:
        _, first_rows = np.unique(
            _numbered(initial_factors["id"])[1], return_index=True
        )
        return self._with_gram(
            initial_factors, _messages_to_matrix(initial_factors)[first_rows], "band"
        )

    def solve_visitors(self, band: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(band):
            return _build_messages(0, 0, [], np.empty((0, 1)))
        ids, _, factors = self._visitors(band, messages)
        return _build_messages(0, 0, ids, factors)

    def sum_for_items(self, band: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(band):
            return _build_messages(0, 0, [], np.empty((0, 1)))
        _, visitor_idx, factors = self._visitors(band, messages)
        item_idx = _numbered(band["item"])[1]
        partial_sums = np.concatenate(
            list(self._equations(item_idx, factors[visitor_idx], band["units"]))
        )
        item_rows = band.take(np.unique(item_idx, return_index=True)[1])
        out_messages = _build_messages(
            item_rows["band"], item_rows["shelf"], item_rows["item"], partial_sums
        )
        return self._with_gram(out_messages, factors, "shelf")

    def solve_items(self, messages: pa.Table) -> pa.Table:
        partial_sums, gram = self._open(messages)
        if not len(partial_sums):
            return _build_messages(0, 0, [], np.empty((0, 1)))
        ids, item_idx = _numbered(partial_sums["id"])
        totals = np.zeros((len(ids), self.rank * (self.rank + 1)))
        np.add.at(totals, item_idx, _messages_to_matrix(partial_sums))
        factors = self._solve(totals, gram)
        out_messages = _build_messages(
            partial_sums["band"],
            partial_sums["shelf"],
            partial_sums["id"],
            factors[item_idx],
        )
        return self._with_gram(out_messages, factors, "band")

    def _visitors(
        self, band: pa.Table, messages: pa.Table
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct visitor IDs, each pair's visitor index and the visitor factors."""
        item_factors, gram = self._open(messages)
        pair_factors = _messages_to_matrix(item_factors)[
            pc.index_in(band["item"], item_factors["id"]).to_numpy()
        ]
        ids, visitor_idx = _numbered(band["visitor"])
        batches = self._equations(visitor_idx, pair_factors, band["units"])
        return (
            ids,
            visitor_idx,
            np.concatenate([self._solve(batch, gram) for batch in batches]),
        )

    def _equations(
        self, entity_idx: np.ndarray, fixed_factors: np.ndarray, units: pa.ChunkedArray
    ) -> Iterator[np.ndarray]:
        """Yield each entity's normal equations (matrix and right-hand side) in ordered batches."""
        weights = self.confidence * units.to_numpy()
        order = np.argsort(entity_idx, kind="stable")
        counts = np.bincount(entity_idx)
        offsets = np.cumsum(counts) - counts
        boundaries = np.flatnonzero(np.diff(offsets // _PAIR_BATCH_SIZE)) + 1
        for batch_counts, rows in zip(
            np.split(counts, boundaries), np.split(order, offsets[boundaries])
        ):
            left = np.column_stack(
                [fixed_factors[rows] * weights[rows, None], 1 + weights[rows]]
            )
            outer_products = (left[:, :, None] * fixed_factors[rows, None, :]).reshape(
                len(rows), -1
            )
            equations = np.add.reduceat(
                outer_products, np.cumsum(batch_counts) - batch_counts
            )
            equations[:, : self.rank**2 : self.rank + 1] += (
                self.penalty * batch_counts[:, None]
            )
            yield equations

    def _solve(self, equations: np.ndarray, gram: np.ndarray) -> np.ndarray:
        systems = equations.reshape(-1, self.rank + 1, self.rank)
        return np.linalg.solve(systems[:, :-1] + gram, systems[:, -1, :, None])[:, :, 0]

    def _open(self, messages: pa.Table) -> tuple[pa.Table, np.ndarray]:
        gram = _messages_to_matrix(messages.filter(messages["id"].is_null())).sum(
            axis=0
        )
        return messages.filter(messages["id"].is_valid()), gram.reshape(
            self.rank, self.rank
        )

    def _with_gram(
        self, messages: pa.Table, factors: np.ndarray, partition_col: str
    ) -> pa.Table:
        partition_ids = np.arange(
            self.bands if partition_col == "band" else self.shelves
        )
        gram = np.tile((factors.T @ factors).ravel(), (len(partition_ids), 1))
        gram_messages = _build_messages(
            partition_ids, partition_ids, [None] * len(partition_ids), gram
        )
        return pa.concat_tables([gram_messages, messages.cast(gram_messages.schema)])


def _numbered(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = ids.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _messages_to_matrix(messages: pa.Table) -> np.ndarray:
    return pc.list_flatten(messages["values"]).to_numpy().reshape(len(messages), -1)


def _build_messages(
    band: ArrayLike, shelf: ArrayLike, ids: Sequence, values: np.ndarray
) -> pa.Table:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.table(
        {
            "band": np.full(len(values), band, np.int64),
            "shelf": np.full(len(values), shelf, np.int64),
            "id": pa.array(ids, pa.string()) if isinstance(ids, list) else ids,
            "values": pa.ListArray.from_arrays(offsets, values.ravel()),
        }
    )
