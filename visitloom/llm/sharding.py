"""Deterministic shuffling into shards of equal row count.

Rows are numbered by ``doc_id``, and a keyed Feistel network maps each row number to a position in
the shuffled order. Positions are assigned to shards round-robin, so a row number can be converted
to its shard and slot, and back, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from visitloom.llm.common.arrays import GOLDEN_GAMMA, mix64
from visitloom.llm.common.frames import unique_column_names
from visitloom.llm.common.numbering import with_row_numbers

ROUNDS = 8

# Rows are numbered in cells of 2^8 consecutive ids. Rows with a null id follow in 2^16 more cells.
_CELL_BITS = 8
_FIRST_NULL_ID_CELL = 2**56


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers 0 to ``size`` - 1.

    The network permutes the smallest domain of 4^k integers that covers this range. Out-of-range
    results are re-encrypted (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * num_shards + shard``) back to row numbers."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, inputs: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits, mask, round_keys = self._network()
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return left << half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits, mask, round_keys = self._network()
        left, right = values >> half_bits, values & mask
        for key in round_keys[::-1]:
            left, right = right ^ (mix64(left + key) & mask), left
        return left << half_bits | right

    def _network(self) -> tuple[int, int, np.ndarray]:
        """Return the half-block width in bits, its bit mask, and the round keys."""
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        increments = np.arange(1, ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        return (
            half_bits,
            2**half_bits - 1,
            mix64(increments + np.uint64(self.seed % 2**64)),
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 42) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, not on partitioning. Texts pass through unchanged, whether null or of any
    length. Rows with the same id are ordered by content hash, null ids sort last, and duplicate
    rows each get their own slot. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    permutation = FeistelPermutation(docs.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    number_col, position_col, hash_col = unique_column_names(
        docs, "number", "position", "content"
    )
    doc_id = col("doc_id").cast("long")
    cell = coalesce(
        shiftright(doc_id, _CELL_BITS),
        shiftrightunsigned(hash_col, 48) + _FIRST_NULL_ID_CELL,
    )
    hashed_df = docs.withColumn(hash_col, _row_hash(docs))
    numbered_df = with_row_numbers(
        hashed_df, number_col, [], cell, [doc_id, col(hash_col)]
    )
    shard_cols = {
        "row_number": col(number_col),
        "shard": (col(position_col) % num_shards).cast("int"),
        "slot": expr(f"{position_col} div {num_shards}"),
    }
    sharded_df = numbered_df.withColumn(position_col, permute(number_col)).withColumns(
        shard_cols
    )
    return sharded_df.drop(number_col, position_col, hash_col)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 50_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new ``output_dir``, sorted by slot.

    Slot s is stored in partition ``shard=<shard>/piece=<s // rows_per_file>``, so many tasks can
    write a large shard in parallel and readers can locate a slot without an index.
    """
    keyed_df = sharded_df.withColumn("piece", expr(f"slot div {rows_per_file}"))
    sorted_df = keyed_df.repartition("shard", "piece").sortWithinPartitions(
        "shard", "piece", "slot"
    )
    sorted_df.write.partitionBy("shard", "piece").parquet(output_dir)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, serializing nested values to JSON because Spark cannot hash maps."""
    columns = []
    for field in df.schema:
        column = col("`" + field.name.replace("`", "``") + "`")
        nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        columns.append(to_json(column) if nested else column)
    return xxhash64(*columns)
