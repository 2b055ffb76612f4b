"""Split DataFrames into blocks of NumPy arrays, cached on executors across solver iterations."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from visitloom.runtime import materialize, get_task_count

ROWS_PER_BLOCK = 2**16

# Above this many partitions, partial sums are combined on the executors before being collected.
_MAX_COLLECTED_SUMS = 16


def to_blocks(df: DataFrame) -> RDD:
    """Convert a DataFrame to an RDD of blocks, each a tuple with one array per column.

    Fixed-length list and binary columns become matrices. Rows are partitioned and sorted by all
    columns, so the blocks do not depend on input partitioning or order. Every pass resends each
    block to a Python worker, so blocks stay compressed until they reach it.
    """
    rows_per_block = ROWS_PER_BLOCK

    def to_array(column: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_list(column.type):
            return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
        if pa.types.is_primitive(column.type):
            return column.to_numpy()
        return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(
            len(column), -1
        )

    def compress(array: np.ndarray) -> tuple:
        return (
            array.dtype,
            array.shape,
            pa.compress(array.tobytes(), "lz4", asbytes=True),
        )

    def decompress(
        dtype: np.dtype, shape: tuple[int, ...], compressed: bytes
    ) -> np.ndarray:
        buffer = pa.decompress(compressed, math.prod(shape) * dtype.itemsize, "lz4")
        return np.frombuffer(buffer, dtype).reshape(shape)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            for start in range(0, len(table), rows_per_block):
                arrays = map(to_array, table.slice(start, rows_per_block).columns)
                yield pa.record_batch(
                    {"block": [pickle.dumps(list(map(compress, arrays)))]}
                )

    def deserialize_block(row: Row) -> tuple:
        return tuple(decompress(*column) for column in pickle.loads(row.block))

    n_rows = df.count()
    n_partitions = min(
        get_task_count(df.sparkSession, n_rows), math.ceil(n_rows / rows_per_block)
    )
    partitioned_df = df.repartition(n_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )
    serialized_rdd = materialize(
        partitioned_df.mapInArrow(serialize_blocks, "block binary")
    ).rdd
    return serialized_rdd.persist(StorageLevel.MEMORY_AND_DISK).map(deserialize_block)


def add_over(blocks: RDD, map_func: Callable[[tuple], np.ndarray]) -> np.ndarray:
    """Apply ``map_func`` to each block and sum the results."""
    depth = 1 if blocks.getNumPartitions() <= _MAX_COLLECTED_SUMS else 2
    return blocks.map(map_func).treeReduce(operator.add, depth)
