"""Partition the corpus into blocks of a few megabytes and count fingerprints across them.

Most shingles and substrings in a corpus are unique and cannot match anything. ``TextBlocks.census``
finds the duplicates while shuffling about four bytes per fingerprint: each block pre-aggregates its
counts, sends them packed to their hash buckets, and receives only those with a global count above
one. This limits skew: a fingerprint in a third of all documents adds one entry to its bucket per
block, not per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, pmod, when, xxhash64

from visitloom.llm.common.arrays import (
    equal_run_offsets,
    from_binary,
    lookup_positions,
    to_binary,
)
from visitloom.llm.common.frames import select_id_and_text

BLOCK_BYTES = 4 * 2**20
MIN_BLOCKS_PER_CORE = 4

# Fingerprints are non-negative integers of this many bits.
FINGERPRINT_BITS = 58

_ROW_BYTES = 32
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class TextBlocks:
    """Rows of ``block, doc_id, text``. Steps in one query plan reuse a single text shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> TextBlocks:
        """Hash-partition documents by ID to spread sources and duplicates evenly across blocks."""
        texts = select_id_and_text(docs)
        size = (
            texts.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
            or 0
        )
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(size / BLOCK_BYTES), MIN_BLOCKS_PER_CORE * num_cores)
        doc_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(
            xxhash64("doc_id")
        )
        return cls(
            texts.select(pmod(doc_hash, lit(num_blocks)).alias("block"), "*"),
            num_blocks,
        )

    def census(self, fingerprints: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return the global counts of each block's ``fingerprints`` that repeat in the corpus.

        Read the result with ``lookup_fingerprint_counts``.
        """
        count_fn = partial(
            _build_fingerprint_table, fingerprints=fingerprints, buckets=self.count
        )
        partial_counts = group_round_robin(self.rows, "block").applyInArrow(
            lambda block: count_fn(block),
            "bucket long, block long, marks binary, counts binary",
        )
        schema = "block long, bucket long, marks binary, counts binary"
        return group_round_robin(partial_counts, "bucket").applyInArrow(
            _count_fingerprints, schema
        )

    def deliver(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on ``block`` and apply ``func`` to each pair."""
        groups = group_round_robin(self.rows, "block").cogroup(
            group_round_robin(other_df, "block")
        )
        return groups.applyInArrow(lambda block, other: func(block, other), schema)


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a block or bucket ID, assigning the IDs to shuffle partitions round-robin.

    The groups are few and large, so hash partitioning would give some tasks three times their share.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("turn", col(id_col).cast("int"))
    return keyed.repartitionById(num_partitions, "turn").groupBy("turn")


def lookup_fingerprint_counts(
    fingerprints: np.ndarray, global_counts: pa.Table, buckets: int
) -> np.ndarray:
    """Return the corpus-wide count of each of a block's fingerprints, capped at 2^32 - 1.

    Fingerprints within a bucket are compared on 32 bits, so collisions inflate about one count in
    10,000. Counts are never too low, and equal fingerprints get equal counts in all blocks.
    """
    low_bits, offsets = from_binary(global_counts["marks"], np.uint32)
    counts, _ = from_binary(global_counts["counts"], np.uint32)
    duplicate_keys = (
        np.repeat(global_counts["bucket"].to_numpy(), np.diff(offsets)) << 32 | low_bits
    )
    return np.concatenate([[1], counts])[
        lookup_positions(_bucketed_keys(fingerprints, buckets), duplicate_keys)
    ]


def assign_buckets(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each fingerprint to a bucket based on its high bits."""
    return (fingerprints >> 32) * buckets >> (FINGERPRINT_BITS - 32)


def _bucketed_keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    return assign_buckets(fingerprints, buckets) << 32 | fingerprints & _LOW_32_MASK


def _build_fingerprint_table(
    block: pa.Table, fingerprints: Callable[[pa.Table], np.ndarray], buckets: int
) -> pa.Table:
    keys = np.sort(_bucketed_keys(fingerprints(block), buckets))
    key_offsets = equal_run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    bucket_offsets = equal_run_offsets(keys >> 32)
    return pa.table(
        {
            "bucket": keys[bucket_offsets[:-1]] >> 32,
            "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
            "marks": to_binary(keys.astype(np.uint32), bucket_offsets),
            "counts": to_binary(np.diff(key_offsets).astype(np.uint32), bucket_offsets),
        }
    )


def _count_fingerprints(reports: pa.Table) -> pa.Table:
    low_bits, offsets = from_binary(reports["marks"], np.uint32)
    counts, _ = from_binary(reports["counts"], np.uint32)
    # Sorting values packed with their indices is several times faster than an argsort.
    packed = np.sort(
        low_bits.astype(np.uint64) << 32 | np.arange(len(low_bits), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    key_offsets = equal_run_offsets(packed >> 32)
    sums = np.minimum(
        np.add.reduceat(counts[order], key_offsets[:-1], dtype=np.int64), _LOW_32_MASK
    )
    totals = np.empty(len(low_bits), np.uint32)
    totals[order] = np.repeat(sums, np.diff(key_offsets))
    duplicate_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(duplicate_idx, offsets)
    columns = {
        "block": reports["block"],
        "bucket": reports["bucket"],
        "marks": to_binary(low_bits[duplicate_idx], offsets),
        "counts": to_binary(totals[duplicate_idx], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
