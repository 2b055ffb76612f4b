"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

1. Select anchored suffixes in each document block, and count their heads across the corpus to find
   those that repeat.
2. Sort these candidates within each block and shuffle them as front-coded runs, bucketed by head.
3. Merge each bucket's runs into one partition of a sparse suffix array, using a loser tree that
   tracks longest common prefix (LCP) lengths. Identify duplicate windows from those lengths.
4. Shuffle the duplicate spans back to their blocks and remove them.

Hashes are only used to select and partition suffixes. Every removal is verified by comparing bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from visitloom.llm.common.arrays import lengths_to_offsets, from_binary, to_binary
from visitloom.llm.common.blocks import TextBlocks, group_round_robin
from visitloom.llm.suffixes.anchors import BlockText, WindowLayout
from visitloom.llm.suffixes.exchange import (
    REPEATS_SCHEMA,
    RUNS_SCHEMA,
    SPAN_DTYPE,
    find_repeats,
    send_runs,
)

MIN_BYTES = 100
MIN_BYTES_UPPER_BOUND = 1_000

# Skew threshold: windows of more frequent heads are spread over all buckets. Results are unchanged.
HOT_HEAD = 50_000

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Texts of any length are compared in full as UTF-8 bytes, and matches never cross documents. An
    earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document; occurrences may overlap. Matching uses the original input, not the text after removal.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end-exclusive), the
    ``kept`` bytes, and their decoded ``text``, where partially removed characters become U+FFFD.
    Null text is treated as empty. Rows with the same id are ordered by text, so one of a set of
    duplicate rows keeps its text. Null ids sort last. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 1 <= min_bytes <= MIN_BYTES_UPPER_BOUND:
        raise ValueError(f"min_bytes lies between 1 and {MIN_BYTES_UPPER_BOUND}")
    shape = WindowLayout(min_bytes)
    blocks = TextBlocks.of(docs)
    head_counts = blocks.census(partial(_head_fingerprints, shape=shape))
    send_fn = partial(send_runs, shape=shape, buckets=blocks.count, hot_head=HOT_HEAD)
    runs_df = blocks.deliver(head_counts, send_fn, RUNS_SCHEMA)
    repeats_df = group_round_robin(runs_df, "bucket").applyInArrow(
        lambda group: find_repeats(group, shape), REPEATS_SCHEMA
    )
    deduped_df = blocks.deliver(
        repeats_df, partial(_remove_spans, shape=shape), _RESULT_SCHEMA
    )
    return deduped_df.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _head_fingerprints(block: pa.Table, shape: WindowLayout) -> np.ndarray:
    text = BlockText(block, shape)
    return text.fingerprints(text.anchored_suffixes()["at"], shape.head)


def _remove_spans(block: pa.Table, repeats: pa.Table, shape: WindowLayout) -> pa.Table:
    text = BlockText(block, shape)
    starts, ends = _merge_spans(text, from_binary(repeats["spans"], SPAN_DTYPE)[0])
    span_offsets = np.searchsorted(starts, text.bounds)
    doc_starts = text.bounds[text.rows_at(starts)]
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(text.letters)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return pa.table(
        {
            "doc_id": text.doc_ids,
            "n_bytes": np.diff(text.bounds),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed),
            "kept": to_binary(
                text.letters[keep_mask],
                text.bounds - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def _merge_spans(text: BlockText, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans without crossing document boundaries."""
    starts, ends = (
        np.sort(spans[field]).astype(np.int64) for field in ("start", "end")
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(text.rows_at(starts)) > 0)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
