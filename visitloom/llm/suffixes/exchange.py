"""Map and reduce sides of the distributed merge sort: blocks emit sorted runs, buckets merge them.

Suffixes are bucketed by head, because only suffixes with the same head can cover identical windows.
Both sides report duplicate spans as start and end offsets into a block's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from visitloom.llm.common.arrays import lengths_to_offsets, equal_run_offsets, to_binary
from visitloom.llm.common.blocks import assign_buckets, lookup_fingerprint_counts
from visitloom.llm.suffixes.anchors import (
    MAX_OFFSETS,
    SUFFIX_DTYPE,
    BlockText,
    WindowLayout,
    prefix_mask,
)
from visitloom.llm.suffixes.runs import (
    decode_run,
    merge_runs,
    common_prefix_lengths,
    argsort_rows,
)

RUNS_SCHEMA = "bucket long, block long, count long, run binary, spans binary"
REPEATS_SCHEMA = "block long, spans binary"
SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])

# A run is one zstandard frame containing the entries, suffix tails and left contexts, in order.
_ENTRY_DTYPE = np.dtype([*SUFFIX_DTYPE.descr, ("shared", "<i2"), ("doc_id", "<i8")])
_MESSAGE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("bucket", "block", "count")}
    | {name: pa.binary() for name in ("run", "spans")}
)
_SORT_BATCH_SIZE = 2**16
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def send_runs(
    block: pa.Table, census: pa.Table, shape: WindowLayout, buckets: int, hot_head: int
) -> pa.Table:
    """Sort the block's suffixes with repeated heads and emit front-coded runs for each bucket.

    Only the first of a set of identical suffixes is sent; the rest are known duplicates. A head
    with more than ``hot_head`` occurrences would cause skew, so its windows are bucketed
    individually.
    """
    text = BlockText(block, shape)
    suffixes = text.anchored_suffixes()
    counts = lookup_fingerprint_counts(
        text.fingerprints(suffixes["at"], shape.head), census, buckets
    )
    messages = []
    duplicate_batches = [np.empty(0, SUFFIX_DTYPE)]

    def dedupe_batches(
        candidates: np.ndarray, key_bytes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(candidates), _SORT_BATCH_SIZE):
            batch = candidates[start : start + _SORT_BATCH_SIZE]
            bucket_ids = assign_buckets(
                text.fingerprints(batch["at"], key_bytes), buckets
            )
            distinct_indices, duplicate_indices = _sort_and_deduplicate(
                text, batch, bucket_ids
            )
            duplicate_batches.append(batch[duplicate_indices])
            yield batch[distinct_indices], bucket_ids[distinct_indices]

    for distinct, bucket_ids in dedupe_batches(
        suffixes[(counts > 1) & (counts <= hot_head)], shape.head
    ):
        messages += _encode_runs(text, distinct, bucket_ids)
    for hot_suffixes, _ in dedupe_batches(
        suffixes[counts > max(hot_head, 1)], shape.head
    ):
        windows = text.each_window(hot_suffixes)
        for distinct, bucket_ids in dedupe_batches(
            windows[np.argsort(windows["at"])], shape.length
        ):
            messages += _encode_runs(text, distinct, bucket_ids)

    duplicates = np.concatenate(duplicate_batches)
    spans = _pack_spans(
        duplicates["at"] - duplicates["reach"], duplicates["at"] + duplicates["size"]
    ).tobytes()
    messages.append({"bucket": text.number, "block": text.number, "spans": spans})
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def find_repeats(messages: pa.Table, shape: WindowLayout) -> pa.Table:
    """Merge a bucket's runs and return, for each block, the spans that also occur earlier."""
    passthrough = messages.filter(messages["spans"].is_valid()).select(
        ["block", "spans"]
    )
    runs = messages.filter(messages["run"].is_valid())
    if not len(runs):
        return passthrough
    entries, contexts, readers = _open_runs(runs)
    block_ids = np.repeat(runs["block"].to_numpy(), runs["count"].to_numpy())

    merged = np.fromiter(merge_runs(readers), (np.int32, 2), len(entries))
    # The merge preserves order within each run, so a stable sort by run gives each entry's rank.
    ranks = np.argsort(merged[:, 0], kind="stable")
    corpus_order = np.lexsort((entries["at"], block_ids, entries["doc_id"]))
    entries = entries[corpus_order]
    block_ids = block_ids[corpus_order]
    nearest, farthest = _repeated_offsets(
        entries, ranks[corpus_order], merged[:, 1], contexts[corpus_order], shape
    )

    matches = np.flatnonzero(farthest >= 0)
    matches = matches[np.argsort(block_ids[matches], kind="stable")]
    spans = _pack_spans(
        entries["at"] - farthest, entries["at"] - nearest + shape.length
    )[matches]
    offsets = equal_run_offsets(block_ids[matches])
    repeats = pa.table(
        {"block": block_ids[matches][offsets[:-1]], "spans": to_binary(spans, offsets)}
    )
    return pa.concat_tables([repeats, passthrough.cast(repeats.schema)])


def _sort_and_deduplicate(
    text: BlockText, suffixes: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of first occurrences and of duplicates, sorted by bucket and bytes."""

    def to_big_endian(values: np.ndarray) -> np.ndarray:
        return values.astype(">u4").view(np.uint8).reshape(-1, 4)

    sort_keys = np.hstack(
        [
            to_big_endian(bucket_ids),
            text.following(suffixes),
            to_big_endian(suffixes["size"]),
            text.preceding(suffixes),
            to_big_endian(suffixes["reach"]),
        ]
    )
    order = argsort_rows(sort_keys)
    is_duplicate = common_prefix_lengths(sort_keys[order]) == sort_keys.shape[1]
    return order[~is_duplicate], order[is_duplicate]


def _encode_runs(
    text: BlockText, suffixes: np.ndarray, bucket_ids: np.ndarray
) -> Iterator[dict]:
    length = text.shape.length
    sizes = suffixes["size"]
    run_offsets = equal_run_offsets(bucket_ids)
    suffix_bytes = text.following(suffixes)
    lcps = np.minimum(
        common_prefix_lengths(suffix_bytes), np.minimum(sizes, np.roll(sizes, 1))
    )
    lcps[run_offsets[:-1]] = 0

    entries = np.empty(len(suffixes), _ENTRY_DTYPE)
    entries[list(SUFFIX_DTYPE.names)], entries["shared"] = suffixes, lcps
    entries["doc_id"] = text.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
        text.rows_at(suffixes["at"])
    ]
    tails = suffix_bytes[prefix_mask(sizes, length) & ~prefix_mask(lcps, length)]
    contexts = text.preceding(suffixes)[prefix_mask(suffixes["reach"], MAX_OFFSETS)]
    sections = [
        (entries, run_offsets),
        (tails, lengths_to_offsets(sizes - lcps)[run_offsets]),
        (contexts, lengths_to_offsets(suffixes["reach"])[run_offsets]),
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    for i, (start, end) in enumerate(zip(run_offsets, run_offsets[1:])):
        run = b"".join(
            data[offsets[i] : offsets[i + 1]].tobytes() for data, offsets in sections
        )
        routing_keys = {"bucket": bucket_ids[start], "block": text.number}
        yield routing_keys | {"count": end - start, "run": compressor.compress(run)}


def _open_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, list[Iterator]]:
    """Decompress runs and return all entries, their left contexts, and one reader per run."""
    decompressor = zstandard.ZstdDecompressor()
    entries, context_chunks, readers = [], [], []
    for count, frame in zip(runs["count"].to_pylist(), runs["run"].to_pylist()):
        run = decompressor.decompress(frame)
        run_entries = np.frombuffer(run, _ENTRY_DTYPE, count)
        lcps = run_entries["shared"].tolist()
        sizes = run_entries["size"].tolist()
        tails_end = run_entries.nbytes + sum(sizes) - sum(lcps)
        entries.append(run[: run_entries.nbytes])
        readers.append(decode_run(lcps, sizes, run[run_entries.nbytes : tails_end]))
        context_chunks.append(run[tails_end:])
    entries = np.frombuffer(b"".join(entries), _ENTRY_DTYPE)
    contexts = np.zeros((len(entries), MAX_OFFSETS), np.uint8)
    contexts[prefix_mask(entries["reach"], MAX_OFFSETS)] = np.frombuffer(
        b"".join(context_chunks), np.uint8
    )
    return entries, contexts, readers


def _repeated_offsets(
    entries: np.ndarray,
    ranks: np.ndarray,
    lcps: np.ndarray,
    contexts: np.ndarray,
    shape: WindowLayout,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest and farthest offsets before each suffix where a duplicate window starts.

    A window is a duplicate if an earlier entry also covers it; -1 means the entry has none.
    ``ranks`` holds the entries' positions in the suffix array, and ``lcps`` is its longest common
    prefix (LCP) array. Windows starting ``offset`` bytes before their suffixes are equal if the
    suffixes are in one LCP interval that covers the rest of the window and their left contexts
    match for ``offset`` bytes.
    """
    context_order = argsort_rows(contexts)
    context_lcps = common_prefix_lengths(contexts[context_order])
    context_ranks = np.argsort(context_order)
    min_offsets = shape.length - entries["size"]
    max_offsets = entries["reach"].copy()
    nearest = np.full(len(entries), shape.offsets)
    farthest = np.full(len(entries), -1)
    for offset in range(shape.offsets):
        candidates = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        suffix_groups = np.cumsum(lcps < shape.length - offset)[ranks[candidates]]
        context_groups = np.cumsum(context_lcps < offset)[context_ranks[candidates]]
        repeats = candidates[
            pd.Index(suffix_groups * (len(entries) + 1) + context_groups).duplicated()
        ]
        nearest[repeats], farthest[repeats] = (
            np.minimum(nearest[repeats], offset),
            offset,
        )
    return nearest, farthest


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), SPAN_DTYPE)
    spans["start"], spans["end"] = starts, ends
    return spans
