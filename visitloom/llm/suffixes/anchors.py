"""Minimizer-based sampling of the suffixes needed to find every duplicate text window.

A window is a substring of the minimum match length. Its anchor (minimizer) is the position, among
its first few, with the lowest eight-byte hash. The anchor depends only on the window's bytes, so
identical windows have anchors at the same offset, followed by the same head (the suffix's
fixed-length prefix). Adjacent windows usually share an anchor, so about one suffix in 32 is enough
to cover all windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from visitloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    equal_run_offsets,
    sliding_uint64_view,
    from_binary,
    concat_ranges,
    mix64,
)
from visitloom.llm.common.blocks import FINGERPRINT_BITS

# A suffix at byte ``at`` of a block, truncated to ``size`` bytes, with ``reach`` bytes of left
# context. It represents every window within that span.
SUFFIX_DTYPE = np.dtype([("at", "<i4"), ("size", "<i2"), ("reach", "<i2")])

MAX_OFFSETS = 64

# Select anchors for this many windows at a time so that positions fit in 16 bits.
_WINDOW_BATCH_SIZE = 2**16 - MAX_OFFSETS


@dataclass(frozen=True)
class WindowLayout:
    """A ``length``-byte window with ``offsets`` candidate anchors and a head of ``head`` bytes."""

    length: int

    @property
    def offsets(self) -> int:
        return min(MAX_OFFSETS, 1 << (max(self.length * 2 // 3, 1).bit_length() - 1))

    @property
    def head(self) -> int:
        return self.length - self.offsets + 1


class BlockText:
    """A block's concatenated texts, sorted by id and text so every stage sees the same layout."""

    def __init__(self, block: pa.Table, shape: WindowLayout) -> None:
        rows = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.shape = shape
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.letters, self.bounds = from_binary(rows["text"])
        self._padded = np.pad(self.letters, (MAX_OFFSETS, shape.length + 8))
        self._octets = sliding_uint64_view(self._padded[MAX_OFFSETS:])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def anchored_suffixes(self) -> np.ndarray:
        """Return suffixes, in text order, that cover each window within a document exactly once."""
        num_windows = len(self.letters) - self.shape.length + 1
        suffix_batches = [
            self._anchor(start, min(_WINDOW_BATCH_SIZE, num_windows - start))
            for start in range(0, num_windows, _WINDOW_BATCH_SIZE)
        ]
        return np.concatenate([np.empty(0, SUFFIX_DTYPE), *suffix_batches])

    def each_window(self, suffixes: np.ndarray) -> np.ndarray:
        """Expand anchored suffixes into one suffix per covered window."""
        counts = suffixes["size"] + suffixes["reach"] - self.shape.length + 1
        return _pack_suffixes(
            concat_ranges(suffixes["at"] - suffixes["reach"], counts),
            self.shape.length,
            0,
        )

    def fingerprints(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the fingerprint of the ``length`` bytes starting at each position."""
        hashes = mix64(self._octets[positions] << (8 * max(8 - length, 0)))
        for offset in range(8, length, 8):
            hashes = mix64(hashes + self._octets[positions + min(offset, length - 8)])
        return (hashes >> (64 - FINGERPRINT_BITS)).view(np.int64)

    def following(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's bytes as a zero-padded row."""
        rows = sliding_window_view(self._padded[MAX_OFFSETS:], self.shape.length)[
            suffixes["at"]
        ]
        return rows * prefix_mask(suffixes["size"], self.shape.length)

    def preceding(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's left context as a zero-padded row, nearest byte first."""
        rows = sliding_window_view(self._padded, MAX_OFFSETS)[suffixes["at"]]
        return rows[:, ::-1] * prefix_mask(suffixes["reach"], MAX_OFFSETS)

    def _anchor(self, start: int, num_windows: int) -> np.ndarray:
        length = self.shape.length
        num_offsets = self.shape.offsets
        ngrams = self._octets[start : start + num_windows + num_offsets - 1]
        hashes = ngrams * (GOLDEN_GAMMA << np.uint64(8 * max(8 - self.shape.head, 0)))
        minimizers = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        for level in range(num_offsets.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )

        run_offsets = equal_run_offsets(minimizers)
        anchors = start + (minimizers[run_offsets[:-1]] & 0xFFFF).astype(np.int64)
        row_indices = self.rows_at(anchors)
        first = np.maximum(start + run_offsets[:-1], self.bounds[row_indices])
        last = np.minimum(
            start + run_offsets[1:] - 1, self.bounds[row_indices + 1] - length
        )
        return _pack_suffixes(anchors, last + length - anchors, anchors - first)[
            first <= last
        ]


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with ``width`` columns that selects the first ``lengths[i]`` in row i."""
    return np.arange(width, dtype=np.int16) < lengths[:, None]


def _pack_suffixes(
    starts: np.ndarray, sizes: np.ndarray | int, context_sizes: np.ndarray | int
) -> np.ndarray:
    suffixes = np.empty(len(starts), SUFFIX_DTYPE)
    suffixes["at"], suffixes["size"], suffixes["reach"] = starts, sizes, context_sizes
    return suffixes
