"""An exact-match n-gram index for detecting verbatim leaks.

Cosine similarity can miss an n-gram that is a small part of a passage or is common in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from visitloom.llm.common.arrays import (
    equal_run_offsets,
    lookup_positions,
    concat_ranges,
    mix64,
)
from visitloom.llm.common.words import ngram_hashes
from visitloom.llm.decontamination.passages import EncodedTexts


@dataclass(frozen=True)
class NgramIndex:
    """An inverted index of hashed n-grams of length ``words``.

    ``bounds`` delimits each hash's postings in ``items`` and ``offsets``.
    """

    words: int
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def hits(self, texts: EncodedTexts) -> np.ndarray:
        """Return distinct (text, item, item start in the text) rows for all matching n-grams."""
        ngram_ids = lookup_positions(_hash_term_ngrams(texts, self.words), self.hashes)
        positions = np.flatnonzero(ngram_ids)
        text_idx = np.searchsorted(texts.bounds, positions, "right") - 1
        in_bounds = positions + self.words <= texts.bounds[text_idx + 1]
        positions = positions[in_bounds]
        text_idx = text_idx[in_bounds]
        posting_starts = self.bounds[ngram_ids[positions] - 1]
        counts = self.bounds[ngram_ids[positions]] - posting_starts
        posting_idx = concat_ranges(posting_starts, counts)
        starts = (
            np.repeat(positions - texts.bounds[text_idx], counts)
            - self.offsets[posting_idx]
        )
        matches = np.column_stack(
            [np.repeat(text_idx, counts), self.items[posting_idx], starts]
        )
        return np.unique(matches, axis=0)


def build_ngram_indexes(
    items: EncodedTexts, max_ngram_size: int
) -> Iterator[NgramIndex]:
    """Yield one index per n-gram size; items shorter than ``max_ngram_size`` are indexed whole."""
    lengths = np.diff(items.bounds)
    ngram_sizes = np.minimum(lengths, max_ngram_size)
    for size in np.unique(ngram_sizes).tolist():
        counts = np.where(ngram_sizes == size, lengths - size + 1, 0)
        item_idx = np.repeat(np.arange(len(lengths)), counts)
        offsets = concat_ranges(0, counts)
        hashes = _hash_term_ngrams(items, size)[items.bounds[item_idx] + offsets]
        # Deduplicate n-grams within each item: a match at any offset triggers a full check.
        pairs = np.column_stack([hashes, item_idx.astype(np.uint64)])
        order = np.unique(pairs, axis=0, return_index=True)[1]
        bounds = equal_run_offsets(hashes[order])
        yield NgramIndex(
            size, hashes[order][bounds[:-1]], bounds, item_idx[order], offsets[order]
        )


def _hash_term_ngrams(texts: EncodedTexts, words: int) -> np.ndarray:
    return ngram_hashes(mix64(texts.terms.astype(np.uint64)), words)
