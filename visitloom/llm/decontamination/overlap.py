"""Verify whether a candidate document span contains a benchmark item."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class OverlapMetrics(NamedTuple):
    """In-order overlap with an item: LCS length, IDF-weighted fraction and longest exact run."""

    lcs_words: int
    lcs_weight: float
    longest_run: int


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a benchmark item as leaked.

    ``verbatim``: ``run_words`` consecutive words match, or the whole item if it is shorter.
    ``edited``: a common subsequence covers ``edited_share`` of the item's words and IDF weight.
    ``paraphrase``: a common subsequence covers ``paraphrase_share`` and the answer appears nearby.

    A subsequence must have at least ``min_lcs_words`` words. Items with fewer than
    ``min_item_words`` words are too generic to indicate a leak and never match.
    """

    run_words: int = 13
    edited_share: float = 0.7
    paraphrase_share: float = 0.5
    min_lcs_words: int = 8
    min_item_words: int = 5

    def verdict(
        self, item_length: int, overlap: OverlapMetrics, answer_found: bool
    ) -> str | None:
        if overlap.longest_run >= min(self.run_words, item_length):
            return "verbatim"
        coverage = min(overlap.lcs_words / item_length, overlap.lcs_weight)
        if overlap.lcs_words < self.min_lcs_words or coverage < self.paraphrase_share:
            return None
        if coverage >= self.edited_share:
            return "edited"
        return "paraphrase" if answer_found else None


def passage_lcs(passages: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence (LCS) length for each pair of 32-term rows.

    Term 0 never matches. Vectorised across pairs, with each pair's dynamic programming row packed
    into one integer (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
    """
    query_terms = np.where(queries > 0, queries, -1)
    unmatched = np.full(len(passages), 2**32 - 1, np.uint32)
    for column in passages.T:
        match_mask = np.packbits(
            query_terms == column[:, None], bitorder="little"
        ).view("<u4")
        new_matches = unmatched & match_mask
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
    return np.bitwise_count(~unmatched)


def measure_overlap(
    item: np.ndarray, span: np.ndarray, idf: np.ndarray
) -> OverlapMetrics:
    """Measure a whole item's overlap with a document span using row-by-row dynamic programming."""
    weights = np.column_stack([np.ones(len(item)), idf[item]])[:, :, None]
    lcs = np.zeros((2, len(span) + 1))
    run_lengths = np.zeros(len(span) + 1, np.int64)
    longest_run = 0
    for term, weight in zip(item, weights):
        is_match = span == term
        lcs[:, 1:] = np.maximum(lcs[:, 1:], (lcs[:, :-1] + weight) * is_match)
        np.maximum.accumulate(lcs, axis=1, out=lcs)
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        longest_run = max(longest_run, run_lengths.max())
    return OverlapMetrics(
        int(lcs[0, -1]), float(lcs[1, -1] / weights[:, 1].sum()), int(longest_run)
    )


def contains_phrase(span: np.ndarray, phrase: np.ndarray) -> bool:
    """Return whether the terms of a non-empty ``phrase`` appear consecutively in ``span``."""
    if len(phrase) > len(span):
        return False
    return bool((sliding_window_view(span, len(phrase)) == phrase).all(axis=1).any())
