"""Encode texts as sequences of term IDs and split them into overlapping passages.

The vocabulary consists of the benchmark's words, with IDs starting at 1. Out-of-vocabulary words
map to 0: they do not contribute to similarity with the benchmark, but keep their positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from visitloom.llm.common.arrays import (
    lengths_to_offsets,
    lookup_positions,
    concat_ranges,
)
from visitloom.llm.common.words import split_normalised_words, slice_by_text_bytes

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 24

_BUNDLE_SCHEMA = (
    "doc_ids array<long>, text_keys array<long>, lengths array<long>, terms binary"
)


class Passages(NamedTuple):
    """One zero-padded row of ``terms`` per passage, with its text index and start offset."""

    terms: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    def term_sets(self) -> np.ndarray:
        """Return the sorted rows with duplicate terms set to 0, giving binary term frequencies."""
        terms = np.sort(self.terms)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return terms


class EncodedTexts(NamedTuple):
    """The concatenated term IDs of a batch of texts and the offsets that delimit each text."""

    terms: np.ndarray
    bounds: np.ndarray

    def text(self, index: int) -> np.ndarray:
        return self.terms[self.bounds[index] : self.bounds[index + 1]]

    def passages(self) -> Passages:
        """Split each text into overlapping passages that cover every word."""
        lengths = np.diff(self.bounds)
        counts = -(-np.maximum(lengths - PASSAGE_WORDS, 0) // PASSAGE_STRIDE) + (
            lengths > 0
        )
        text_idx = np.repeat(np.arange(len(lengths)), counts)
        starts = concat_ranges(0, counts) * PASSAGE_STRIDE
        windows = sliding_window_view(
            np.pad(self.terms, (0, PASSAGE_WORDS)), PASSAGE_WORDS
        )
        in_bounds = np.arange(PASSAGE_WORDS) < (lengths[text_idx] - starts)[:, None]
        return Passages(
            windows[self.bounds[text_idx] + starts] * in_bounds, text_idx, starts
        )


def to_bundles(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Encode ``doc_id, text_key, text`` rows as one compressed bundle row per megabyte of text.

    Later passes read these bundles, so the texts are tokenised only once.
    """
    return texts.mapInArrow(
        partial(_encode_bundles, vocabulary=vocabulary), _BUNDLE_SCHEMA
    )


def from_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, EncodedTexts]]:
    """Decode each bundle into a ``doc_id, text_key`` batch and the term IDs of its texts."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for doc_ids, text_keys, lengths, terms in zip(*batch.columns):
            keys = pa.record_batch(
                {"doc_id": doc_ids.values, "text_key": text_keys.values}
            )
            planes = np.frombuffer(
                decompressor.decompress(terms.as_py()), "<u2"
            ).reshape(2, -1)
            term_ids = planes[1].astype(np.int32) << 16 | planes[0]
            yield keys, EncodedTexts(
                term_ids, lengths_to_offsets(lengths.values.to_numpy())
            )


def _encode_bundles(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        for rows in slice_by_text_bytes(batch):
            words = split_normalised_words(rows["text"])
            # The high 16 bits are nearly always 0, so stored together they compress to almost nothing.
            planes = (
                lookup_positions(words.hashes, vocabulary)
                .astype("<i4")
                .view("<u2")
                .reshape(-1, 2)
                .T
            )
            columns = {
                "doc_ids": rows["doc_id"],
                "text_keys": rows["text_key"],
                "lengths": np.diff(words.bounds),
            }
            offsets = [0, len(rows)]
            bundle = {
                name: pa.ListArray.from_arrays(offsets, col)
                for name, col in columns.items()
            }
            yield pa.record_batch(
                bundle | {"terms": [compressor.compress(planes.tobytes())]}
            )
