"""Word shingle sets for each document, ordered by ascending document frequency."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from visitloom.llm.common.arrays import lengths_to_offsets, count_per_run, concat_ranges
from visitloom.llm.common.blocks import (
    FINGERPRINT_BITS,
    TextBlocks,
    lookup_fingerprint_counts,
)
from visitloom.llm.common.words import (
    ngram_hashes,
    split_on_whitespace,
    slice_by_text_bytes,
)

# Parity bitmap size in 64-bit words. Each bit is the parity of one bin of a set's shared shingles.
PARITY_WORDS = 16

_SCHEMA = """doc_id long, n_shingles long, digest binary, content struct<
    size long, n_shared long, shared binary, prefix array<long>, parity array<long>>"""
_CONTENT = pa.struct(
    {
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
    }
)
_MAX_FREQUENCY_CLASS = 2 ** (63 - FINGERPRINT_BITS) - 1


def build_ordered_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` per row, plus the set ``digest`` for match candidates.

    Each shingle is encoded as its log document frequency followed by its fingerprint, so the rarest
    shingles sort first. Shingles unique to one document come first and cannot match, so they are
    only counted. A document whose prefix contains only unique shingles is not a candidate.

    Within a block, the first document with each digest stores the set's ``content``: its ``size``,
    the count (``n_shared``) and sorted values (``shared``) of its non-unique shingles, those that
    fall in the ``prefix`` for ``threshold``, and the ``parity`` bitmap of the shared shingles.
    """
    blocks = TextBlocks.of(docs)
    shingle_counts = blocks.census(lambda block: build_shingle_sets(block, words)[0])
    order_fn = partial(
        _order_shingle_sets, words=words, threshold=threshold, buckets=blocks.count
    )
    return blocks.deliver(shingle_counts, order_fn, _SCHEMA)


def build_shingle_sets(docs: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints as a flat array with offsets."""
    fingerprints, sizes = zip(
        *(
            _distinct_shingles(batch["text"], words)
            for batch in slice_by_text_bytes(docs)
        )
    )
    return np.concatenate(fingerprints), lengths_to_offsets(np.concatenate(sizes))


def _distinct_shingles(
    texts: pa.ChunkedArray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = split_on_whitespace(pc.ascii_lower(texts))
    word_counts = np.diff(tokens.bounds)
    # Pad short texts to one full shingle with a sentinel hash that represents no word.
    padding = np.where(word_counts > 0, np.maximum(words - word_counts, 0), 0)
    hashes = np.insert(tokens.hashes, np.repeat(tokens.bounds[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - words + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    fingerprints = (
        ngram_hashes(hashes, words)[starts] >> (64 - FINGERPRINT_BITS)
    ).view(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        fingerprints[start:end].sort()
    is_first = np.ones(len(fingerprints) + 1, bool)
    is_first[1:-1] = fingerprints[1:] != fingerprints[:-1]
    is_first[offsets] = True
    return fingerprints[is_first[:-1]], count_per_run(is_first[:-1], offsets)


def _order_shingle_sets(
    block: pa.Table, census: pa.Table, words: int, threshold: Fraction, buckets: int
) -> pa.Table:
    block = block.sort_by("doc_id")
    fingerprints, offsets = build_shingle_sets(block, words)
    doc_freqs = lookup_fingerprint_counts(fingerprints, census, buckets)
    sizes = np.diff(offsets)
    unique_counts = count_per_run(doc_freqs == 1, offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = sizes - min_overlaps + 1 - unique_counts
    has_id = block["doc_id"].is_valid().to_numpy()

    digests = [None] * len(block)
    contents = [None] * len(block)
    seen = set()
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0) & has_id):
        doc_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = xxhash.xxh3_128_digest(fingerprints[doc_slice])
        if digests[row] not in seen:
            seen.add(digests[row])
            freq_classes = np.minimum(
                np.frexp(doc_freqs[doc_slice] - 1)[1], _MAX_FREQUENCY_CLASS
            )
            ordered = np.sort(
                freq_classes.astype(np.int64) << FINGERPRINT_BITS
                | fingerprints[doc_slice]
            )
            contents[row] = _build_content_struct(
                sizes[row], ordered[unique_counts[row] :], prefix_lengths[row]
            )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "content": pa.array(contents, _CONTENT),
        }
    )


def _build_content_struct(
    size: int, shared_shingles: np.ndarray, prefix_length: int
) -> dict:
    num_bins = 64 * PARITY_WORDS
    parity_bits = np.bincount(shared_shingles % num_bins, minlength=num_bins) & 1
    return {
        "size": size,
        "n_shared": len(shared_shingles),
        "shared": shared_shingles.tobytes(),
        "prefix": shared_shingles[:prefix_length],
        "parity": np.packbits(parity_bits).view(np.int64),
    }
