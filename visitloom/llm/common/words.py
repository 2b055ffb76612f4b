"""Vectorised tokenisation of Arrow text columns into word hashes, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64_view,
    from_binary,
    chunk_ranges,
    concat_ranges,
    mix64,
)

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch)

# Processing about this much text at a time bounds memory use and keeps arrays in the CPU cache.
SLICE_BYTES = 2**20

SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_SEPARATORS_TO_SPACE = bytes.maketrans(
    _WHITESPACE + _PUNCTUATION, b" " * len(_WHITESPACE + _PUNCTUATION)
)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """A batch of tokenised texts. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slice_by_text_bytes(rows: Rows, max_bytes: int = SLICE_BYTES) -> Iterator[Rows]:
    """Yield consecutive slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    lengths = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    for start, end in chunk_ranges(lengths_to_offsets(lengths), max_bytes):
        yield rows.slice(start, end - start)


def split_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace without normalising them."""
    return _split_words(*_concat_texts(texts, _WHITESPACE_TO_SPACE))


def split_normalised_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase words without punctuation. Each Han character is one word."""
    texts = pc.utf8_lower(texts)
    raw, _ = from_binary(texts)
    if ((raw >= 0xE4) & (raw <= 0xE9)).any():
        texts = pc.replace_substring_regex(texts, r"([\x{4E00}-\x{9FFF}])", r" \1 ")
    text_bytes, offsets = _concat_texts(texts, _SEPARATORS_TO_SPACE)
    text_bytes = text_bytes.copy()
    # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F contain spaces, quotes and dashes.
    two_byte_starts = np.flatnonzero(text_bytes == 0xC2)
    three_byte_starts = np.flatnonzero(text_bytes | 1 == 0xE3)
    three_byte_starts = three_byte_starts[text_bytes[three_byte_starts + 1] == 0x80]
    text_bytes[two_byte_starts[:, None] + np.arange(2)] = SPACE
    text_bytes[three_byte_starts[:, None] + np.arange(3)] = SPACE
    return _split_words(text_bytes, offsets)


def ngram_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash the n-gram of length ``words`` starting at each word, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(words - 1, np.uint64)])
    ngrams = hashes
    for offset in range(1, words):
        ngrams = (ngrams ^ (ngrams >> 29)) * GOLDEN_GAMMA + padded[
            offset : offset + len(hashes)
        ]
    return mix64(ngrams)


def _concat_texts(
    texts: pa.Array | pa.ChunkedArray, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a space before each and trailing padding for 8-byte reads."""
    raw, offsets = from_binary(texts)
    buffers = [
        raw.data[start:end]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    joined = b" ".join([b"", *buffers, b" " * 8]).translate(translation)
    return np.frombuffer(joined, np.uint8), offsets + np.arange(len(offsets))


def _split_words(text_bytes: np.ndarray, text_offsets: np.ndarray) -> Words:
    is_space = text_bytes == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    hashes = _hashes(sliding_uint64_view(text_bytes), starts, ends - starts)
    return Words(
        hashes, np.searchsorted(starts, text_offsets), text_bytes, starts, ends
    )


def _hashes(windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each whole word in 8-byte chunks; most words fit in the first chunk."""
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_word_idx = np.flatnonzero(lengths > 8)
    if len(long_word_idx):
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = concat_ranges(1, extra_chunks) * 8
        chunks = (
            windows[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            chunks, lengths_to_offsets(extra_chunks)[:-1]
        )
    return hashes
