"""Input signals for the quality classifier: heuristic votes and hashed features."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from visitloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    equal_run_offsets,
    count_per_run,
    offsets_to_run_ids,
    lookup_positions,
    mix64,
)
from visitloom.llm.common.words import Words, ngram_hashes, split_on_whitespace
from visitloom.llm.quality.scorer import SparseRows

# Words hash into the lower half of the feature space, and word-shape bigrams into the upper half.
FEATURE_BITS = 16

# Ratios computed over fewer words than this are too noisy to label a text as junk.
MIN_WORDS_FOR_JUNK_VOTE = 12

# Number of bytes that count as one word of evidence, whether or not the text uses spaces.
BYTES_PER_WORD = 8

# A run of this many bytes without whitespace is longer than any real word and most URLs.
OVERLONG_BYTES = 100


class Labeller(NamedTuple):
    """Votes good at or beyond ``good``, junk at or beyond ``junk``, and abstains in between."""

    measure: str
    good: float
    junk: float


# Each measure is a fraction of a text's words, except the last, which is a fraction of its bytes.
# The measures overlap so that their accuracies can be estimated from their agreement.
LABELLERS = (
    Labeller("fresh_and_plain", good=0.7, junk=0.45),
    Labeller("in_flowing_phrases", good=0.4, junk=0.25),
    Labeller("linking_words", good=0.1, junk=0.01),
    Labeller("with_symbols", good=-np.inf, junk=0.25),
    Labeller("without_letters", good=-np.inf, junk=0.3),
    Labeller("in_capitals", good=-np.inf, junk=0.4),
    Labeller("with_runs_of_marks", good=-np.inf, junk=0.3),
    Labeller("stuttered", good=-np.inf, junk=0.3),
    Labeller("in_repeated_phrases", good=-np.inf, junk=0.6),
    Labeller("in_overlong_words", good=-np.inf, junk=0.5),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by at this from are
    der die und das den von zu mit ist des sich auf für nicht ein eine
    le la les de et un une du en que qui dans pour sur est
    el los las y del se por con para no es una
"""

_OTHER, _LOWER, _UPPER, _DIGIT, _STOP, _BANG, _SYMBOL, _FOREIGN = range(8)
_CHAR_CLASSES = np.full(256, _OTHER, np.uint8)
_CHAR_CLASSES[list(string.ascii_lowercase.encode())] = _LOWER
_CHAR_CLASSES[list(string.ascii_uppercase.encode())] = _UPPER
_CHAR_CLASSES[list(string.digits.encode())] = _DIGIT
_CHAR_CLASSES[list(string.punctuation.encode())] = _SYMBOL
_CHAR_CLASSES[list(b".,;:'\"()-")] = _STOP
_CHAR_CLASSES[list(b"!?")] = _BANG
_CHAR_CLASSES[0x80:] = _FOREIGN
_IS_LETTER = np.isin(np.arange(8), [_LOWER, _UPPER, _FOREIGN])
_IS_BANG_OR_SYMBOL = np.isin(np.arange(8), [_BANG, _SYMBOL])
# UTF-8 lead bytes of three-byte letters, which include the scripts written without spaces.
_STARTS_WIDE_LETTER = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA)])


class Signals:
    """Tokenised texts, with each word's leading and trailing character classes and repetition flags.

    ``evidence`` is a text's effective word count: the maximum of its word count, its byte count
    divided by ``BYTES_PER_WORD``, and its symbol count. ``overlong_share`` is the fraction of its
    bytes in overlong words.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = split_on_whitespace(texts)
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._owners = offsets_to_run_ids(words.bounds)
        self.n_words = np.diff(words.bounds)
        lengths = _word_lengths(words)
        total_bytes = np.bincount(self._owners, lengths, len(texts))
        overlong_bytes = np.bincount(
            self._owners, lengths * (lengths >= OVERLONG_BYTES), len(texts)
        )
        self.overlong_share = overlong_bytes / np.maximum(total_bytes, 1)
        byte_offsets = np.append(words.starts, len(words.letters))[words.bounds]
        n_symbols = count_per_run(_CHAR_CLASSES[words.letters] == _SYMBOL, byte_offsets)
        self.evidence = np.max(
            [self.n_words, total_bytes / BYTES_PER_WORD, n_symbols], axis=0
        )
        self._first, self._before_last, self._last = (
            _CHAR_CLASSES[words.letters[positions]]
            for positions in (words.starts, words.ends - 2, words.ends - 1)
        )
        self._second = _CHAR_CLASSES[words.letters[words.starts + 1]]
        salted_hashes = words.hashes + self._owners.view(np.uint64) * GOLDEN_GAMMA
        self._stuttered = np.diff(salted_hashes, prepend=np.uint64(0)) == 0
        self._repeated = _flag_duplicate_hashes(ngram_hashes(salted_hashes, 3))

    def votes(self) -> np.ndarray:
        """Return the text-by-labeller vote matrix: 1 for good, -1 for junk, 0 for abstain."""
        shares = self._shares()
        long_enough = self.evidence >= MIN_WORDS_FOR_JUNK_VOTE
        votes = np.zeros((len(self.n_words), len(LABELLERS)), np.int8)
        for column, (measure, good_threshold, junk_threshold) in zip(
            votes.T, LABELLERS
        ):
            direction = np.sign(good_threshold - junk_threshold)
            column[
                (shares[measure] * direction >= good_threshold * direction)
                & (self.n_words > 0)
            ] = 1
            column[
                (shares[measure] * direction <= junk_threshold * direction)
                & long_enough
            ] = -1
        return votes

    def features(self) -> SparseRows:
        """Return a sparse feature row per text, with values of ``sqrt(count / n_words)``.

        Each word contributes a unigram and a bigram of its shape and the next word's shape. A shape
        encodes the first and last character classes and whether the word or its trigram repeats.
        """
        shapes = (
            self._first | self._last << 3 | self._stuttered << 6 | self._repeated << 7
        )
        next_shapes = np.append(shapes, 0)
        next_shapes[self._bounds] = 0
        shape_bigrams = mix64((shapes << 8 | next_shapes[1:]).astype(np.uint64))
        flat_indices = self._owners << FEATURE_BITS
        hash_groups = self._hashes >> 1, shape_bigrams | 2**63
        feature_ids = [
            (hashes >> (64 - FEATURE_BITS)).view(np.int64) for hashes in hash_groups
        ]
        flat_indices = np.sort(
            np.concatenate([flat_indices | ids for ids in feature_ids])
        )
        run_offsets = equal_run_offsets(flat_indices)
        flat_indices = flat_indices[run_offsets[:-1]]
        text_ids = flat_indices >> FEATURE_BITS
        row_offsets = np.searchsorted(text_ids, np.arange(len(self._bounds)))
        values = np.sqrt(np.diff(run_offsets) / self.n_words[text_ids]).astype(
            np.float32
        )
        return SparseRows(
            row_offsets, (flat_indices % 2**FEATURE_BITS).astype(np.uint16), values
        )

    def _shares(self) -> dict[str, np.ndarray]:
        first, last = self._first, self._last
        is_uppercase = (first == _UPPER) & (self._second == _UPPER)
        is_plain = (
            _IS_LETTER[first]
            & ~is_uppercase
            & (last != _SYMBOL)
            & ~_IS_BANG_OR_SYMBOL[self._before_last]
        )
        is_prose = is_plain & ~self._stuttered & ~self._repeated
        # Whether the next word is also plain and not repeated; always true for a text's last word.
        next_is_prose = np.append(is_prose, True)
        next_is_prose[self._bounds] = True
        is_stop_word = (
            lookup_positions(
                self._hashes, split_on_whitespace(pa.array([STOP_WORDS])).hashes
            )
            > 0
        )
        flags = {
            "fresh_and_plain": is_prose,
            "in_flowing_phrases": is_prose & next_is_prose[1:],
            "linking_words": is_stop_word & is_prose & next_is_prose[1:],
            "with_symbols": (first == _SYMBOL) | (last == _SYMBOL),
            "without_letters": ~(
                _IS_LETTER[first] | _IS_LETTER[self._second] | _IS_LETTER[last]
            ),
            "in_capitals": is_uppercase,
            "with_runs_of_marks": _IS_BANG_OR_SYMBOL[last]
            & _IS_BANG_OR_SYMBOL[self._before_last],
            "stuttered": self._stuttered,
            "in_repeated_phrases": self._repeated,
        }
        word_counts = np.maximum(self.n_words, 1)
        shares = {
            name: count_per_run(flag, self._bounds) / word_counts
            for name, flag in flags.items()
        }
        return shares | {"in_overlong_words": self.overlong_share}


def _word_lengths(words: Words) -> np.ndarray:
    """Return word lengths in bytes, capped at ``BYTES_PER_WORD`` for scripts written without spaces."""
    lengths = words.ends - words.starts
    wide_positions = np.flatnonzero(_STARTS_WIDE_LETTER[words.letters])
    wide_counts = np.bincount(
        np.searchsorted(words.ends, wide_positions, "right"), minlength=len(lengths)
    )
    return np.where(
        3 * wide_counts > lengths / 2, np.minimum(lengths, BYTES_PER_WORD), lengths
    )


def _flag_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Flag repeats of an earlier hash, comparing only the bits left after packing in the index."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicate_keys = sorted_keys[1:][np.diff(sorted_keys >> index_bits) == 0]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys % 2**index_bits] = True
    return is_duplicate
