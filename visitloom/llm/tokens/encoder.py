"""Tokenize text columns with a ``tokenizers`` model, caching the ids of each distinct word.

A byte-level BPE pre-tokenizes text with a fixed regex, and tokens never cross those splits.
Splitting text where the regex is guaranteed to split therefore leaves the token ids unchanged. The
resulting segments repeat often, so their ids are cached. Other tokenizer types encode whole texts.
"""

from __future__ import annotations

import json
import string
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from visitloom.llm.common.arrays import lengths_to_offsets, from_binary, to_binary

# Per-worker cache limit. New segments are not cached once segments and their ids reach this size.
MEMO_BYTES = 96 * 2**20

_GAPS, _STOPS = " \t\r\n", ".,;:!?"
_GAP, _SOLID, _ALPHANUMERIC, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
# UTF-8 characters that start with these bytes are never whitespace.
_BYTE_CLASSES[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _SOLID
_BYTE_CLASSES[list(_GAPS.encode())] = _GAP
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
_BYTE_CLASSES[list(_STOPS.encode())] |= _STOP

_WORDS_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, definition: str) -> None:
        self._cuttable = _is_plain_byte_level_bpe(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        if not self._cuttable:
            ids = self._encode_each(texts.fill_null("").to_pylist())
            return ids.flatten().to_numpy(), lengths_to_offsets(
                ids.value_lengths().to_numpy()
            )
        data, text_offsets = from_binary(texts)
        splits = _find_safe_split_points(data, text_offsets)
        segments = to_binary(data, splits).dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        segment_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            segment_offsets[np.searchsorted(splits, text_offsets)],
        )

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct segments, encoding only cache misses."""
        match_indices = pc.index_in(self._pieces, segments)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        new_ids = self._encode_pieces(segments.take(misses))
        ids = pa.concat_arrays([self._ids.filter(match_indices.is_valid()), new_ids])
        if self._pieces.nbytes + self._ids.nbytes < MEMO_BYTES:
            self._pieces = pa.concat_arrays([self._pieces, segments.take(misses)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments, batching space-prefixed words and splitting their ids by byte length."""
        data, offsets = from_binary(segments)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_word = (data[offsets[:-1]] == ord(" ")) & (
            _BYTE_CLASSES[second_bytes] & _SOLID > 0
        )
        strings = segments.cast(pa.string())

        joined_words = map(
            "".join, batched(strings.filter(is_word).to_pylist(), _WORDS_PER_CALL)
        )
        ids = self._encode_each(list(joined_words)).flatten()
        token_ends = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        word_offsets = np.searchsorted(
            token_ends, lengths_to_offsets(np.diff(offsets)[is_word])
        )
        word_ids = pa.ListArray.from_arrays(word_offsets.astype(np.int32), ids)
        all_ids = pa.concat_arrays(
            [word_ids, self._encode_each(strings.filter(~is_word).to_pylist())]
        )
        return all_ids.take(np.argsort(np.argsort(~is_word, kind="stable")))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            encode(list(batch)) for batch in batched(texts, 256)
        )
        return pa.array((encoding.ids for encoding in encodings), _TOKEN_IDS_TYPE)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for a plain byte-level BPE whose added tokens are unaffected by pre-splitting."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(_GAPS + _STOPS)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the text can be split without changing its tokenization.

    Splits fall around the last whitespace before a non-whitespace character, and between a word and
    trailing punctuation. A space stays with the next character, as in the pre-tokenizer regex.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    is_last_whitespace = (
        (classes[:-1] == _GAP) & (classes[1:] & _SOLID > 0) & ~is_split[1:-1]
    )
    is_split[:-2] |= is_last_whitespace
    is_split[1:-1] |= is_last_whitespace & (data[:-1] != ord(" "))
    is_split[1:-1] |= (classes[:-1] & _ALPHANUMERIC > 0) & (classes[1:] & _STOP > 0)
    return np.flatnonzero(is_split)
