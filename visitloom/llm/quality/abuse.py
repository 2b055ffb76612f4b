"""Detect abusive text with a learned lexicon, since structural heuristics see it as normal prose.

The lexicon is learned by sequential covering. Common abusive words are overrepresented across all
toxic texts. Rare ones, such as those in a language with few labels, are only overrepresented in the
toxic texts that the current lexicon does not cover, so those texts are searched repeatedly until no
new words are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    least,
    log,
    xxhash64,
)

from visitloom.functions.arithmetic import zero_if_null
from visitloom.llm.common.arrays import (
    count_per_run,
    offsets_to_run_ids,
    lookup_positions,
)
from visitloom.llm.common.frames import select_id_and_text, checkpoint_and_free_shuffles
from visitloom.llm.common.words import (
    ngram_hashes,
    split_normalised_words,
    slice_by_text_bytes,
)

# A text is abusive if abusive words make up at least this fraction of the text or of any sliding
# window. A window needs two abusive words, so an isolated match does not flag a long text.
MIN_ABUSIVE_SHARE = 0.003
WINDOW_WORDS = 500

# A word is abusive if it appears in this many distinct bigrams in toxic texts (which excludes words
# from a single heavily duplicated text), and this many times as often as in clean texts.
MIN_DISTINCT_PHRASES = 8
MIN_ODDS = 20

# A rare word needs this many contexts in uncovered toxic texts (any two texts share some word by
# chance), and this many times as many contexts as in clean texts.
MIN_CONTEXTS = 3
MIN_CONTEXT_ODDS = 8

EMPTY_WORD_HASHES = np.empty(0, np.uint64)


def learn_abusive_words(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> np.ndarray:
    """Learn abusive word hashes from at most ``sample_rows`` documents with a ``toxic`` label.

    Labels with a null id or value are ignored. An id with multiple labels is toxic if any of them
    is. Returns an empty array if there are no toxic texts.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    shuffled_labels = labels_by_doc.agg((F.max("toxic") > 0).alias("toxic")).orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    sample = checkpoint_and_free_shuffles(
        select_id_and_text(docs).join(
            broadcast(shuffled_labels.limit(sample_rows)), "doc_id"
        )
    )
    toxic_docs = sample.filter("toxic")
    clean_stats = _compute_word_stats(sample.filter("NOT toxic"), EMPTY_WORD_HASHES)

    words = _find_common_abusive_words(
        _compute_word_stats(toxic_docs, EMPTY_WORD_HASHES), clean_stats
    )
    while len(
        new_words := np.setdiff1d(
            _find_rare_abusive_words(
                _compute_word_stats(toxic_docs, words), clean_stats
            ),
            words,
        )
    ):
        words = np.union1d(words, new_words)
    return words


def is_abusive(texts: pa.Array, abusive_words: np.ndarray) -> np.ndarray:
    """Flag texts in which abusive words reach ``MIN_ABUSIVE_SHARE``, overall or in any window.

    Windows span ``WINDOW_WORDS`` words with a stride of one. A text with no words is never abusive.
    """
    is_match, offsets = _match_abusive_words(texts, abusive_words)
    return _is_abusive_overall(is_match, offsets) | _has_abusive_window(
        is_match, offsets
    )


def _match_abusive_words(
    texts: pa.Array, abusive_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-word mask of lexicon matches and each text's offsets into that mask."""
    words = split_normalised_words(texts)
    return lookup_positions(words.hashes, abusive_words) > 0, words.bounds


def _is_abusive_overall(is_match: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        count_per_run(is_match, offsets) / np.maximum(np.diff(offsets), 1)
        >= MIN_ABUSIVE_SHARE
    )


def _has_abusive_window(is_match: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(is_match)
    last_positions = positions[math.ceil(MIN_ABUSIVE_SHARE * WINDOW_WORDS) - 1 :]
    first_positions = positions[: len(last_positions)]
    text_ids = np.searchsorted(offsets, first_positions, "right") - 1
    in_window = last_positions < np.minimum(
        first_positions + WINDOW_WORDS, offsets[text_ids + 1]
    )
    return np.bincount(text_ids[in_window], minlength=len(offsets) - 1) > 0


def _find_common_abusive_words(
    toxic_stats: DataFrame, clean_stats: DataFrame
) -> np.ndarray:
    is_overrepresented = col("toxic.uses") >= MIN_ODDS * zero_if_null("clean.uses")
    return _collect_matching_words(
        toxic_stats,
        clean_stats,
        is_overrepresented & (col("toxic.phrases") >= MIN_DISTINCT_PHRASES),
    )


def _find_rare_abusive_words(
    toxic_stats: DataFrame, clean_stats: DataFrame
) -> np.ndarray:
    """Return words that are significantly associated with toxic texts.

    A likelihood-ratio test compares each word's fraction of toxic contexts with the fraction across
    all words. To correct for multiple comparisons, the ratio must reach the number of candidates.
    """
    n_candidates, toxic_total = toxic_stats.agg(count("*"), F.sum("contexts")).first()
    if not n_candidates or not (
        clean_total := clean_stats.agg(F.sum("contexts")).first()[0]
    ):
        return EMPTY_WORD_HASHES
    toxic_contexts = col("toxic.contexts")
    clean_contexts = zero_if_null("clean.contexts")

    def log_ratio_term(observed: Column, total: int) -> Column:
        expected = (toxic_contexts + clean_contexts) * (
            total / (toxic_total + clean_total)
        )
        return zero_if_null(observed * log(observed / expected))

    log_likelihood_ratio = log_ratio_term(toxic_contexts, toxic_total) + log_ratio_term(
        clean_contexts, clean_total
    )
    is_overrepresented = (toxic_contexts >= MIN_CONTEXTS) & (
        toxic_contexts >= MIN_CONTEXT_ODDS * clean_contexts
    )
    return _collect_matching_words(
        toxic_stats,
        clean_stats,
        is_overrepresented & (log_likelihood_ratio >= math.log(n_candidates)),
    )


def _collect_matching_words(
    toxic_stats: DataFrame, clean_stats: DataFrame, condition: Column
) -> np.ndarray:
    matches = (
        toxic_stats.alias("toxic")
        .join(clean_stats.alias("clean"), "word", "left")
        .filter(condition)
    )
    return np.sort(matches.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def _compute_word_stats(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """Aggregate usage per ``word``, skipping texts that the ``known`` words flag as abusive overall.

    ``uses`` is the occurrence count and ``phrases`` is the number of distinct following words.
    ``contexts`` is the minimum of ``phrases`` and the number of distinct texts. Both distinct counts
    are popcounts of a 64-bit bitset, so they can underestimate.
    """
    keyed = texts.select("text", xxhash64("text").alias("text_key"))
    schema = "word long, uses long, phrases long, texts long"
    partial_counts = keyed.mapInArrow(
        partial(_count_word_occurrences, known=known), schema
    )
    n_phrases, n_texts = (bit_count(bit_or(name)) for name in ("phrases", "texts"))
    stats = partial_counts.groupBy("word").agg(
        F.sum("uses"), n_phrases, least(n_phrases, n_texts)
    )
    return checkpoint_and_free_shuffles(
        stats.toDF("word", "uses", "phrases", "contexts")
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch], known: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch):
            if len(known):
                # Keep texts flagged only by a window, as they may contain unknown abusive words.
                chunk = chunk.filter(
                    ~_is_abusive_overall(*_match_abusive_words(chunk["text"], known))
                )
            words = split_normalised_words(chunk["text"])
            unique_hashes, word_ids = np.unique(words.hashes, return_inverse=True)
            text_keys = (
                chunk["text_key"]
                .to_numpy()
                .view(np.uint64)[offsets_to_run_ids(words.bounds)]
            )
            yield pa.record_batch(
                {
                    "word": unique_hashes.view(np.int64),
                    "uses": np.bincount(word_ids),
                    "phrases": _build_bitsets(
                        ngram_hashes(words.hashes, 2), word_ids, len(unique_hashes)
                    ),
                    "texts": _build_bitsets(text_keys, word_ids, len(unique_hashes)),
                }
            )


def _build_bitsets(
    hashes: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Build a 64-bit bitset per group, where each hash sets one bit in its group's bitset."""
    bitsets = np.zeros(n_groups, np.uint64)
    np.bitwise_or.at(bitsets, group_ids, np.uint64(1) << (hashes >> 58))
    return bitsets.view(np.int64)
