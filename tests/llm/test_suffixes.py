"""Tests for substring deduplication (against brute force) and loser-tree merging (against sort)."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from visitloom.llm.suffixes import dedup, runs
from visitloom.llm.suffixes.dedup import remove_repeated_substrings


def common_prefix_lengths(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def front_coded(strings):
    prefix_lengths = common_prefix_lengths(strings)
    suffixes = b"".join(
        string[prefix_len:] for string, prefix_len in zip(strings, prefix_lengths)
    )
    return runs.decode_run(prefix_lengths, map(len, strings), suffixes)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=5).map(str.encode)).map(sorted), max_size=9
    )
)
def test_merge_runs_yields_sorted_order_and_common_prefix_lengths(sorted_runs):
    merged = list(runs.merge_runs([front_coded(run) for run in sorted_runs]))
    readers = list(map(iter, sorted_runs))
    strings = [next(readers[run_index]) for run_index, _ in merged]
    assert strings == sorted(string for run in sorted_runs for string in run)
    assert [prefix_len for _, prefix_len in merged] == common_prefix_lengths(strings)


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    start_offsets = []
    original_compare = runs._compare

    def compare_spy(left, right, prefix_len):
        start_offsets.append(prefix_len)
        return original_compare(left, right, prefix_len)

    monkeypatch.setattr(runs, "_compare", compare_spy)
    sorted_runs = [
        [b"p" * 50 + b"%03d" % n for n in range(first, 400, 4)] for first in range(4)
    ]
    assert len(list(runs.merge_runs(list(map(front_coded, sorted_runs))))) == 400
    assert sum(offset < 50 for offset in start_offsets) == 3


def assert_matches_brute_force(docs, ordered_rows, min_length):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            spans,
            kept_bytes,
            kept_bytes.decode(errors="replace"),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            ordered_rows,
            remove_duplicate_substrings([text for _, text in ordered_rows], min_length),
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.removed)),
            bytes(row.kept),
            row.text,
        )
        for row in remove_repeated_substrings(docs, min_length).collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("hot_head", [dedup.HOT_HEAD, 2])
def test_deduplicates_shared_passages_exact_copies_and_periodic_text(
    spark, monkeypatch, hot_head
):
    monkeypatch.setattr(dedup, "HOT_HEAD", hot_head)
    rng = random.Random(2)
    passage = prose(rng, 80)
    long_text = prose(rng, 30_000)
    texts = [f"{n}|{passage[n : 2 * n + 80]}#{prose(rng, n)}" for n in range(60)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 900),
        long_text,
        "ab" * 400,
        "a" * 100,
        "a" * 101,
        "\0" * 300,
    ]
    text_to_split = prose(rng, 22)
    texts += [text_to_split[:70], text_to_split[70:], text_to_split, *EDGE_CASE_TEXTS]
    rows = sorted(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(documents(spark, rows).repartition(3), rows, 100)


@pytest.mark.parametrize("length", [1, 5, 12, 20])
def test_short_min_lengths_match_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = (
        "".join(rng.choices("a\0é", [5, 3, 1], k=rng.randrange(90))) for _ in range(80)
    )
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, length)


def test_keeps_one_occurrence_with_duplicate_rows_and_null_ids(spark):
    text = prose(random.Random(3), 40)
    rows = [(1, text), (1, text), (1, text + " more"), (None, "Before. " + text)]
    assert_matches_brute_force(
        documents(spark, rows[::-1], "block", "kept", "bucket"), rows, 100
    )
