"""Tests for shared utilities: tokenization, fingerprint counts, row order, connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import find_component_roots
from tests.llm.corpora import documents
from visitloom.llm.common.blocks import TextBlocks, lookup_fingerprint_counts
from visitloom.llm.common.components import connected_components
from visitloom.llm.common.frames import file_order_keys
from visitloom.llm.common.words import (
    split_normalised_words,
    split_on_whitespace,
    slice_by_text_bytes,
)
from visitloom.runtime import create_local_dataframe


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\0é", max_size=60), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    tokenized = split_on_whitespace(pa.array([None, *texts], pa.string()).slice(1))
    expected = [(text or "").encode().split() for text in texts]
    assert np.diff(tokenized.bounds).tolist() == list(map(len, expected))
    tokens = [word for words in expected for word in words]
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes))
        == len(set(zip(tokens, tokenized.hashes)))
    )


def test_normalised_words_ignore_unicode_case_and_punctuation():
    tokenized = split_normalised_words(
        pa.array(["«ÉTÉ»—it’s OK! 文字。", "été it s ok 文 字"])
    )
    actual, expected = np.split(tokenized.hashes, tokenized.bounds[1:2])
    assert actual.tolist() == expected.tolist()


def test_slices_cover_each_row_once_and_isolate_oversized_text():
    table = pa.table({"text": ["aa", None, "bb", "c" * 9, "d"]})
    slices = [batch["text"].to_pylist() for batch in slice_by_text_bytes(table, 4)]
    assert slices == [["aa", None, "bb"], ["c" * 9], ["d"]]


def test_fingerprint_counts_aggregate_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(str(rng.randrange(900)) for _ in range(5))) for n in range(200)
    ]
    blocks = TextBlocks.of(documents(spark, rows))
    n_buckets = blocks.count

    def fingerprint(block):
        return (split_on_whitespace(block["text"]).hashes >> 6).view(np.int64)

    def get_counts(block, counts):
        tokens = " ".join(block["text"].to_pylist()).split()
        return pa.table(
            {
                "word": tokens,
                "n": lookup_fingerprint_counts(fingerprint(block), counts, n_buckets),
            }
        )

    actual = blocks.deliver(
        blocks.census(fingerprint), get_counts, "word string, n long"
    ).collect()
    assert set(actual) == set(
        Counter(" ".join(text for _, text in rows).split()).items()
    )


def test_connected_components_span_partitions(spark, as_if_large):
    nodes = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(nodes[:30], nodes[1:30]),
        *((nodes[30], n) for n in nodes[30:90]),
        (500, 501),
    ] * 2
    roots = find_component_roots([*nodes, 500, 501], edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_file_order_keys_restore_write_order(spark, tmp_path):
    df = spark.range(9, -1, -1, 3)
    df.write.parquet(str(tmp_path / "rows"))
    parquet_df = spark.read.parquet(str(tmp_path / "rows"))
    assert parquet_df.orderBy(*file_order_keys(parquet_df)).collect() == df.collect()
    assert (
        file_order_keys(df) == file_order_keys(parquet_df.groupBy("id").count()) == []
    )
