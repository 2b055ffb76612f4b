"""Tests for injected benchmark leaks, latent space accuracy vs. exact SVD, and overlap metrics."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows
from tests.llm.brute_force import longest_common_subsequence
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words
from visitloom.llm.common.arrays import lookup_positions
from visitloom.llm.common.words import split_normalised_words
from visitloom.llm.decontamination.latent import fit_latent_space, compute_idf
from visitloom.llm.decontamination.overlap import measure_overlap, passage_lcs
from visitloom.llm.decontamination.passages import EncodedTexts, to_bundles
from visitloom.llm.decontamination.search import (
    SearchSettings,
    find_leaks,
    flag_contaminated,
)
from visitloom.runtime import create_local_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"


def test_both_lcs_implementations_match_brute_force():
    passages, queries = np.random.default_rng(0).integers(6, size=(2, 200, 32))
    items = [query[query > 0] for query in queries]
    expected = list(map(longest_common_subsequence, passages, items))
    assert passage_lcs(passages, queries).tolist() == expected
    overlaps = [measure_overlap(*pair, np.ones(6)) for pair in zip(items, passages)]
    assert [overlap.lcs_words for overlap in overlaps] == expected


def test_latent_space_approximates_exact_svd(spark):
    rng = random.Random(11)
    items, texts = ([prose(rng, size) for _ in range(60)] for size in (25, 200))
    vocabulary = np.unique(split_normalised_words(pa.array(items)).hashes)

    def to_term_sets(batch):
        tokens = split_normalised_words(pa.array(batch))
        return (
            EncodedTexts(lookup_positions(tokens.hashes, vocabulary), tokens.bounds)
            .passages()
            .term_sets()
        )

    docs = documents(spark, enumerate(texts)).withColumn("text_key", col("doc_id"))
    bundles = to_bundles(docs.repartition(3), vocabulary)
    idf, sq_norm = compute_idf(bundles, to_term_sets(items), len(vocabulary) + 1)
    latent_space = fit_latent_space(
        bundles, to_term_sets(items), idf, sq_norm, rank=40, seed=0
    )

    benchmark, corpus = (
        np.eye(len(idf))[to_term_sets(batch)].sum(axis=1) * idf
        for batch in (items, texts)
    )
    assert sq_norm == pytest.approx((corpus**2).sum())
    matrix = np.vstack(
        [
            benchmark / np.linalg.norm(benchmark, axis=1)[:, None],
            corpus * np.sqrt(60 / sq_norm),
        ]
    )
    basis = latent_space.term_vectors[1:] / idf[1:, None]
    assert basis.T @ basis == pytest.approx(np.eye(40), abs=1e-4)
    svd_energy = (np.linalg.svdvals(matrix)[:40] ** 2).sum()
    assert ((matrix[:, 1:] @ basis) ** 2).sum() > 0.95 * svd_energy


def test_detects_copies_excerpts_and_paraphrases_without_false_positives(spark):
    rng = random.Random(12)
    items = [words(rng, rng.randint(30, 70)) for _ in range(300)]
    benchmark = [
        (n, " ".join(item), f"answer {n} exactly") for n, item in enumerate(items)
    ]

    def replace_words(item, period, offsets):
        return [
            f"other{i}" if i % period in offsets else word
            for i, word in enumerate(item)
        ]

    cases = [
        ("verbatim", lambda n: [word.upper() + "," for word in items[n]]),
        ("verbatim", lambda n: items[n][5:27]),
        ("edited", lambda n: replace_words(items[n], 7, [3])),
        (
            "paraphrase",
            lambda n: [*replace_words(items[n], 5, [1, 3]), benchmark[n][2]],
        ),
        (None, lambda n: replace_words(items[n], 5, [1, 3])),
        (None, lambda n: sorted(items[n])),
        (None, lambda n: [benchmark[n][2]]),
    ]
    rows, expected = [], set()
    for n in range(280):
        verdict, make_variant = cases[n % len(cases)]
        padding = [
            prose(rng, rng.randrange(20_000 if n == 0 else 200)) for _ in range(2)
        ]
        rows.append((n, " ".join([padding[0], *make_variant(n), padding[1]])))
        expected |= {(n, n, verdict)} if verdict else set()

    benchmark_df = create_local_dataframe(
        spark, benchmark, BENCHMARK_SCHEMA + ", answer string"
    )
    leaks = find_leaks(
        documents(spark, rows), benchmark_df, SearchSettings(batch_bytes=50_000)
    )
    actual = set(leaks.select("doc_id", "item_id", "verdict").collect())
    assert actual <= expected
    assert {verdict for *_, verdict in expected - actual} <= {"paraphrase"}
    assert len(expected - actual) <= 4


@pytest.mark.parametrize(
    "common", [False, True], ids=["rare", "in a third of the documents"]
)
def test_detects_minimum_length_verbatim_excerpts_at_every_offset(spark, common):
    rng = random.Random(14)
    items = [words(rng, 60) for _ in range(300)] + [words(rng, n) for n in range(5, 13)]
    items.append(items[0][20:40] + words(rng, 30))
    excerpts = [
        (
            items[0][20 : 20 + size]
            if common
            else rng.choice(items[:300])[start : start + size]
        )
        for size in range(13, 17)
        for start in range(61 - size)
    ] + items[300:308] * 3
    texts = [
        words(rng, n % 48) + excerpt + words(rng, 40)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [words(rng, 80) for _ in range(2 * len(texts))]
    texts += [items[1][:12], items[1][12:24], items[1][-13:]]

    def get_ngrams(tokens, size):
        return {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}

    item_ngrams = [get_ngrams(item, min(len(item), 13)) for item in items]
    doc_ngrams = [
        set().union(*(get_ngrams(text, size) for size in range(5, 14)))
        for text in texts
    ]
    expected = {
        (n, m)
        for n, a in enumerate(doc_ngrams)
        for m, b in enumerate(item_ngrams)
        if a & b
    }
    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    leaks = find_leaks(documents(spark, enumerate(map(" ".join, texts))), benchmark_df)
    actual = set(
        leaks.filter("verdict = 'verbatim'").select("doc_id", "item_id").collect()
    )
    assert len(actual) == len(expected)
    assert actual == expected


def test_flag_contaminated_handles_edge_case_documents_and_items(spark):
    item = prose(random.Random(13), 9)
    items = [(7, item), (7, item), (None, "a b c d e f"), (1, None), (2, ""), (3, "x")]
    contaminated = [
        (None, item, 7),
        (1, item, 7),
        (1, item, 7),
        (2, "A b c d e f!", None),
    ]
    clean = [
        (1, "same id, other text"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs = documents(
        spark, [*(row[:2] for row in contaminated), *clean], "item_id", "text_key"
    )
    flagged_df = flag_contaminated(
        docs, create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    columns = "doc_id", "text", "item_id", "contaminated", "n_items", "text_key"
    assert_same_rows(
        flagged_df.select(*columns).collect(),
        [(*row, True, 1, "mine") for row in contaminated]
        + [(*row, None, False, 0, "mine") for row in clean],
    )
