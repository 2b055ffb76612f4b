"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.brute_force import jaccard_edges, shingles, find_component_roots
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    words,
)
from visitloom.llm import jaccard
from visitloom.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    suffix_distance_bound,
)


@pytest.fixture(scope="module")
def texts():
    """Build borderline near-duplicates, chained overlaps, exact duplicates and short texts."""
    rng, corpus = random.Random(4), []
    for size in (30, 60, 200):
        original = prose(rng, size)
        corpus += [
            replace_random_words(rng, original, rng.randint(1, size // 40 + 1))
            for _ in range(25)
        ]
    tokens = words(rng, 200)
    corpus += [" ".join(tokens[i : i + rng.randint(55, 65)]) for i in range(0, 130, 2)]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(120)]
    corpus += [
        corpus[0].upper(),
        corpus[1].replace(" ", "\t\n"),
        *corpus[:9],
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(zip(rng.sample(range(-999, 999), len(corpus)), corpus))


@pytest.mark.parametrize(("size", "threshold"), [(4, "0.85"), (5, "0.8")])
def test_components_and_edges_match_brute_force(
    spark, monkeypatch, texts, size, threshold
):
    monkeypatch.setattr(jaccard, "SETS_PER_TILE", 7)
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = jaccard_edges(shingle_sets, threshold)
    roots = find_component_roots(list(shingle_sets), list(edges))
    join = JaccardJoin.of(documents(spark, texts.items()), size, float(threshold))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]
    assert_same_rows(join.components().collect(), expected)

    canonical = find_component_roots(
        list(shingle_sets), [pair for pair, value in edges.items() if value == 1]
    )
    expected_edges = [
        (a, b, float(v))
        for (a, b), v in edges.items()
        if (canonical[a], canonical[b]) == (a, b)
    ]
    assert_same_rows(join.links().collect(), expected_edges)
    assert dict(join.copies().collect()) == {
        n: root for n, root in canonical.items() if n != root
    }


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    def make_text(n_words, prefix):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    at_threshold = [(1, make_text(104, "a")), (2, make_text(84, "a"))]
    below_threshold = [(3, make_text(104, "b")), (4, make_text(83, "b"))]
    edge_cases = [(5, None), (6, None), (None, "same"), (None, "same"), (7, "twice")]
    rows = [*at_threshold, *below_threshold, *edge_cases, (7, "twice")]
    docs = documents(spark, rows, "component_id", "_turn")
    expected = [
        (*row, "mine", "mine")
        for row in [at_threshold[0], *below_threshold, *edge_cases]
    ]
    assert_same_rows(drop_near_duplicates(docs).collect(), expected)


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 99), min_size=1)] * 2)
def test_suffix_bound_never_exceeds_hamming_distance(left, right):
    bound = suffix_distance_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert abs(len(left) - len(right)) <= bound <= len(left ^ right)
