"""Tests for collision-counting nearest neighbour search against exact inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import top_k_by_inner_product
from visitloom.llm import neighbours
from visitloom.llm.neighbours import (
    CollisionIndex,
    CollisionSettings,
    nearest_neighbours,
)
from visitloom.runtime import create_local_dataframe

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("spread", "most_verified"), [(0.0, 0.25), (0.3, 1.0)])
def test_index_achieves_high_recall_without_full_scan(spread, most_verified):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(10_000, 64))
    vectors *= (
        rng.lognormal(0, spread, (10_000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    index = CollisionIndex(np.arange(10_000), vectors, CollisionSettings())
    hits = [
        np.isin(
            index.search(n, vectors[n], 20)[0], top_k_by_inner_product(vectors, n, 20)
        )
        for n in range(40)
    ]
    assert np.mean(hits) > 0.95
    assert index.verified < most_verified * 40 * 10_000


def test_tiled_search_returns_exact_scores_in_rank_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEGMENT_VALUES", 64 * 700)
    vectors = (
        np.random.default_rng(1).normal(size=(2000, 24)).astype("float32").astype(float)
    )
    vectors[1000:1600] = 3 * vectors[1000]
    df = create_local_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    actual = nearest_neighbours(df, df.where("vec_id % 100 = 0"), 10).toPandas()
    recalls = {}
    for query, rows in actual.sort_values("rank").groupby("query_id"):
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows.score) == pytest.approx(
            vectors[rows.vec_id] @ vectors[query], rel=1e-12
        )
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            zip(-rows.score, rows.vec_id)
        )
        recalls[query] = rows.vec_id.isin(
            top_k_by_inner_product(vectors, query, 10)
        ).mean()
    assert list(recalls) == list(range(0, 2000, 100))
    assert recalls[1100] == 1
    assert np.mean(list(recalls.values())) > 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-2, 0]),
        (2, [0, 1]),
        (2, [0, 1]),
        (3, [1, 1, 1]),
        (4, [-1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {"score": lit(1), "group": lit(1)}
    )
    actual = nearest_neighbours(df, df.where("vec_id IS DISTINCT FROM 1")).collect()
    assert sorted(actual) == [
        (0, 1, 2, 0),
        (0, 2, 2, 0),
        (0, 3, 1, -2),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
    ]
