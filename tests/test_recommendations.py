"""Validate the recommender against brute-force results and known synthetic preferences."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.helpers import append_input_file, assert_same_rows, session
from visitloom import plans
from visitloom.models import factorisation, recommender
from visitloom.models.recommender import Recommender
from visitloom.runtime import create_local_dataframe
from visitloom.sources.tables import read_table


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Fit a recommender on two visitor groups: even IDs buy teas and odd IDs buy tools.

    Each visitor buys all but one item in their category. Visitor IDs overflow a signed
    64-bit integer.
    """
    rows = [
        (f"0{10**19 + visitor}", f"{('tea', 'tool')[visitor % 2]}_{item}", 1 + item % 2)
        for visitor in range(60)
        for item in range(5)
        if item != visitor % 5
    ]
    df = create_local_dataframe(
        spark, rows, "fullVisitorId string, item_id string, interaction_count long"
    )
    return Recommender.fit(df, rank=2)


def test_recommends_held_out_item(two_tastes):
    top_items = two_tastes.recommend(5).toPandas()
    assert len(top_items) == 300
    for visitor, items in top_items.groupby("user_id").item_id:
        assert set(items) == {
            f"{('tea', 'tool')[int(visitor) % 2]}_{item}" for item in range(5)
        }


def test_tiled_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommender, "VISITORS_PER_TILE", 7)
    monkeypatch.setattr(recommender, "ITEMS_PER_TILE", 2)
    user_factors, item_factors = np.split(
        np.random.default_rng(0).normal(size=(63, 4)).astype("float32"), [40]
    )

    def create_factors_df(id_col, factors):
        rows = [(str(index), row) for index, row in enumerate(factors)]
        return create_local_dataframe(
            spark, rows, f"{id_col} string, factors array<float>"
        )

    model = Recommender(
        create_factors_df("fullVisitorId", user_factors),
        create_factors_df("item_id", item_factors),
    )
    scores = user_factors.astype(float) @ item_factors.T.astype(float)
    expected = [
        (str(visitor), position, str(item), row[item])
        for visitor, row in enumerate(scores)
        for position, item in enumerate(np.argsort(-row)[:3], start=1)
    ]
    assert_same_rows(model.recommend(3).collect(), expected)


def test_saved_recommender_reproduces_job_scores(spark, medium_dir, workspace):
    result_df = plans.product_recommendation_job(spark, medium_dir, workspace=workspace)
    top_items = result_df.toPandas()
    purchases = workspace.table("interactions").toPandas().dropna(subset="item_id")
    assert dict(zip(top_items.user_id, top_items.items_bought)) == Counter(
        purchases.fullVisitorId
    )
    hits = top_items.merge(purchases.rename(columns={"fullVisitorId": "user_id"}))
    random_precision = len(purchases) / (
        top_items.user_id.nunique() * purchases.item_id.nunique()
    )
    assert len(hits) / len(top_items) > 5 * random_precision

    for row in workspace.table("recommendation_lists").collect():
        positions, items, scores = zip(*row.recommendations)
        assert positions == (1, 2, 3, 4, 5)
        assert len(set(items)) == 5
        assert list(scores) == sorted(scores, reverse=True)

    model = Recommender.load(spark, workspace.model_path("recommender"))
    rescored = model.score(
        result_df.withColumnRenamed("user_id", "fullVisitorId")
    ).toPandas()
    assert list(rescored.score) == pytest.approx(list(rescored.confidence))

    user_factors, item_factors = (
        dict(df.collect()) for df in (model.visitors, model.items)
    )
    catalogue = sorted(item_factors)
    ranks = {}
    squared_errors = []
    avg_precisions = []
    for visitor, items in purchases.groupby("fullVisitorId").item_id:
        products = (
            np.array([item_factors[item] for item in catalogue]) * user_factors[visitor]
        )
        scores = pd.Series(products.cumsum(axis=1)[:, -1], catalogue)
        percent_ranks = (scores.rank(ascending=False)[items] - 1) / (len(catalogue) - 1)
        ranks |= {
            (visitor, item): percent_rank
            for item, percent_rank in percent_ranks.items()
        }
        squared_errors += list((1 - scores[items]) ** 2)
        positions = np.sort(scores.rank(method="first", ascending=False)[items])
        avg_precisions.append(np.mean(np.arange(1, len(items) + 1) / positions))
    metrics = workspace.table("recommender_evaluation").first()
    assert (metrics.interactions, metrics.unknown) == (len(purchases), 0)
    actual = (
        metrics.average_rank,
        metrics.mean_squared_error,
        metrics.mean_average_precision,
    )
    assert actual == pytest.approx(
        list(map(np.mean, (list(ranks.values()), squared_errors, avg_precisions)))
    )

    ranked_df = plans.stored_recommender_job(
        spark, medium_dir, trained=True, workspace=workspace
    )
    for period, visitor, item, _, is_known, _, rank in ranked_df.collect():
        assert (
            is_known
            == (visitor in user_factors and item in item_factors)
            == (rank is not None)
        )
        assert period == "later" or rank == pytest.approx(ranks.pop((visitor, item)))
    assert not ranks


def test_blocked_als_matches_direct_solution_with_skewed_item(spark, monkeypatch):
    monkeypatch.setattr(factorisation, "PAIRS_PER_BAND", 40)
    monkeypatch.setattr(factorisation, "SUMS_PER_SHELF", 20)
    quantities = np.random.default_rng(0).poisson(0.2, (60, 12))
    quantities[:, 0] += 1
    rows = [
        (f"{v:02}", f"{i:02}", int(quantities[v, i]))
        for v, i in zip(*quantities.nonzero())
    ]
    df = create_local_dataframe(
        spark, rows, "fullVisitorId string, item_id string, interaction_count long"
    )
    one_iter_model, two_iter_model = (
        Recommender.fit(df, rank=3, iterations=n) for n in (1, 2)
    )

    def to_matrix(factors_df):
        return np.array([row.factors for row in sorted(factors_df.collect())])

    def solve_factors(fixed_factors, counts):
        weighted = fixed_factors.T * (1 + 10 * counts)
        l2_penalty = 0.1 * np.count_nonzero(counts) * np.eye(3)
        return np.linalg.solve(
            weighted @ fixed_factors + l2_penalty, weighted @ (counts > 0)
        )

    user_factors = to_matrix(one_iter_model.visitors)
    item_factors = to_matrix(one_iter_model.items)
    assert user_factors == pytest.approx(
        np.array([solve_factors(item_factors, row) for row in quantities]), abs=1e-4
    )
    expected = np.array(
        [solve_factors(user_factors, column) for column in quantities.T]
    )
    assert to_matrix(two_iter_model.items) == pytest.approx(expected, abs=1e-4)


def test_scores_only_pairs_with_known_visitor_and_item(spark, awkward_dir, as_if_large):
    interactions_df = plans.user_item_interactions(spark, awkward_dir).where(
        "item_id IS NOT NULL"
    )
    purchased_pairs = {row[:2] for row in interactions_df.collect()}
    visitors, items = map(set, zip(*purchased_pairs))
    logged_pairs = {
        row[:2] for row in read_table(spark, awkward_dir, "item_score_log").collect()
    }
    scored_df = plans.visitor_item_pair_scores(spark, awkward_dir)
    expected = [
        (
            visitor,
            item,
            visitor in visitors and item in items,
            (visitor, item) in purchased_pairs,
        )
        for visitor, item in logged_pairs
    ]
    assert_same_rows([row[:4] for row in scored_df.collect()], expected)
    mean_scores = (
        scored_df.where("known")
        .toPandas()
        .groupby("bought")
        .predicted_confidence.mean()
    )
    assert mean_scores[True] > mean_scores[False]


def test_returns_no_recommendations_without_purchases(spark, tmp_path):
    append_input_file(tmp_path, "web_sessions", [session()])
    data_dir = append_input_file(
        tmp_path, "item_score_log", [{"fullVisitorId": "1", "item_id": "P_x"}]
    )
    assert plans.product_recommendation_job(spark, data_dir).isEmpty()
    scored_df = plans.visitor_item_pair_scores(spark, data_dir)
    assert scored_df.collect() == [("1", "P_x", False, False, None)]
