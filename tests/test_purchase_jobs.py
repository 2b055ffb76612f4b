"""Validate samples, splits, model inputs and purchase models against the source sessions."""

from collections import Counter

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    assert_valid_classifier_metrics,
    load_training_sessions,
    z_scores,
)
from visitloom import plans
from visitloom.features.sessions import sales_sessions, session_extract
from visitloom.models.predictor import Predictor
from visitloom.periods import TRAINING_YEAR
from visitloom.plans.purchases.prediction import PURCHASE
from visitloom.sources.chunks import ChunkDirectory
from visitloom.sources.tables import read_sessions

SLOTS = {
    "source": "source_slot",
    "deviceCategory": "device_slot",
    "country": "country_slot",
}


def test_sampled_extract_stages_ten_percent_of_each_day_unchanged(
    spark, data_dir, tmp_path
):
    first_run, second_run = (
        plans.sampled_extract_job(spark, data_dir, folder=str(tmp_path)).collect()
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    extract_rows = session_extract(
        read_sessions(spark, data_dir, TRAINING_YEAR)
    ).collect()
    daily_counts = Counter(row.date for row in extract_rows)
    expected_counts = Counter(
        {day: round(count / 10) for day, count in daily_counts.items()}
    )
    assert Counter(row.date for row in first_run) == expected_counts
    staged_rows = (
        ChunkDirectory(spark, str(tmp_path), TRAINING_YEAR)
        .read()
        .drop("chunk")
        .collect()
    )
    assert Counter(map(repr, staged_rows)) <= Counter(map(repr, extract_rows))


def test_holdout_contains_twenty_percent_of_session_keys(spark, medium_dir):
    result = plans.session_holdout_split(spark, medium_dir).toPandas()
    assert Counter(result.session_id) == Counter(
        load_training_sessions(medium_dir).session_id
    )
    splits = result.groupby("session_id").split
    assert splits.nunique().max() == 1
    assert (splits.first() == "test").mean() == pytest.approx(0.2, abs=0.015)


def test_features_are_standardised_and_one_hot_encoded(
    spark, data_dir, workspace, as_if_large
):
    result = plans.assemble_model_inputs(spark, data_dir, workspace=workspace).collect()
    sessions = load_training_sessions(data_dir)
    scaled_features = z_scores(sessions[["pageviews", "timeOnSite"]]).fillna(0)
    expected = sessions[["session_id", *SLOTS]].join(scaled_features)
    assert_same_rows([row[:6] for row in result], expected.itertuples(index=False))

    feature_map = {
        row.position: row[1:] for row in workspace.table("vector_positions").collect()
    }
    assert {row.width for row in result} == {max(feature_map) + 1}
    for row in result:
        assert [feature_map[row[slot]] for slot in SLOTS.values()] == [
            (f, row[f]) for f in SLOTS
        ]


def test_hashed_feature_indices_match_session_vectors(spark, data_dir, workspace):
    result = plans.hash_session_categories(
        spark, data_dir, width=16, workspace=workspace
    ).collect()
    index_by_category = {row[:2]: row.slot for row in result}
    category_counts = Counter()
    for row in workspace.table("hashed_sessions").collect():
        categories = [
            (feature, row[feature]) for feature in SLOTS if row[feature] is not None
        ]
        category_counts.update(categories)
        index_counts = Counter(index_by_category[category] for category in categories)
        assert list(row.inputs.toArray()) == [
            index_counts[index] for index in range(16)
        ]
    assert category_counts == {row[:2]: row.sessions for row in result}


def test_saved_purchase_models_reproduce_evaluation_results(
    spark, medium_dir, workspace
):
    result = plans.purchase_prediction_job(
        spark, medium_dir, workspace=workspace
    ).toPandas()
    sessions = load_training_sessions(medium_dir)
    assert_valid_classifier_metrics(
        result, len(sessions), (sessions.transactions > 0).sum()
    )
    assert len(result) == 4
    assert result.roc_auc.min() > 0.8
    sales_df = sales_sessions(read_sessions(spark, medium_dir, TRAINING_YEAR))
    unlabelled_df = sales_df.drop("transactions", "revenue")
    for name in map(PURCHASE.model_name, result.model):
        scored_df = Predictor.load(spark, workspace.model_path(name)).classify(
            unlabelled_df
        )
        metrics = workspace.table(f"{name}_evaluation").first()
        assert (
            scored_df.where("predicted_made_purchase = 1").count()
            == metrics.tp + metrics.fp
        )


def test_balanced_network_centres_class_means_on_decision_threshold(spark, data_dir):
    scores = plans.balanced_neural_purchase_scores(spark, data_dir).toPandas()
    assert len(scores) == len(load_training_sessions(data_dir))
    assert scores.probability.between(0, 1).all()
    assert list(scores.predicted_made_purchase) == list(scores.probability > 0.5)
    non_buyer_mean, buyer_mean = scores.groupby("made_purchase").probability.mean()
    assert buyer_mean > non_buyer_mean
    assert (buyer_mean + non_buyer_mean) / 2 == pytest.approx(0.5, abs=0.05)


def test_sales_forest_beats_mean_baseline_on_test_set(spark, medium_dir, workspace):
    rows = plans.sales_count_prediction_job(
        spark, medium_dir, workspace=workspace
    ).toPandas()
    sessions = load_training_sessions(medium_dir)
    expected_labels = Counter(zip(sessions.session_id, sessions.transactions.fillna(0)))
    assert Counter(zip(rows.session_id, rows.actual)) == expected_labels
    test_rows = rows[rows.split == "test"]
    metrics = workspace.table("sales_count_errors").first()
    assert metrics.mse == pytest.approx(
        np.mean((test_rows.actual - test_rows.predicted) ** 2)
    )
    assert metrics.r2 == pytest.approx(1 - metrics.mse / test_rows.actual.var(ddof=0))
    assert metrics.r2 > 0.1
    assert workspace.table("sales_count_grid").toPandas().sessions.sum() == len(
        test_rows
    )
    assert workspace.table("sales_count_importances").count() == 10


def test_rejects_export_without_label_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("session_id,is_us\n1,0\n")
    with pytest.raises(ValueError, match="totals_transactions, pageviews_per_session"):
        plans.sales_count_prediction_job(spark, "not read", export=str(tmp_path))
