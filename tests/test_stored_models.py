"""Test saved models on out-of-time data, using an input directory without the training rows."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, run_sql, load_training_sessions
from visitloom import plans
from visitloom.models.predictor import Predictor

LATER_SESSIONS_SQL = """
    SELECT fullVisitorId, fullVisitorId || visitId AS session_id, totals.*, device.*, geoNetwork.*
    FROM web_sessions WHERE date > '20170731'
"""


@pytest.fixture
def days_after(awkward_dir, tmp_path):
    def write_sessions_after(last_training_day):
        sessions = pq.read_table(f"{awkward_dir}/web_sessions.parquet")
        later_sessions = sessions.filter(pc.field("date") > last_training_day)
        pq.write_table(later_sessions, tmp_path / "web_sessions.parquet")
        return str(tmp_path)

    return write_sessions_after


@pytest.fixture
def trained_then_loaded(spark, awkward_dir, workspace, days_after):
    def train_and_reload(job, last_training_day="20170731", **options):
        expected = job(spark, awkward_dir, workspace=workspace, **options).collect()
        rescored_df = job(
            spark, days_after(last_training_day), trained=True, workspace=workspace
        )
        assert_same_rows(rescored_df.collect(), expected)
        return rescored_df.toPandas()

    return train_and_reload


def test_saved_purchase_models_preserve_features_and_evaluate_on_new_data(
    spark, trained_then_loaded, awkward_dir, workspace
):
    rows = trained_then_loaded(
        plans.stored_purchase_models_job, features="pageviews,device_type"
    )
    predictor = Predictor.load(
        spark, workspace.model_path("purchase_logistic_regression")
    )
    assert predictor.encoder.features.names == ["pageviews", "device_type"]
    assert (
        list(rows.model.value_counts())
        == [len(run_sql(awkward_dir, LATER_SESSIONS_SQL))] * 4
    )
    assert (rows.predicted_made_purchase == (rows.probability > 0.5)).all()
    for _, group in rows.groupby("model"):
        pos_scores, neg_scores = (
            group.probability[group.made_purchase == n].to_numpy() for n in (1, 0)
        )
        auc = (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2
        assert list(group.roc_auc) == pytest.approx([auc] * len(group))


def test_saved_ridge_model_matches_closed_form_solution(
    trained_then_loaded, awkward_dir
):
    rows = trained_then_loaded(plans.stored_revenue_models_job, features=["pageviews"])
    train = load_training_sessions(awkward_dir)
    test = run_sql(awkward_dir, LATER_SESSIONS_SQL).df()
    x_train, x_test = (
        (
            (pdf.pageviews.astype(float) - train.pageviews.mean())
            / train.pageviews.std()
        ).fillna(0)
        for pdf in (train, test)
    )
    expected = train.revenue.mean() + x_test * np.mean(x_train * train.revenue) / (
        np.mean(x_train**2) + 0.1
    )
    ridge_rows = rows[rows.model == "Ridge Regression"]
    assert sorted(ridge_rows.predicted) == pytest.approx(sorted(expected))
    absolute_errors = (ridge_rows.actual - ridge_rows.predicted).abs()
    assert ridge_rows.mean_absolute_error.iloc[0] == pytest.approx(
        absolute_errors.mean()
    )


def test_new_campaign_data_is_scaled_with_training_statistics(
    trained_then_loaded, awkward_dir, workspace
):
    rows = trained_then_loaded(plans.stored_campaign_model_job, "20170331")
    query = """SELECT date, trafficSource.*, count(DISTINCT fullVisitorId) AS users
        FROM web_sessions GROUP BY ALL"""
    daily_counts = run_sql(awkward_dir, query).df()
    train_users = daily_counts.users[daily_counts.date.between("20170101", "20170331")]
    test_users = daily_counts.users[
        (daily_counts.date > "20170331") & daily_counts.campaign.notna()
    ]
    expected = (test_users - train_users.mean()) / train_users.std()
    assert sorted(rows.normalized_users) == pytest.approx(sorted(expected))
    assert rows.probability.between(0, 1).all()
    assert workspace.table("campaign_forest_evaluation").first().examples == len(
        test_users
    )


def test_out_of_time_customers_are_assigned_to_nearest_centroid(
    trained_then_loaded, awkward_dir
):
    rows = trained_then_loaded(plans.stored_segment_model_job, customer="fullVisitorId")
    query = """
        SELECT date > '20170731' AS later, fullVisitorId AS customer_id,
               device.deviceCategory AS device_type, geoNetwork.country,
               sum(coalesce(totals.transactionRevenue, 0)) / 1e6 AS total, total / count(*) AS mean,
               count(totals.transactionRevenue) AS orders, avg(totals.timeOnSite) AS duration
        FROM web_sessions WHERE date >= '20160801' GROUP BY 1, 2, 3, 4"""
    customers = run_sql(awkward_dir, query).df()
    customers = customers.fillna(
        {"duration": customers.duration[~customers.later].mean()}
    )
    feature_cols = ["total", "mean", "orders", "duration"]
    assigned = pd.merge(customers[customers.later], rows, validate="1:1")
    assert len(assigned) == len(rows) == customers.later.sum()

    deltas = (
        assigned[feature_cols].to_numpy()[:, None]
        - assigned.filter(like="centre_").to_numpy()
    )
    train_stddevs = customers[~customers.later][feature_cols].std().to_numpy()
    distances = np.linalg.norm(deltas / train_stddevs, axis=2)
    assert list(assigned.distance) == pytest.approx(distances.diagonal(), abs=1e-9)
    assert list(assigned.distance) == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_returns_no_segments_without_training_sessions(spark, days_after):
    assert plans.customer_segmentation_job(spark, days_after("20170731")).isEmpty()
