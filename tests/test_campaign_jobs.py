"""Tests for campaign estimates and models, checked against the exact campaign tables."""

import pandas as pd

from tests.helpers import assert_valid_confusion_metrics, run_sql
from visitloom import plans

EXACT_REACH = """
SELECT source, medium, campaign, period, count(*), count(DISTINCT fullVisitorId)
FROM (
    SELECT fullVisitorId, trafficSource.*, unnest([date, date[:6], 'all']) AS period
    FROM web_sessions
    WHERE date BETWEEN '20170101' AND '20170331'
)
GROUP BY ALL
"""


def test_approx_user_counts_are_close_to_exact_counts(spark, data_dir):
    exact = {row[:4]: row[4:] for row in run_sql(data_dir, EXACT_REACH).fetchall()}
    estimated = plans.approx_campaign_users(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        sessions, users = exact[row[:4]]
        assert row.sessions == sessions
        assert abs(row.users - users) <= 0.03 * users


def test_four_models_are_ranked_on_same_test_set(spark, medium_dir, workspace):
    result = plans.campaign_scoring_job(
        spark, medium_dir, workspace=workspace
    ).toPandas()
    features = workspace.table("campaign_features").toPandas()
    (test_size,) = set(result.test_examples)
    assert_valid_confusion_metrics(result, test_size)
    assert 0.15 < test_size / len(features) < 0.25
    assert set(zip(result.examples, result.positives)) == {
        (len(features), features.made_purchase.sum())
    }
    ranked = result.sort_values(["f1_score", "model"], ascending=[False, True])
    assert list(ranked.position) == [1, 2, 3, 4]
    assert result.roc_auc.min() > 0.7
    assert 0 < workspace.table("planned_day_score").first().probability < 1


def test_all_scenarios_are_scored_and_identical_inputs_get_same_score(spark, data_dir):
    scores = plans.campaign_scenario_scores(spark, data_dir).toPandas()
    scenarios = pd.read_parquet(f"{data_dir}/campaign_scenarios.parquet")
    rows = scenarios.merge(scores, validate="one_to_one")
    assert len(rows) == len(scenarios)
    assert rows.probability.between(0, 1).all()
    assert list(rows.predicted_made_purchase) == list(rows.probability > 0.5)
    campaigns = set(plans.campaign_features(spark, data_dir).toPandas().campaign)
    assert list(rows.known_campaign) == [
        campaign in campaigns for campaign in rows.campaign
    ]
    assert (
        rows.groupby(list(scenarios.columns[1:]), dropna=False)
        .probability.nunique()
        .max()
        == 1
    )
