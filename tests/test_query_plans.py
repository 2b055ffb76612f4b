"""Check physical plans for column pruning, predicate pushdown, shuffles and join strategies."""

import re

import pytest

from tests.helpers import physical_plan, session
from visitloom import plans
from visitloom.features.sessions import session_extract
from visitloom.operators.sampling import stratified_sample
from visitloom.reports.recommendations import get_top_items
from visitloom.sources.tables import read_sessions, read_table


def get_scanned_leaf_fields(plan):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    return set(re.findall(r"(\w+):(?:string|bigint|boolean)", schemas))


@pytest.mark.parametrize(
    ("job", "leaves", "shuffles"),
    [
        (plans.engagement_depth, "pageviews timeOnSite transactions", 1),
        (plans.content_engagement, "type pagePath time isExit", 1),
        (plans.event_engagement, "type eventCategory eventAction", 1),
        (plans.user_flow, "fullVisitorId visitId type hitNumber pagePath", 2),
        (plans.time_to_purchase, "fullVisitorId visitId transactions time", 2),
        (plans.cross_device_usage, "fullVisitorId deviceCategory", 3),
        (plans.approx_campaign_users, "fullVisitorId source medium campaign", 2),
        (plans.session_key_audit, "fullVisitorId visitId", 1),
        (plans.session_holdout_split, "fullVisitorId visitId transactions", 0),
    ],
)
def test_reports_prune_columns_and_push_down_date_filters(
    spark, small_dir, job, leaves, shuffles
):
    plan = physical_plan(job(spark, small_dir))
    assert get_scanned_leaf_fields(plan) == {"date", *leaves.split()}
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date.*LessThanOrEqual\(date", plan
    )
    assert plan.count("hashpartitioning") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job", [plans.traffic_day_report_job, plans.sales_breakdown_job]
)
def test_summary_reports_use_single_scan_and_no_global_sort(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert plan.count("ReadSchema") == 1
    assert "rangepartitioning" not in plan


def test_stratified_sample_filters_rows_before_shuffling_hits(
    spark, medium_dir, as_if_large, monkeypatch
):
    # The broadcast limit fits the per-day thresholds, but not the list of sampled rows.
    monkeypatch.setattr("visitloom.operators.joins.MAX_BROADCAST_BYTES", 25_000)
    sample_df = stratified_sample(
        session_extract(read_sessions(spark, medium_dir)), ["date"], 0.1
    )
    plan_above_scan = physical_plan(sample_df).partition("Scan parquet")[0]
    pre_shuffle_plan = plan_above_scan.rpartition(" Exchange")[2]
    assert re.search(
        "Filter.*BroadcastHashJoin.*BroadcastHashJoin", pre_shuffle_plan, re.DOTALL
    )


def test_visitor_hit_features_prunes_unused_fields(spark, small_dir):
    fields = get_scanned_leaf_fields(
        physical_plan(plans.visitor_hit_features(spark, small_dir))
    )
    assert fields.isdisjoint(
        {"pagePath", "pageTitle", "eventLabel", "productSKU", "date"}
    )


def test_top_items_applies_partial_window_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(get_top_items(read_table(spark, small_dir, "item_score_log")))
    assert re.search(r"row_number\(\), 5, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        plans.classifier_roc_points,
        plans.recommender_ranking_metrics,
        plans.centroid_silhouette,
        plans.scale_within_day,
        plans.impute_session_values,
        plans.flatten_session_json,
        plans.hit_table_from_json,
    ],
)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas", plan)
