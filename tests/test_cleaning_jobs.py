"""Tests for the tables, exports and models that the cleaning jobs write as side outputs."""

import numpy as np
import pytest

from tests.helpers import (
    append_input_file,
    assert_same_rows,
    session,
    create_sessions_df,
)
from visitloom import plans
from visitloom.features.cleaned import build_cleaned_session_features
from visitloom.features.engineered import engineer_features
from visitloom.features.sessions import flatten_sessions
from visitloom.sources.csv_files import read_csv
from visitloom.sources.tables import read_sessions


def test_engineered_table_is_scaled_and_encoded_except_keys_and_labels(
    spark, awkward_dir, workspace
):
    plans.session_cleaning_job(spark, awkward_dir, workspace=workspace)
    stored = workspace.table("engineered_sessions")
    exported = read_csv(
        spark, workspace.export_path("engineered_sessions"), stored.schema
    )
    assert_same_rows(exported.collect(), stored.collect())

    passthrough_cols = [
        "session_id",
        "fullVisitorId",
        "visitId",
        "date",
        "totals_transactionRevenue",
    ]
    raw = flatten_sessions(read_sessions(spark, awkward_dir)).fillna(0)
    assert_same_rows(
        stored.select(passthrough_cols).collect(),
        raw.select(passthrough_cols).collect(),
    )

    table = stored.toPandas()
    assert "visitorId" not in table
    scaled = table[
        ["totals_visits", "totals_hits", "totals_pageviews", "totals_bounces"]
    ]
    assert list(scaled.mean(skipna=False)) == pytest.approx([0] * 4, abs=1e-12)
    assert list(scaled.std(ddof=0)) == pytest.approx([1] * 4)
    assert set(table.device_deviceCategory) == {0, 1, 2, 3}
    assert set(table[table.is_mobile == 1].device_deviceCategory) == {2}

    correlations = table.select_dtypes(np.number).drop(columns="visitId").corr().stack()
    expected = [
        (a, b, r) for (a, b), r in correlations.items() if a < b and abs(r) > 0.8
    ]
    assert_same_rows(
        workspace.table("correlated_features").drop("row_count").collect(), expected
    )


def test_cleaning_error_lists_missing_required_columns(spark):
    sessions = create_sessions_df(spark, [session()]).drop("device", "geoNetwork")
    with pytest.raises(ValueError, match="device_deviceCategory, geoNetwork_country"):
        build_cleaned_session_features(sessions)


def test_features_with_missing_input_columns_are_skipped(spark):
    flat = flatten_sessions(
        create_sessions_df(spark, [session(country="United States", pageviews=4)])
    )
    engineered = engineer_features(
        flat.select("geoNetwork_country", "totals_pageviews")
    )
    assert engineered.drop(*flat.columns).first().asDict() == {
        "pageviews_per_session": 4,
        "is_us": 1,
    }


def test_saved_cleaner_runs_without_training_data(
    spark, awkward_dir, workspace, tmp_path
):
    expected = plans.clean_new_sessions(spark, awkward_dir, workspace=workspace)
    new_sessions = (
        read_sessions(spark, awkward_dir)
        .where("date > '20170731'")
        .toArrow()
        .to_pylist()
    )
    actual = plans.clean_new_sessions(
        spark,
        append_input_file(tmp_path, "web_sessions", new_sessions),
        cleaner=workspace.model_path("session_cleaner"),
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_code_book_decodes_encoded_sessions(spark, awkward_dir, workspace, as_if_large):
    code_book = plans.category_code_book(
        spark, awkward_dir, workspace=workspace
    ).collect()
    lookup = {(row.column_name, row.code): row.value for row in code_book}
    decoded = [
        (
            lookup["fullVisitorId", row.fullVisitorId],
            lookup["source", row.source],
            row.date,
        )
        for row in workspace.table("encoded_sessions").collect()
    ]
    raw = read_sessions(spark, awkward_dir).select(
        "fullVisitorId", "trafficSource.source", "date"
    )
    assert_same_rows(decoded, raw.collect())


def test_session_profile_writes_five_row_preview(spark, small_dir, workspace):
    profile = plans.session_profile(spark, small_dir, workspace=workspace).collect()
    preview = workspace.table("session_preview")
    assert preview.columns == [row.column_name for row in profile]
    assert preview.count() == 5


def test_empty_table_can_be_cleaned_and_compacted(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "web_sessions", [])
    assert plans.session_cleaning_job(spark, data_dir).isEmpty()
    columns = plans.compact_session_columns(spark, data_dir).collect()
    assert {column.action for column in columns} == {"drop_empty", "drop_list"}
