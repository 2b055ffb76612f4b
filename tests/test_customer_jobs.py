"""Tests for the customer value and segmentation jobs, checked against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    append_input_file,
    assert_valid_classifier_metrics,
    session,
    load_training_sessions,
    z_scores,
)
from visitloom import plans
from visitloom.features.customers import SEGMENT_KEY, SEGMENT_MEASURES
from visitloom.models.components import PrincipalComponents
from visitloom.models.predictor import Predictor

MEASURES = list(SEGMENT_MEASURES)


def expected_customer_totals(data_dir):
    return (
        load_training_sessions(data_dir)
        .groupby("session_id")
        .revenue.agg(["sum", "size", "mean"])
    )


def load_imputed_measures(spark, data_dir):
    measures = plans.segmentation_features(spark, data_dir).toPandas()[MEASURES]
    return measures.fillna(measures.mean())


def pairwise_distances(points, centroids):
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centroids), axis=2)


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    totals = expected_customer_totals(data_dir)["sum"].round(6)
    result = plans.approx_customer_percentiles(spark, data_dir).toPandas()
    for population, values in [("all", totals), ("buyers", totals[totals > 0])]:
        rows = (
            result[result.population == population].set_index("percentile").sort_index()
        )
        assert list(rows.index) == list(range(101))
        assert set(rows.customers) == {len(values)}
        assert set(rows.boundary) <= set(values)
        assert (rows.boundary[0], rows.boundary[100]) == (values.min(), values.max())
        for percentile, boundary in rows.boundary.items():
            lower_rank = (values < boundary).mean()
            upper_rank = (values <= boundary).mean()
            assert lower_rank - 0.001 <= percentile / 100 <= upper_rank + 0.001


def test_every_session_is_enriched_with_customer_totals(
    spark, data_dir, workspace, as_if_large
):
    rows = plans.customer_value_features(
        spark, data_dir, workspace=workspace
    ).toPandas()
    totals = expected_customer_totals(data_dir)
    (threshold,) = set(workspace.table("customer_labels").toPandas().revenue_cut)
    assert (totals["sum"] < threshold - 1e-7).mean() <= 0.801
    assert (totals["sum"] <= threshold + 1e-7).mean() >= 0.799
    assert len(rows) == totals["size"].sum()
    expected = {
        "total_revenue": totals["sum"],
        "transaction_count": totals["size"],
        "avg_revenue_per_transaction": totals["mean"],
        "high_value_status": (totals["sum"] > threshold + 1e-7).astype(int),
        "normalized_transaction_count": z_scores(totals["size"]),
        "normalized_avg_revenue": z_scores(totals["mean"]),
    }
    for column, values in expected.items():
        assert list(rows[column]) == pytest.approx(list(values[rows.customer_id]))


def test_visitor_id_can_be_used_as_customer_key(spark, awkward_dir):
    labels = plans.high_value_customers(
        spark, awkward_dir, customer="fullVisitorId"
    ).toPandas()
    session_counts = load_training_sessions(awkward_dir).fullVisitorId.value_counts()
    assert (
        dict(zip(labels.customer_id, labels.transaction_count))
        == session_counts.to_dict()
    )


def test_size_weighted_centroids_match_session_totals(spark, data_dir):
    rows = plans.customer_value_centroids(spark, data_dir).toPandas()
    sessions = load_training_sessions(data_dir)
    assert set(rows.centroid_id) == {1, 2, 3, 4, 5}
    assert set(rows.examples) == {len(sessions)}
    assert rows.groupby("centroid_id").members.first().sum() == len(sessions)
    rows["total"] = rows.numerical_value * rows.members
    countries = (
        rows[rows.feature == "country"].fillna({"category": "?"}).groupby("category")
    )
    country_counts = sessions.country.fillna("?").value_counts()
    assert countries.total.sum().to_dict() == pytest.approx(country_counts.to_dict())
    totals = expected_customer_totals(data_dir)
    revenue = rows[rows.feature == "normalized_avg_revenue"].total.sum()
    assert revenue == pytest.approx((z_scores(totals["mean"]) * totals["size"]).sum())


def test_high_value_job_writes_evaluation_tables(spark, awkward_dir, workspace):
    result = plans.high_value_customer_job(
        spark, awkward_dir, workspace=workspace
    ).toPandas()
    totals = expected_customer_totals(awkward_dir)
    high_value = totals[totals["sum"] > result.revenue_cut[0] + 1e-7]
    assert_valid_classifier_metrics(
        result, totals["size"].sum(), high_value["size"].sum()
    )
    assert set(result.customers) == {len(totals)}
    for model, curve in workspace.table("high_value_roc").toPandas().groupby("model"):
        curve = curve.sort_values("threshold", ascending=False)
        auc = np.trapezoid([0, *curve.recall], [0, *curve.false_positive_rate])
        assert auc == pytest.approx(result.set_index("model").roc_auc[model])
    importances = (
        workspace.table("high_value_importances").toPandas().set_index("feature")
    )
    assert importances.importance.idxmax() == "normalized_avg_revenue"
    assert workspace.table("high_value_clusters_evaluation").first().clusters == 5


def test_segments_converge_to_kmeans_fixed_point(spark, data_dir, workspace):
    rows = plans.customer_segmentation_job(
        spark, data_dir, workspace=workspace
    ).toPandas()
    imputed = rows[MEASURES].fillna(rows[MEASURES].mean())
    points = z_scores(imputed)
    centroids = points.groupby(rows.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        np.mean(
            pairwise_distances(points, centroids).argmin(axis=1) + 1 == rows.cluster_id
        )
        > 0.999
    )

    profiles = workspace.table("segments_profiles").toPandas().set_index("centroid_id")
    assert profiles.total_revenue.is_monotonic_decreasing
    raw_centroids = imputed.groupby(rows.cluster_id).mean().to_numpy()
    assert profiles.sort_index().to_numpy() == pytest.approx(
        raw_centroids, rel=0.01, abs=0.01
    )

    complete_rows = rows.dropna(subset=MEASURES)
    distances = pairwise_distances(complete_rows[MEASURES], profiles.sort_index())
    assigned_mask = np.eye(5)[complete_rows.cluster_id - 1] == 1
    intra_dist = distances[assigned_mask]
    inter_dist = np.where(assigned_mask, np.inf, distances).min(axis=1)
    expected = (
        len(complete_rows),
        np.mean((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)),
    )
    assert tuple(workspace.table("segments_silhouette").first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "job", [plans.customer_segmentation_job, plans.pca_segmentation_job]
)
@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_customers_get_one_segment_each(spark, tmp_path, job, distinct):
    durations = [0] * 300 + [1000**power for power in range(distinct - 1)]
    rows = [
        session(visit=visit, timeOnSite=seconds)
        for visit, seconds in enumerate(durations)
    ]
    segments = job(spark, append_input_file(tmp_path, "web_sessions", rows)).toPandas()
    assert set(segments.cluster_id) == set(range(1, distinct + 1))


def test_principal_components_are_eigenvectors_of_correlation_matrix(spark, data_dir):
    measures = load_imputed_measures(spark, data_dir)
    rows = plans.customer_principal_components(spark, data_dir).toPandas()
    loadings = rows.pivot(index="feature", columns="component", values="loading")
    axes = loadings.loc[MEASURES].to_numpy()
    variances = np.linalg.eigvalsh(measures.corr())[:0:-1]
    assert axes.T @ axes == pytest.approx(np.eye(3))
    assert measures.corr().to_numpy() @ axes == pytest.approx(axes * variances)
    variance_ratios = rows.groupby("component").explained_variance_ratio.first()
    assert list(variance_ratios) == pytest.approx(variances / 4)
    assert set(rows.points) == {len(measures)}


def test_pca_segments_are_reproducible_from_saved_models(spark, data_dir, workspace):
    result = plans.pca_segmentation_job(spark, data_dir, workspace=workspace)
    coordinates = result.toPandas().filter(like="principal")
    variances = np.linalg.eigvalsh(load_imputed_measures(spark, data_dir).corr())[:0:-1]
    assert list(coordinates.mean()) == pytest.approx([0] * 3, abs=1e-9)
    assert coordinates.cov().to_numpy() == pytest.approx(np.diag(variances), abs=1e-9)

    components = PrincipalComponents.load(spark, workspace.model_path("components"))
    clustering = Predictor.load(spark, workspace.model_path("component_segments"))
    rescored = clustering.score(
        components.project(workspace.table("segment_features")), "cluster_id"
    )
    keys = [*SEGMENT_KEY, "cluster_id"]
    assert set(rescored.select(keys).collect()) == set(result.select(keys).collect())


def test_refined_centroids_match_twenty_lloyd_iterations(spark, data_dir):
    initial = pd.read_parquet(f"{data_dir}/segment_centres.parquet")
    centroids = initial.set_index(["centroid_id", "feature"]).numerical_value.unstack()[
        MEASURES
    ]
    points = load_imputed_measures(spark, data_dir)
    for _ in range(20):
        nearest = centroids.index[pairwise_distances(points, centroids).argmin(axis=1)]
        centroids.update(points.groupby(nearest).mean())
    refined = (
        plans.refine_segment_centres(spark, data_dir)
        .toPandas()
        .set_index("centroid_id")
    )
    assert refined[MEASURES].to_numpy() == pytest.approx(centroids.to_numpy())
    assert list(refined.members) == [
        (nearest == centroid_id).sum() for centroid_id in centroids.index
    ]


def test_customers_with_null_duration_are_assigned_to_segments(
    spark, awkward_dir, tmp_path
):
    append_input_file(
        tmp_path,
        "web_sessions",
        [session(), session(visit=2, transactionRevenue=4 * 10**9)],
    )
    centroids = (
        spark.read.parquet(f"{awkward_dir}/segment_centres.parquet")
        .toArrow()
        .to_pylist()
    )
    assigned = plans.assign_customer_segments(
        spark, append_input_file(tmp_path, "segment_centres", centroids)
    )
    assert sorted(row[-2:] for row in assigned.collect()) == [(1, 0.0), (5, 0.0)]
