"""Validate revenue features and models against NumPy and pandas reference implementations."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    session,
    create_sessions_df,
    load_training_sessions,
    z_scores,
)
from visitloom import plans
from visitloom.features.engineered import CALENDAR_COLUMNS
from visitloom.features.log_revenue import (
    feature_columns,
    log_revenue_frame,
    drop_unusable_columns,
)
from visitloom.features.sessions import session_extract
from visitloom.models.predictor import Predictor
from visitloom.operators.sampling import split_train_test, with_holdout

STRING_COLUMNS = ("source", "medium", "deviceCategory", "country")


def build_reference_features(data_dir, fill_text):
    sessions = load_training_sessions(data_dir)
    features = sessions[["session_id", "timeOnSite", "pageviews", "transactions"]]
    features = features.fillna({**features.mean(numeric_only=True), "transactions": 0})
    for name in STRING_COLUMNS:
        values = (
            sessions[name].fillna(min(sessions[name].mode()))
            if fill_text
            else sessions[name]
        )
        features[name] = pd.Categorical(values).codes
    dates = sessions.date.dt
    return features.astype({"transactions": int}).assign(
        day_of_week=dates.weekday,
        is_weekend=(dates.weekday > 4).astype(int),
        month=dates.month,
        quarter=dates.quarter,
        log_revenue=np.log1p(
            sessions.transactionRevenue.where(lambda micros: micros > 0, 1e-6)
        ),
    )


def assert_minimises_objective(inputs, label, weights, objective, l1, l2):
    """Assert that the weights yield the given objective and coordinate descent cannot lower it."""
    intercept, weights = weights[0], np.array(weights[1:])

    def compute_loss(residuals):
        return (
            np.mean(residuals**2) / 2
            + l1 * np.abs(weights).sum()
            + l2 * weights @ weights / 2
        )

    assert compute_loss(label - intercept - inputs @ weights) == pytest.approx(
        objective, rel=1e-9
    )
    inputs = inputs - inputs.mean(axis=0)
    label = label - label.mean()
    gram = inputs.T @ inputs / len(label)
    covariances = inputs.T @ label / len(label)
    for _ in range(300):
        for j in np.flatnonzero(gram.diagonal()):
            residual_cov = covariances[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1, 0)
                / (gram[j, j] + l2)
            )
    assert compute_loss(label - inputs @ weights) == pytest.approx(objective, rel=1e-8)


def test_revenue_features_match_pandas_reference(spark, data_dir):
    expected = build_reference_features(data_dir, fill_text=True).itertuples(
        index=False
    )
    assert_same_rows(plans.revenue_model_frame(spark, data_dir).collect(), expected)


def test_feature_builder_requires_revenue_and_at_least_one_feature(spark):
    extract_df = session_extract(create_sessions_df(spark, [session(pageviews=1)]))
    with pytest.raises(ValueError, match="transactionRevenue"):
        log_revenue_frame(extract_df.drop("transactionRevenue"))
    with pytest.raises(ValueError, match="no feature"):
        log_revenue_frame(extract_df.select("session_id", "date", "transactionRevenue"))
    feature_names = feature_columns(
        log_revenue_frame(drop_unusable_columns(extract_df))
    )
    assert feature_names == ["pageviews", "transactions", *CALENDAR_COLUMNS]


def test_linear_weights_minimise_their_objectives(spark, data_dir):
    sessions = load_training_sessions(data_dir)
    sessions["normalized_pageviews"] = z_scores(sessions.pageviews).fillna(0)
    sessions["normalized_time_on_site"] = z_scores(sessions.timeOnSite).fillna(0)
    num_categories = sum(
        sessions[name].nunique(dropna=False)
        for name in STRING_COLUMNS
        if name != "medium"
    )
    result = plans.revenue_linear_weights(spark, data_dir).collect()
    for model_type, penalties in {
        "Linear": (0, 0),
        "Ridge": (0, 0.1),
        "Lasso": (0.1, 0),
    }.items():
        rows = [row for row in result if row.model == f"{model_type} Regression"]
        rows.sort(key=lambda row: row.processed_input != "Intercept")
        assert len(rows) == 3 + num_categories
        columns = [
            (
                [value == category for value in sessions[name]]
                if name in STRING_COLUMNS
                else sessions[name]
            )
            for _, name, category, *_ in rows[1:]
        ]
        inputs = np.column_stack(columns)
        label = sessions.revenue.to_numpy()
        weights = [row.weight for row in rows]
        assert_minimises_objective(
            inputs, label, weights, rows[0].objective, *penalties
        )


def test_elastic_net_weights_minimise_their_objectives(spark, data_dir):
    features = build_reference_features(data_dir, fill_text=False).drop(
        columns="session_id"
    )
    label = features.pop("log_revenue").to_numpy()
    inputs = features.to_numpy(float)
    fits = (
        plans.revenue_elastic_net_grid(spark, data_dir)
        .toPandas()
        .groupby(["alpha", "l1_ratio"])
    )
    assert len(fits) == 9
    for (alpha, l1_ratio), rows in fits:
        weights = list(
            rows.set_index("feature").weight[["Intercept", *features.columns]]
        )
        penalties = alpha * l1_ratio, alpha * (1 - l1_ratio)
        assert_minimises_objective(
            inputs, label, weights, rows.objective.max(), *penalties
        )


def test_least_squares_has_lowest_mse_among_linear_models(spark, data_dir, workspace):
    result = plans.revenue_regression_job(
        spark, data_dir, workspace=workspace
    ).toPandas()
    revenue = load_training_sessions(data_dir).revenue
    mse_by_model = result.set_index("model").mean_squared_error
    assert list(result.examples) == [len(revenue)] * 4
    assert list(result.label_variance) == pytest.approx([revenue.var(ddof=0)] * 4)
    assert list(result.r2_score) == pytest.approx(
        list(1 - mse_by_model / revenue.var(ddof=0))
    )
    assert result.r2_score.between(0, result.explained_variance + 1e-9).all()
    assert mse_by_model.drop("Random Forest").idxmin() == "Linear Regression"
    assert workspace.table(
        "revenue_importances"
    ).toPandas().importance.sum() == pytest.approx(1)


def test_feature_elimination_keeps_transactions_as_last_feature(spark, small_dir):
    steps = plans.revenue_feature_elimination(spark, small_dir).collect()
    assert [step["size"] for step in steps] == list(range(11, 0, -1))
    for prev, curr in pairwise(steps):
        assert sorted([*curr.features.split(","), prev.dropped]) == prev.features.split(
            ","
        )
    assert (steps[-1].features, steps[-1].dropped) == ("transactions", None)
    assert [step.cv_mse for step in steps if step.selected] == [
        min(s.cv_mse for s in steps)
    ]


def test_boosting_stops_early_after_five_rounds_without_improvement(
    spark, data_dir, workspace
):
    curve = plans.revenue_boosting_early_stop(
        spark, data_dir, workspace=workspace
    ).toPandas()
    label = build_reference_features(data_dir, fill_text=True).log_revenue
    assert set(curve.sessions) == {len(label)}
    assert curve.label_variance[0] == pytest.approx(label.var(ddof=0))
    assert (curve.train_mse.diff().dropna() <= 1e-9).all()
    improved = (
        curve.validation_mse
        < curve.validation_mse.cummin().shift(fill_value=np.inf) - 1e-4
    )
    history = "".join("+" if is_improvement else "-" for is_improvement in improved)
    assert "-----" not in history[:-1]
    assert history.endswith("-----") or len(history) == 100
    assert curve.train_mse[0] > 0.7 * label.var(ddof=0)
    predictor = Predictor.load(spark, workspace.model_path("log_revenue_boosting"))
    assert len(predictor.model.trees) == len(curve)


def test_boosted_trees_respect_leaf_count_and_size_limits(spark, awkward_dir):
    trees = plans.revenue_leaf_limited_boosting(spark, awkward_dir).toPandas()
    assert list(trees.tree) == list(range(1, 51))
    assert trees.leaves.between(2, 31).all()
    assert trees.smallest_leaf.min() >= 20
    assert (np.diff([trees.label_variance[0], *trees.train_mse]) <= 1e-9).all()


def test_each_ensemble_member_beats_mean_baseline_on_test_set(spark, medium_dir):
    rows = plans.revenue_voting_ensemble(spark, medium_dir).toPandas()
    member_predictions = rows[["forest", "boosting", "elastic_net", "leaf_limited"]]
    assert list(rows.ensemble) == pytest.approx(list(member_predictions.mean(axis=1)))
    assert len(rows) == len(load_training_sessions(medium_dir))
    test_mse = (
        member_predictions.sub(rows.log_revenue, axis=0)
        .pow(2)[rows.split == "test"]
        .mean()
    )
    assert test_mse.max() < 0.9 * rows.log_revenue.var()


def test_saved_tuned_forest_reproduces_test_mse(spark, small_dir, workspace):
    trials = plans.tuned_revenue_job(spark, small_dir, workspace=workspace).toPandas()
    assert list(trials.position) == list(range(1, 11))
    assert not trials.duplicated(["trees", "max_depth", "min_split", "min_leaf"]).any()
    assert trials.cv_r2.is_monotonic_decreasing
    assert trials.loc[1:, "features":].isna().all(axis=None)
    assert trials.r2[0] > 0.5

    forest = Predictor.load(spark, workspace.model_path("log_revenue_forest"))
    assert sorted(forest.encoder.features.names) == trials.features[0].split(",")
    _, test_df = split_train_test(
        with_holdout(workspace.table("log_revenue_frame"), ["session_id"])
    )
    scored = forest.score(test_df).toPandas()
    assert trials.mse[0] == pytest.approx(
        np.mean((scored.log_revenue - scored.score) ** 2)
    )


def test_all_regressors_are_evaluated_on_same_test_set(spark, small_dir, workspace):
    comparison_df = plans.ensemble_revenue_job(spark, small_dir, workspace=workspace)
    result = comparison_df.toPandas().set_index("model")
    assert len(result) == 5
    assert list(result.index[result.settings.isna()]) == ["Ensemble"]
    assert set(result.sessions) == {len(load_training_sessions(small_dir))}
    assert (result.test_rows / result.sessions).between(0.15, 0.25).all()
    assert np.ptp(result.mse / (1 - result.r2)) < 1e-9
    assert result.r2.min() > 0.5

    for name in ("RandomForest", "GradientBoosting", "LeafLimitedBoosting"):
        param_pairs = (pair.split("=") for pair in result.settings[name].split(", "))
        params = {
            key: float(value.replace("unlimited", "30")) for key, value in param_pairs
        }
        model = Predictor.load(spark, workspace.model_path(f"tuned_{name}")).model
        if name == "RandomForest":
            assert model.getNumTrees == params["trees"]
            assert model.getMaxDepth() == params["max_depth"]
            continue
        assert len(model.trees) <= params["trees"]
        assert max(tree.depth() for tree in model.trees) <= params["max_depth"]
        # Non-purchase sessions have near-zero labels, so the first tree shifts their predictions
        # from the mean toward 0.
        assert -min(model.trees[0].values) == pytest.approx(
            params["rate"] * model.mean, rel=0.05
        )


def test_holdout_rows_do_not_leak_into_imputation_or_encoding(spark):
    train_rows = [session(pageviews=2, source="b"), session()]
    holdout_rows = [session(visit=2, pageviews=90, source="a")] * 2
    extract_df = session_extract(create_sessions_df(spark, train_rows + holdout_rows))
    df = log_revenue_frame(extract_df, learn_from=extract_df.where("session_id = '11'"))
    assert (
        df.where("session_id = '11'").select("pageviews", "source").collect()
        == [(2, 0)] * 2
    )
