"""Check learners against closed-form solutions, optimality conditions and synthetic signals."""

import math
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array, col, lit

from tests.helpers import assert_same_rows
from visitloom.evaluation.classification import classification_metrics
from visitloom.evaluation.regression import error_summary
from visitloom.models import boosting, regressors
from visitloom.models.inputs import VECTOR_COL, Features, InputEncoder, CategoryEncoding
from visitloom.models.predictor import Predictor, scores_by_model
from visitloom.models.selection import (
    SearchSpace,
    best_step,
    eliminate_features,
    random_search,
)
from visitloom.models.training import LABEL_COL, WEIGHT_COL, TrainingSet
from visitloom.operators.sampling import split_train_test, with_holdout
from visitloom.runtime import create_local_dataframe

FEATURES = Features(("x", "z", "noise"), ("kind",), standardize=True)
EFFECTS = {"a": 0.0, "A": 4.0, "": -3.0, None: 2.0}


@pytest.fixture(scope="module")
def planted():
    """y = 5 + 3x - 2z + a per-``kind`` effect + small noise; ``rare`` flags the top decile of y."""
    rng, size = np.random.default_rng(0), 3000
    pdf = pd.DataFrame(
        {name: rng.normal(size=size).round(1) for name in FEATURES.numeric}
    )
    pdf["kind"] = rng.choice(np.array(list(EFFECTS), dtype=object), size)
    effects = [EFFECTS[kind] for kind in pdf.kind]
    pdf["y"] = rng.normal(5 + 3 * pdf.x - 2 * pdf.z + effects, 0.3)
    return pdf.assign(rare=(pdf.y > pdf.y.quantile(0.9)).astype(int), id=range(size))


@pytest.fixture(scope="module")
def examples(spark, planted):
    return spark.createDataFrame(planted)


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [
        (None, None, None, None),
        (math.nan, math.inf, 1e6, "never seen"),
        (0.0, 0.0, 0.0, ""),
    ]
    return create_local_dataframe(
        spark, rows, "x double, z double, noise double, kind string"
    )


def assert_save_load_round_trip(predictor, df, path):
    for _ in range(2):
        predictor.save(str(path))
    loaded = Predictor.load(predictor.spark, str(path))
    before, after = (
        model.score(df).select("score").collect() for model in (predictor, loaded)
    )
    assert all(math.isfinite(row.score) for row in before)
    assert_same_rows(after, before)


class TestInputs:
    def test_one_hot_encoding_matches_indicator_positions(self, examples, odd_rows):
        encoder = InputEncoder.learn(examples, FEATURES)
        positions = {
            row[1:]: row.position for row in encoder.indicator_positions().collect()
        }
        assert sorted(positions.values()) == list(
            range(encoder.width(CategoryEncoding.INDICATORS))
        )
        for row in encoder.with_vectors(
            odd_rows, CategoryEncoding.INDICATORS
        ).collect():
            active_indices = [i for i in range(3, len(positions)) if row[VECTOR_COL][i]]
            assert active_indices == (
                [positions["kind", row.kind]] if row.kind in EFFECTS else []
            )

    def test_duplicate_examples_are_merged_and_assigned_to_one_fold(self, spark):
        df = spark.range(30_000).select(
            (col("id") % 300).alias("id"), lit(1).alias("y")
        )
        training = TrainingSet.of(df, Features(["id"]), "y", ["id"])
        assert (training.size, training.table.count()) == (30_000, 300)
        holdout_rows = []
        for train, test in training.folds(5):
            test_rows = test.table.select("id", WEIGHT_COL).collect()
            assert train.size + test.size == training.size
            assert set(test_rows).isdisjoint(
                train.table.select("id", WEIGHT_COL).collect()
            )
            holdout_rows += test_rows
        assert sorted(holdout_rows) == [(key, 100) for key in range(300)]

    def test_raises_with_fewer_keys_than_folds(self, spark):
        with pytest.raises(ValueError, match="5 folds"):
            TrainingSet.of(spark.range(3), Features(["id"]), keys=["id"]).folds(5)

    def test_training_set_rejects_empty_input_and_missing_columns(self, examples):
        with pytest.raises(ValueError, match="no examples"):
            TrainingSet.of(examples.where("false"), FEATURES, "y", ["id"])
        with pytest.raises(ValueError, match="kind, y"):
            TrainingSet.of(examples.drop("kind", "y"), FEATURES, "y", ["id"])


class TestRegressors:
    @pytest.mark.parametrize(
        "learner",
        [
            regressors.ElasticNet(alpha=0.1),
            regressors.Forest(max_depth=None, min_split=10),
            regressors.Boosting(trees=30),
            regressors.LeafLimitedBoosting(),
        ],
        ids=lambda learner: type(learner).__name__,
    )
    def test_generalizes_to_holdout(self, examples, odd_rows, learner, tmp_path):
        train_df, test_df = split_train_test(with_holdout(examples, ["id"]))
        predictor = learner.fit(TrainingSet.of(train_df, FEATURES, "y", ["id"]))
        assert (
            error_summary(scores_by_model({"m": predictor}, test_df, "y")).first().r2
            > 0.9
        )
        assert_save_load_round_trip(predictor, odd_rows, tmp_path)

    def test_elastic_net_raises_on_non_convergence(self, examples):
        training = TrainingSet.of(examples, FEATURES, "y")
        with pytest.raises(RuntimeError, match="did not converge"):
            regressors.ElasticNet(0.1, 1, max_iterations=2).fit(training)

    def test_forest_bootstraps_individual_examples(self, spark):
        df = spark.range(100_000).selectExpr(
            "id % 2 AS x", "10 * (id % 2) + id % 7 AS label"
        )
        forest = (
            regressors.Forest(trees=60)
            .fit(TrainingSet.of(df, Features(["x"]), "label"))
            .model
        )
        vectors_df = df.withColumn("features", array_to_vector(array("x")))
        baseline = RandomForestRegressor(numTrees=60, seed=1).fit(vectors_df)
        stds = [
            np.std([t.predict(Vectors.dense(0)) for t in m.trees])
            for m in (forest, baseline)
        ]
        assert stds[0] == pytest.approx(stds[1], rel=0.4)

    def test_each_tree_shrinks_residual_by_learning_rate(self, spark):
        df = spark.range(2).selectExpr("id", "10 * id AS y")
        training = TrainingSet.of(df, Features(["id"]), "y")
        curve = regressors.LeafLimitedBoosting(trees=4, min_leaf=1).learning_curve(
            training
        )
        assert curve.train_errors == pytest.approx(
            [25 * 0.81**n_trees for n_trees in range(1, 5)]
        )

    def test_leaf_wise_growth_picks_highest_gain_splits_at_any_depth(self, spark):
        df = spark.range(32).selectExpr("id AS x", "pow(1.5, id) AS y")
        training = TrainingSet.of(df, Features(["x"]), "y")

        def fit_tree(**limits):
            learner = regressors.LeafLimitedBoosting(trees=1, min_leaf=1, **limits)
            return learner.fit(training).model.trees[0]

        assert fit_tree(leaves=31).leaves == 31
        assert (
            fit_tree(leaves=31).depth() > fit_tree(leaves=31, max_depth=7).depth() == 7
        )

        def squared_error(splits):
            segments = np.split(1.5 ** np.arange(32), sorted(splits))
            return sum(len(segment) * segment.var() for segment in segments)

        splits = set()
        for _ in range(5):
            splits.add(
                min(
                    set(range(1, 32)) - splits,
                    key=lambda x: squared_error({*splits, x}),
                )
            )
        leaf_ids = fit_tree(leaves=6).leaves_of(np.arange(32)[:, None])
        assert set(np.flatnonzero(np.diff(leaf_ids)) + 1) == splits

    def test_distributed_boosting_matches_local_boosting(self, examples, monkeypatch):
        learner = regressors.LeafLimitedBoosting(trees=11, leaves=3)
        curves = []
        monkeypatch.setattr("visitloom.runtime.MIN_SOLVER_ROWS_PER_TASK", 1000)
        for max_fetched_cells in (10**6, 0):
            monkeypatch.setattr(boosting, "MAX_FETCHED_CELLS", max_fetched_cells)
            curves.append(
                learner.learning_curve(TrainingSet.of(examples, FEATURES, "y"))
            )
        assert curves[1].train_errors == pytest.approx(curves[0].train_errors)

    @pytest.mark.parametrize(
        ("errors", "last"),
        [
            ([5, 5, 5, 5, 5, 5, 1], 6),
            ([5, 5, 5, 5, 5, 4, 4], None),
            ([5 - 0.00009 * i for i in range(7)], 6),
            ([9, 8, 7, 6, 5, 4, 3, 2], 8),
        ],
    )
    def test_early_stopping_after_five_trees_without_sufficient_improvement(
        self, errors, last
    ):
        assert regressors.Boosting(trees=8).last_tree(errors) == last

    def test_early_stopped_model_matches_end_of_learning_curve(self, examples):
        training = TrainingSet.of(examples, Features(["noise"]), "y", ["id"])
        curve = regressors.Boosting().learning_curve(training)
        assert len(curve.predictor.model.trees) == len(curve.validation_errors) < 100
        errors = [
            split.mean_squared_error(curve.predictor)
            for split in training.hold_out(0, 10)
        ]
        assert errors == pytest.approx(
            [curve.train_errors[-1], curve.validation_errors[-1]]
        )

    @pytest.mark.parametrize(
        "learner",
        [regressors.Forest(), regressors.LeafLimitedBoosting(trees=1, rate=1.0)],
    )
    def test_trees_account_for_heavily_duplicated_example(self, spark, learner):
        buyers_df = spark.range(300_000).selectExpr(
            "id", "1 + id % 3 AS x", "17 + id / 1e6 AS y"
        )
        duplicates_df = spark.range(300_000).selectExpr(
            "-1 AS id", "0 AS x", "0.0 AS y"
        )
        training = TrainingSet.of(
            buyers_df.union(duplicates_df), Features(["x"]), "y", ["id"]
        )
        assert training.mean_squared_error(learner.fit(training)) < 0.01


class TestSelection:
    def test_folds_share_encoding_without_leaking_examples(self, examples, monkeypatch):
        layouts, encode = [], InputEncoder.with_vectors

        def spy(encoder, df, layout):
            layouts.append(layout)
            return encode(encoder, df, layout)

        monkeypatch.setattr(InputEncoder, "with_vectors", spy)
        training = TrainingSet.of(
            examples.union(examples.where("id < 500")), FEATURES, "y", ["id"]
        )
        for train, test in training.folds(3):
            for split in (train, test):
                label_counts = Counter(
                    row[LABEL_COL] for row in split.example_vectors().collect()
                )
                assert label_counts == dict(
                    split.table.select(LABEL_COL, WEIGHT_COL).collect()
                )
        forest = regressors.Forest(trees=2).fit(train)
        mse = test.mean_squared_error(forest)
        assert layouts == [CategoryEncoding.EFFECTS]

        scored_pdf = forest.score(test.table).toPandas()
        squared_errors = (scored_pdf[LABEL_COL] - scored_pdf.score) ** 2
        assert mse == pytest.approx(
            np.average(squared_errors, weights=scored_pdf[WEIGHT_COL])
        )

    def test_feature_elimination_drops_noise_first_and_keeps_signal(self, examples):
        steps = eliminate_features(TrainingSet.of(examples, FEATURES, "y", ["id"]))
        assert [step.dropped for step in steps] == ["noise", "z", "kind", None]
        assert {"x", "z", "kind"} <= set(best_step(steps).features)

    def test_search_runs_deep_forests_sequentially_and_scores_each_trial(
        self, examples, monkeypatch
    ):
        running, concurrent_deep_counts = [], set()

        def fake_held_out_error(learner, fold):
            running.append(learner)
            time.sleep(0.02)
            concurrent_deep_counts.add(sum(other.is_deep for other in list(running)))
            running.remove(learner)
            return fold[1].labels.variance / (
                learner.trees * (learner.max_depth or 100)
            )

        monkeypatch.setattr(
            "visitloom.models.selection._held_out_error", fake_held_out_error
        )
        space = SearchSpace(
            regressors.Forest, {"trees": (1, 2), "max_depth": (2, 5, None)}
        )
        trials = random_search(TrainingSet.of(examples, FEATURES, "y", ["id"]), space)
        sizes = [
            trial.learner.trees * (trial.learner.max_depth or 100) for trial in trials
        ]
        assert sizes == [200, 100, 10, 5, 4, 2]
        assert [trial.cv_r2 for trial in trials] == pytest.approx(
            [1 - 1 / n for n in sizes]
        )
        assert max(concurrent_deep_counts) == 1

    def test_search_ranks_trials_by_cross_validation_score(self, examples):
        space = SearchSpace(regressors.ElasticNet, {"alpha": (100.0, 0.0, 1.0)})
        trials = random_search(TrainingSet.of(examples, FEATURES, "y", ["id"]), space)
        assert [str(trial) for trial in trials] == [
            "alpha=0.0",
            "alpha=1.0",
            "alpha=100.0",
        ]
        assert trials[0].cv_r2 > 0.99
        assert -0.05 < trials[-1].cv_r2 <= 0
