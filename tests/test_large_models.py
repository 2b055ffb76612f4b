"""Check the learners' optimizations for large training sets against unoptimized baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from visitloom.models import blocks, boosting, forests, network, regressors
from visitloom.models.inputs import Features, InputEncoder, CategoryEncoding
from visitloom.models.selection import SearchSpace, eliminate_features, random_search
from visitloom.models.training import LABEL_COL, WEIGHT_COL, TrainingSet

FEATURES = Features(("x", "z", "noise"))


@pytest.fixture(scope="module")
def examples(spark):
    """y = 3x - 2z + small noise; ``rare`` is likelier for high y. Half the rows are duplicated."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {name: rng.normal(size=1024).round(1) for name in FEATURES.names}
    )
    pdf["y"] = rng.normal(3 * pdf.x - 2 * pdf.z, 0.3)
    pdf = pdf.assign(rare=(rng.logistic(pdf.y) > 5).astype(int), id=pdf.index)
    return (
        spark.createDataFrame(pd.concat([pdf, pdf[:512]])).coalesce(2).localCheckpoint()
    )


@pytest.fixture
def merged_only(monkeypatch):
    """Force the large-data path with multiple blocks and forbid expanding to a row per example."""
    monkeypatch.setattr("visitloom.models.training.MAX_SINGLE_EXAMPLES", 0)
    monkeypatch.setattr("visitloom.runtime.MIN_SOLVER_ROWS_PER_TASK", 500)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 300)
    monkeypatch.delattr(TrainingSet, "example_vectors")


def build_feature_vectors(training, examples, layout=CategoryEncoding.EFFECTS):
    labelled_df = examples.withColumn(
        LABEL_COL, col(training.encoder.label).cast("double")
    )
    return training.encoder.with_vectors(labelled_df, layout)


def scores(predictor, examples):
    return predictor.score(examples).toPandas().score.to_numpy()


def spy_on_calls(monkeypatch, target, name):
    """Patch ``name`` on ``target`` and return a list that records each later call's arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_boosting_trials_share_data_passes_without_changing_scores(
    examples, monkeypatch
):
    training = TrainingSet.of(examples, FEATURES, "y", ["id"])
    passes = spy_on_calls(monkeypatch, boosting.Residuals, "total")
    space = SearchSpace(regressors.Boosting, {"trees": (3, 4), "rate": (0.1, 0.5)})
    trials = random_search(training, space, folds=2)
    num_shared_passes = len(passes)
    for trial in trials:
        standalone_scores = [
            1 - test.mean_squared_error(trial.learner.fit(train)) / test.labels.variance
            for train, test in training.folds(2)
        ]
        assert trial.cv_r2 == pytest.approx(np.mean(standalone_scores), rel=1e-12)
    assert 3 * num_shared_passes < len(passes) - num_shared_passes


def test_batched_distributed_fits_respect_per_learner_tree_limits(
    examples, monkeypatch
):
    learners = [
        regressors.LeafLimitedBoosting(trees, leaves=5 - trees) for trees in (1, 3, 2)
    ]
    training = TrainingSet.of(examples, FEATURES, "y")
    expected_errors = [
        learner.learning_curve(training).train_errors for learner in learners
    ]
    monkeypatch.setattr(boosting, "MAX_FETCHED_CELLS", 0)
    curves = learners[0].learning_curves(
        learners, TrainingSet.of(examples, FEATURES, "y")
    )
    assert [curve.train_errors for curve in curves] == list(
        map(pytest.approx, expected_errors)
    )


def test_frequent_value_in_skewed_feature_gets_dedicated_bin(spark, merged_only):
    df = spark.range(10_000).selectExpr(
        "greatest(id - 4999, 0) AS x", "int(id >= 5000) AS y"
    )
    training = TrainingSet.of(df, Features(["x"]), "y")
    forest = regressors.Forest(trees=2).fit(training)
    assert forest.model.edges["x"][0] == 0.5
    assert training.mean_squared_error(forest) == 0


def test_sparse_blocks_serialize_compactly_and_losslessly(spark, monkeypatch):
    one_hot_expr = "transform(sequence(0, 31), slot -> float(slot = id % 32))"
    df = spark.range(4096).selectExpr(
        f"array_prepend({one_hot_expr}, float(id / 7)) AS x", "id"
    )
    materialize_calls = spy_on_calls(monkeypatch, blocks, "materialize")
    ((inputs, ids),) = blocks.to_blocks(df).collect()
    assert list(ids) == list(range(4096))
    assert inputs.dtype == np.float32
    assert np.array_equal(
        inputs, np.column_stack([ids / 7, np.eye(32)[ids % 32]]).astype("f4")
    )
    ((serialized_df,),) = materialize_calls
    assert len(serialized_df.first().block) < inputs.nbytes / 4


def test_network_gradient_matches_finite_differences_with_uneven_batches():
    rng = np.random.default_rng(0)
    layers = [3, 4, 4, 2]
    size = 2500
    inputs = rng.normal(size=(size, 3)).astype(np.float32)
    block = inputs, rng.integers(0, 2, size).astype(float), rng.random(size) / size
    weights = rng.normal(size=4 * 4 + 5 * 4 + 5 * 2)

    def loss(params):
        return network._loss_and_gradient(block, layers, params)[0]

    grad = [
        (loss(weights + step) - loss(weights - step)) / 0.02
        for step in np.eye(46) * 0.01
    ]
    assert network._loss_and_gradient(block, layers, weights)[1:] == pytest.approx(
        grad, abs=1e-4
    )


def test_network_solver_finds_rosenbrock_minimum():
    def rosenbrock(point):
        x, y = point
        grad = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(grad)

    assert network._minimise(rosenbrock, np.array([-1.2, 1.0]), 100) == pytest.approx(
        [1, 1]
    )


def test_splitting_high_weight_row_preserves_total_weight(spark):
    training = TrainingSet.of(
        spark.range(1000).selectExpr("least(id, 99) AS x"), Features(["x"])
    )
    weights = [row[WEIGHT_COL] for row in training.evenly_weighted_vectors().collect()]
    assert sum(weights) == pytest.approx(1000)
    assert max(weights) <= 10
    assert len(weights) <= 200


def test_large_forest_bootstraps_examples_and_stores_counts_per_merged_row(
    spark, monkeypatch
):
    df = spark.range(70_000).selectExpr("id % 2 AS x", "10 * (id % 2) + id % 7 AS y")
    passes = spy_on_calls(monkeypatch, forests, "add_over")
    forest = (
        regressors.Forest(trees=100).fit(TrainingSet.of(df, Features(["x"]), "y")).model
    )
    ((_, _, bootstrap_counts),) = passes[0][0].collect()
    assert (bootstrap_counts.shape, bootstrap_counts.itemsize) == ((100, 14), 2)
    predictions = [
        forest.nodes.predict(np.zeros((1, 1), np.uint8), root) for root in range(100)
    ]
    assert np.mean(predictions) == pytest.approx(3, abs=0.01)
    assert np.std(predictions) == pytest.approx(
        np.std(range(7)) / 35_000**0.5, rel=0.25
    )


def test_feature_elimination_encodes_once_and_evaluates_on_holdout(
    examples, merged_only, monkeypatch
):
    encode_calls = spy_on_calls(monkeypatch, InputEncoder, "with_vectors")
    eval_calls = spy_on_calls(monkeypatch, forests.BinnedExamples, "mean_squared_error")
    fit_calls = spy_on_calls(monkeypatch, forests.BinnedExamples, "grow_forest")
    training = TrainingSet.of(examples, Features(("z", "noise", "x")), "y", ["id"])
    steps = eliminate_features(
        training, regressors.Forest(trees=5, max_depth=3), folds=2
    )
    assert [step.dropped for step in steps] == ["noise", "z", None]
    assert steps[1].cv_mse < steps[2].cv_mse == pytest.approx(2**2 + 0.3**2, rel=0.2)
    assert len(encode_calls) == 1

    def get_final_split_sizes(calls):
        splits = [split for split, *_ in calls if len(split.edges) == 1]
        return sorted(
            split.blocks.map(lambda block: int(block[0].sum())).sum()
            for split in splits
        )

    fold_sizes = sorted(test.size for _, test in training.folds(2))
    assert (
        get_final_split_sizes(eval_calls)
        == get_final_split_sizes(fit_calls)
        == fold_sizes
    )
