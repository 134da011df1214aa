"""Tests for linear, kernel, Bayes and neural network learners against optimality conditions and NumPy references."""

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmill.learners import mllib
from tabmill.learners.bayes import GaussianBayes
from tabmill.learners.logistic import TunedLogistic
from tabmill.learners.network import DenseNetwork, EarlyStopping, Trainer
from tabmill.learners.ridge import fit_linear_by_group
from tabmill.learners.shards import ExampleShards
from tabmill.learners.softmax import fit_softmax
from tabmill.learners.svm import RadialBasis, SupportVectorRegressor
from tests.compare import make_examples, to_indexed_pandas, rows

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(400, 3)) * [1, 1, 1000]
LABELS = (FEATURES[:, 0] - FEATURES[:, 1] + RNG.normal(size=400) > 0).astype(int)
FOLDS = np.arange(400) % 2


def test_tree_aggregation_includes_every_row(spark):
    with ExampleShards(make_examples(spark, FEATURES, LABELS), grain=1) as shards:
        assert shards.count > 16
        count, total = shards.sum(
            lambda shard: [len(shard["key"]), shard["features"].sum(axis=0)],
            cells=10**9,
        )
    assert count == 400
    np.testing.assert_allclose(total, FEATURES.sum(axis=0))


def test_tuned_logistic_matches_mllib(spark):
    df = make_examples(spark, FEATURES[:, :2], LABELS)
    learners = TunedLogistic([0.5]), mllib.logistic(0.5)
    actual, expected = (
        to_indexed_pandas(learner.fit(df).transform(df), "key") for learner in learners
    )
    np.testing.assert_allclose(actual["score"], expected["score"], atol=1e-5)


def test_tuned_logistic_breaks_accuracy_ties_by_smallest_c(spark):
    separable_df = make_examples(
        spark, [[-1.0]] * 30 + [[1.0]] * 10, [0] * 30 + [1] * 10
    )
    assert TunedLogistic([1000.0, 1e-6, 10.0]).fit(separable_df).c == 10.0


@pytest.mark.parametrize("gamma", [1e-7, 0.5])
def test_rbf_features_reproduce_kernel_distances_among_landmarks(gamma):
    landmarks = FEATURES[:20, :2]
    features = RadialBasis(landmarks, gamma)(landmarks)
    expected = -2 * np.expm1(
        -gamma * np.square(landmarks[:, None] - landmarks).sum(axis=2)
    )
    np.testing.assert_allclose(
        np.square(features[:, None] - features).sum(axis=2), expected, rtol=1e-5
    )


def test_support_vector_regression_is_robust_to_outliers(spark):
    x = np.linspace(0, 10, 200)
    df = make_examples(
        spark, x[:, None], np.where(np.arange(200) % 20 == 0, 100.0, 2 * x + 1)
    )
    predicted = to_indexed_pandas(
        SupportVectorRegressor(epsilon=0.0).fit(df).transform(df), "key"
    )["prediction"]
    np.testing.assert_allclose(predicted, 2 * x + 1, atol=0.05)


def test_classifiers_handle_missing_classes(spark):
    two_class_df = make_examples(spark, [[0.0], [1.0]], [0, 2])
    predictions = to_indexed_pandas(
        fit_softmax(two_class_df, 3).transform(two_class_df), "key"
    )
    assert (
        predictions["predicted"].tolist() == [0, 2]
        and predictions["probabilities"][0][1] == 0
    )
    one_class_df = make_examples(spark, [[0.0], [1.0]], [0, 0])
    for learner in (mllib.boosted_classifier(), GaussianBayes()):
        assert (
            rows(
                learner.fit(one_class_df)
                .transform(one_class_df)
                .select("prediction", "score")
            )
            == [(0, 0)] * 2
        )


def test_bayes_returns_null_scores_for_constant_features(spark):
    constant_df = make_examples(spark, [[0.1]] * 7, [0, 1, 1, 0, 1, 1, 1])
    assert (
        GaussianBayes()
        .fit(constant_df)
        .transform(constant_df)
        .agg(F.count("score"))
        .first()[0]
        == 0
    )


def test_linear_fit_has_zero_slope_for_constant_feature(table):
    df = table([("g", 0.1, 1.0), ("g", 0.1, 3.0)], "g string, x double, y double")
    assert rows(fit_linear_by_group(df, ["g"], "x", "y")) == [("g", 2, 0.0, 2.0, 1.0)]


def assert_gradients_match_finite_differences(network, weights, inputs, labels):
    def compute_loss():
        outputs = network.outputs(weights, inputs)
        if network.classifies:
            return -np.log(outputs[range(len(labels)), labels]).mean()
        return np.square(outputs[:, 0] - labels).mean() / 2

    rng = np.random.default_rng(1)
    weights = [param + rng.normal(0, 0.05, param.shape) for param in weights]
    for param, gradient in zip(
        weights, network.gradients(weights, inputs, labels, rng)
    ):
        perturbation = rng.normal(0, 1e-8, param.shape)
        base_loss = compute_loss()
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    "network", [DenseNetwork((2, 5, 4, 2), True), DenseNetwork((2, 5, 1), False)]
)
def test_dense_gradients(network):
    assert_gradients_match_finite_differences(
        network, network.initial_weights(0), FEATURES[:9, :2], LABELS[:9]
    )


def test_weights_are_averaged_after_a_fixed_number_of_steps(spark, monkeypatch):
    network = DenseNetwork((2, 8, 2), classifies=True)
    sum_calls = []
    trainer = Trainer(network, seed=0, batch=8, rate=0.05, local_steps=10)
    with ExampleShards(
        make_examples(spark, FEATURES[:, :2], LABELS, trains=FOLDS == 0)
    ) as shards:
        original_sum = shards.sum
        monkeypatch.setattr(
            shards, "sum", lambda *args: sum_calls.append(1) or original_sum(*args)
        )
        (epoch,) = trainer.epochs(shards, network.initial_weights(0), 1)
    assert len(sum_calls) == 3 + 1 and epoch.valid_error < 0.3


def test_training_resumes_from_saved_weights_and_ignores_validation_labels(spark):
    network = DenseNetwork((2, 8, 2), classifies=True)
    trainer = Trainer(network, seed=0, batch=8, rate=0.05)
    initial_weights = network.initial_weights(0)
    with ExampleShards(
        make_examples(spark, FEATURES[:, :2], LABELS, trains=FOLDS == 0), grain=50
    ) as shards:
        first_epoch, _, last_epoch = trainer.epochs(shards, initial_weights, 3)
    with ExampleShards(
        make_examples(spark, FEATURES[:, :2], LABELS * (FOLDS == 0), trains=FOLDS == 0),
        grain=50,
    ) as shards:
        _, resumed_epoch = trainer.epochs(shards, first_epoch.weights, 3, first=2)
    assert last_epoch.valid_error < 0.3 and (
        last_epoch.n_train,
        last_epoch.n_valid,
    ) == (200, 200)
    for expected, actual in zip(last_epoch.weights, resumed_epoch.weights):
        np.testing.assert_array_equal(expected, actual)


def test_early_stopping_counts_epochs_without_improvement():
    stopping = EarlyStopping(patience=2)
    history = [
        (stopping.improves(error), stopping.exhausted) for error in (3, 4, 2, 2, 5)
    ]
    assert history == [
        (True, False),
        (False, False),
        (True, False),
        (False, False),
        (False, True),
    ]


def test_large_array_sum_collects_only_final_total_to_driver(spark, monkeypatch):
    collected, n_elements = [], 250_000
    with ExampleShards(make_examples(spark, FEATURES, LABELS), grain=25) as shards:
        to_arrow = type(shards.table).toArrow
        monkeypatch.setattr(
            type(shards.table),
            "toArrow",
            lambda df: collected.append(to_arrow(df)) or collected[-1],
        )
        (total,) = shards.sum(
            lambda shard: [np.full(n_elements, len(shard["key"]), np.float32)],
            n_elements,
        )
    assert shards.count == 4 and (total == 400).all()
    assert sum(arrow_table.nbytes for arrow_table in collected) < 1.1 * total.nbytes
