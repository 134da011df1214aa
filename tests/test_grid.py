"""Tests comparing tree models trained on aggregated grid counts with those trained on raw rows."""

import numpy as np
import pytest

from tabmill.learners import mllib
from tabmill.learners.trees.bagging import predict_grid_with_forest, leaf_probabilities
from tabmill.learners.trees.grid import Grid, GridCountClassifier
from tabmill.plans import points
from tests.compare import make_examples, to_indexed_pandas

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(12_000, 2))
ELSEWHERE = RNG.normal(0, 2, (300, 2))
LABELS = (
    np.digitize(FEATURES.prod(axis=1) + RNG.normal(0, 0.3, 12_000), [-0.3, 0.3]) * 2.0
)
BINS = 8


def chances(learner, train_df, test_df):
    return np.stack(
        to_indexed_pandas(learner.fit(train_df).transform(test_df), "key")[
            "probabilities"
        ]
    )


def test_training_on_grid_counts_matches_training_on_rows(spark):
    train_df, test_df = (
        make_examples(spark, x * [1e-12, 1e9], LABELS[: len(x)])
        for x in (FEATURES, ELSEWHERE)
    )
    grid = Grid.around(train_df, BINS)
    for learner, tolerance in [
        (mllib.tree_classifier(bins=BINS), 1e-12),
        (mllib.boosted_classifier(3, bins=BINS), 1e-9),
        (mllib.forest_classifier(bins=BINS), 0.01),
    ]:
        actual = chances(GridCountClassifier(learner, grid), train_df, test_df)
        expected = chances(learner, train_df, test_df)
        assert np.abs(actual - expected).mean() < tolerance


@pytest.mark.parametrize("depth", [2, 30])
def test_leaf_probabilities_match_mllib_decision_tree(spark, depth):
    bins = (FEATURES + 3).clip(0, 5).astype(int)
    weights = np.zeros((3, 36))
    np.add.at(weights, (LABELS.astype(int) // 2, bins @ [6, 1]), 1)
    cells = np.indices((6, 6)).reshape(2, -1)
    train_df = make_examples(spark, bins * 1.0, LABELS)
    test_df = make_examples(spark, cells.T * 1.0, LABELS[:36])
    expected = chances(mllib.tree_classifier(depth), train_df, test_df)
    np.testing.assert_allclose(
        leaf_probabilities(cells, weights, depth, np.random.default_rng(0)).T, expected
    )


def test_forest_bootstraps_rows_not_grid_cells(table):
    counts_df = table(
        [(0, 0.0, 1000), (1, 1.0, 1000), (2, 0.0, 1)],
        "cell long, label double, weight long",
    )
    scores = to_indexed_pandas(
        predict_grid_with_forest(
            counts_df, (3,), mllib.forest_classifier().estimator(2001)
        ),
        "cell",
    )["score"]
    assert scores.tolist() == [0, 1, pytest.approx(np.exp(-1), abs=0.15)]


def test_grid_bins_rare_values_separately_and_skips_small_datasets(spark):
    df = make_examples(
        spark, [[1.0, 7.0]] * 3000 + [[2.0, 7.0], [4.0, 7.0], [1e15, 7.0]], [0] * 3003
    )
    assert [edges.tolist() for edges in Grid.around(df, BINS).edges] == [
        [1.5, 3, 5e14 + 2],
        [],
    ]
    assert Grid.around(df) is None


def test_decision_region_trees_train_on_grid_counts_of_all_points(
    spark, table, tmp_path, monkeypatch
):
    xor_points = [
        (key, "xor", x1, x2, float(x1 * x2 > 0))
        for key, (x1, x2) in enumerate(FEATURES[:1000].tolist())
    ]
    xor_points = table(
        xor_points,
        "point_id long, problem string, x1 double, x2 double, outcome double",
    )
    xor_points.write.parquet(f"{tmp_path}/sample_points.parquet")
    row_counts = []
    fit = mllib.Classifier.fit
    predict = points.predict_over_mesh

    def predict_trees_only(learners, *args):
        return predict(
            {name: learners[name] for name in ("tree", "forest", "boosted")}, *args
        )

    monkeypatch.setattr(points, "predict_over_mesh", predict_trees_only)
    monkeypatch.setattr(
        mllib.Classifier,
        "fit",
        lambda learner, df: row_counts.append(df.count()) or fit(learner, df),
    )
    result = to_indexed_pandas(
        points.decision_region_atlas(spark, str(tmp_path), max_bins=BINS)
    )
    assert max(row_counts) <= 2 * BINS**2 and len(result) == 3 * 50 * 50
    assert (result["n_train"] == 1000).all() and (result["train_accuracy"] > 0.9).all()
