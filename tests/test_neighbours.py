"""Tests for nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest
from tabmill.learners.base import sample_features
from tabmill.learners.radius import count_within_radius
from tabmill.plans.recognition import approx_knn_classify
from tests.compare import make_examples, to_indexed_pandas, given


def brute_force_knn(points, queries, k):
    return np.argsort(
        np.square(queries[:, None] - points).sum(axis=2), axis=1, kind="stable"
    )[:, :k]


def find_neighbour_keys(spark, points, queries, learner):
    index = learner.fit(make_examples(spark, points, np.zeros(len(points))))
    neighbours_df = index.neighbours(
        make_examples(spark, queries, np.zeros(len(queries)))
    )
    return np.stack(
        to_indexed_pandas(
            neighbours_df.selectExpr("key", "neighbours.key AS found"), "key"
        )["found"]
    )


@pytest.fixture
def lattice():
    """Integer coordinates to force distance ties; a third are duplicates of one point and some queries are outliers."""
    rng = np.random.default_rng(0)
    points = rng.integers(0, 60, (3000, 2)).astype(float)
    queries = rng.integers(-5, 65, (600, 2)).astype(float)
    points[::3] = queries[::3] = 7.0
    queries[:2] = [[1e7, 30], [-1e3, -1e3]]
    return points, queries


@pytest.mark.parametrize("radius", [0, 5, 40])
def test_count_within_radius_includes_boundary_and_duplicates(spark, lattice, radius):
    (points, queries), labels = lattice, np.arange(3000) % 2
    counts_df = count_within_radius(
        make_examples(spark, points, labels),
        make_examples(spark, queries, labels[:600]),
        [0, 1],
        radius,
        100,
    )
    in_radius = np.square(queries[:, None] - points).sum(axis=2) <= radius**2
    np.testing.assert_array_equal(
        np.stack(to_indexed_pandas(counts_df, "key")["counts"]),
        in_radius @ np.eye(2)[labels],
    )


def test_approximate_knn_has_high_recall_on_unlabelled_images(spark, data_dir):
    result = to_indexed_pandas(approx_knn_classify(spark, data_dir), "image_id")
    images = given(data_dir, "digit_images").dropna(subset="embedding")
    labelled, hits = images.dropna(subset="digit"), []
    assert result.index.equals(images.index.difference(labelled.index))
    for row in result.itertuples():
        query = images["embedding"][row.Index].astype(float)
        distances = labelled["embedding"].map(
            lambda embedding, query=query: np.linalg.norm(embedding - query)
        )
        neighbour_distances = distances[row.neighbour_ids]
        assert (
            neighbour_distances.is_monotonic_increasing
            and row.radius == pytest.approx(neighbour_distances.iloc[-1])
        )
        assert row.predicted == labelled["digit"][row.neighbour_ids].mode()[0]
        hits += list(neighbour_distances <= distances.nsmallest(5).iloc[-1])
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("told", [2000, 10**9])
def test_sample_is_independent_of_row_count_hint(spark, told):
    df = make_examples(spark, np.arange(2000)[:, None], np.zeros(2000))
    np.testing.assert_array_equal(
        sample_features(df, 50, "seed", told), sample_features(df, 50, "seed")
    )
