"""Test hyperparameter searches and the Gaussian process surrogate model."""

import math
import statistics

import numpy as np
import pytest

from tabmill.learners import mllib
from tabmill.plans import searches
from tabmill.sources.stores import Outputs
from tabmill.tuning.search import (
    AdaptiveSearch,
    make_cv_objective,
    grid_points,
    run_trials,
)
from tabmill.tuning.surrogate import Surrogate
from tests.compare import make_examples, to_indexed_pandas, given, pairwise_auc


def bowl(points):
    return [[(point["x"] - 1.3) ** 2] for point in points]


def test_candidate_scores_match_reference_gaussian_process(spark, odd_dir):
    def matern_kernel(x1, x2):
        scaled_distance = math.sqrt(3) * np.linalg.norm(x1[:, None] - x2, axis=2)
        return (1 + scaled_distance) * np.exp(-scaled_distance)

    result = to_indexed_pandas(searches.candidate_scoring(spark, odd_dir), "point_id")
    normal = statistics.NormalDist()
    for study_id, points in (
        given(odd_dir, "search_points").dropna(subset="log_c").groupby("study_id")
    ):
        is_observed, actual = (
            np.isfinite(points["score"]),
            result[result["study_id"] == study_id],
        )
        if not is_observed.any():
            assert actual.empty
            continue
        observed, candidates = (
            points[mask][["log_c", "log_gamma"]].to_numpy()
            for mask in (is_observed, ~is_observed)
        )
        scores = points["score"][is_observed].to_numpy()
        weights = np.linalg.lstsq(
            matern_kernel(observed, observed) + 1e-5 * np.eye(len(observed)),
            matern_kernel(observed, candidates),
        )[0]
        mu = scores.mean() + (scores - scores.mean()) @ weights
        sigma = (scores.std() if np.ptp(scores) else 1) * np.sqrt(
            1 - (weights * matern_kernel(observed, candidates)).sum(axis=0)
        )
        expected_improvement = [
            d * normal.cdf(d / s) + s * normal.pdf(d / s)
            for d, s in zip(mu - scores.max(), sigma)
        ]
        expected = np.column_stack([mu, sigma, mu + 1.96 * sigma, expected_improvement])
        np.testing.assert_allclose(
            actual[["mu", "sigma", "band_hi", "improvement"]],
            expected,
            rtol=1e-7,
            atol=1e-9,
        )
        assert list(actual.index[actual["is_next"]]) == [actual["improvement"].idxmax()]


def test_surrogate_interpolates_many_trials():
    points = np.random.default_rng(0).uniform(-4, 4, (301, 2))
    scores = np.sin(points).sum(axis=1)
    surrogate = Surrogate.fit(points, scores, 1e-9, np.array([1.0]), direction=1)
    np.testing.assert_allclose(surrogate.assess(points)["mu"], scores, atol=1e-6)


def test_best_score_tie_selects_earliest_trial(spark):
    trials_df = run_trials(
        spark,
        lambda _: [[None], [0.5, 0.7], [0.6, None]],
        [{"x": 0.0}, {"x": 1.0}, {"x": 2.0}],
    )
    assert [(row.mean_score, row.is_best) for row in trials_df.collect()] == [
        (None, False),
        (0.6, True),
        (0.6, False),
    ]


def test_cv_objective_supports_arbitrary_learner(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 1))
    folds = np.arange(200) % 2
    labels = (x[:, 0] + rng.normal(size=200) > 0).astype(int)
    objective = make_cv_objective(
        lambda point: mllib.logistic(point["c"]),
        make_examples(spark, x, labels, fold=folds),
        2,
    )
    expected_aucs = [
        pairwise_auc(labels[folds == fold], x[folds == fold, 0]) for fold in (0, 1)
    ]
    assert (
        objective(grid_points({"c": [0.1, 1.0]})) == [pytest.approx(expected_aucs)] * 2
    )


def test_weaker_regularisation_improves_wide_kernel_auc(spark, data_dir):
    curve = to_indexed_pandas(searches.svm_penalty_curve(spark, data_dir), "log_c")[
        "mean_auc"
    ]
    np.testing.assert_allclose(curve.index, np.linspace(-4, 10, 20))
    assert 0.72 < curve[-4] < curve[10] < 0.9


def test_resumed_search_matches_uninterrupted_search_and_finds_minimum(spark, tmp_path):
    calls = []

    def make_search(subdir):
        store = Outputs(spark, str(tmp_path / subdir))
        bounds = {"x": (-4.0, 4.0)}
        return AdaptiveSearch(
            lambda points: calls.append(1) or bowl(points),
            bounds,
            store,
            3,
            maximise=False,
        )

    make_search("resumed").run(5)
    resumed = to_indexed_pandas(make_search("resumed").run(10), "trial")
    assert len(calls) == 10 and resumed.pop("run_no").tolist() == [1] * 5 + [2] * 5
    assert resumed.equals(
        to_indexed_pandas(make_search("whole").run(10), "trial").drop(columns="run_no")
    )
    assert (
        resumed["best_so_far"].equals(resumed["mean_score"].cummin())
        and resumed["best_so_far"][9] < 0.01
    )


def test_adaptive_search_accepts_custom_objective_bounds_and_initial_points(
    spark, data_dir
):
    trials_df = searches.svm_adaptive_search(
        spark, data_dir, None, bowl, {"x": (0.0, 1.0)}, [{"x": 0.5}], trials=2
    )
    assert (
        to_indexed_pandas(trials_df, "trial")["phase"].tolist() == ["initial", "guided"]
        and to_indexed_pandas(trials_df, "trial")["x"][0] == 0.5
    )


def test_grid_search(spark, data_dir, tmp_path):
    grid = to_indexed_pandas(
        searches.svm_grid_search(spark, data_dir, str(tmp_path)), "trial"
    )
    np.testing.assert_allclose(grid["log_c"], 5 - 9 * (np.arange(400) % 20) / 19)
    np.testing.assert_allclose(grid["log_gamma"], 1 - 8 * (np.arange(400) // 20) / 19)
    assert (
        list(grid.index[grid["is_best"]]) == [grid["mean_auc"].idxmax()]
        and 0.77 < grid["mean_auc"].max() < 0.9
    )
    fold_scores = to_indexed_pandas(
        Outputs(spark, str(tmp_path)).read("trials"), "trial"
    )["fold_scores"]
    np.testing.assert_allclose(np.stack(fold_scores).mean(axis=1), grid["mean_auc"])


def test_random_search_is_deterministic(spark, odd_dir):
    first, second = (
        to_indexed_pandas(searches.svm_random_search(spark, odd_dir, draws=12), "trial")
        for _ in range(2)
    )
    assert (
        first.equals(second)
        and first["log_c"].between(-4, 5).all()
        and first["mean_auc"].max() > 0.7
    )


def test_random_search_covers_both_ranges_and_converges(spark, data_dir, tmp_path):
    trials = to_indexed_pandas(
        searches.svm_random_search(spark, data_dir, str(tmp_path)), "trial"
    )
    assert len(trials) == 100 and 0.77 < trials["mean_auc"].max() < 0.9
    assert all(
        np.histogram(trials[name], 4, bounds)[0].all()
        for name, bounds in searches.BOUNDS.items()
    )
    fits = to_indexed_pandas(Outputs(spark, str(tmp_path)).read("convergence"))
    assert len(fits) == 300 and fits["converged"].all()


def test_adaptive_search(spark, data_dir):
    trials = to_indexed_pandas(searches.svm_adaptive_search(spark, data_dir), "trial")
    assert (
        trials["phase"].tolist() == ["initial"] * 3 + ["guided"] * 30
        and 0.77 < trials["best_so_far"][32] < 0.9
    )


def test_oversized_study_error_includes_study_id(spark, data_dir):
    with pytest.raises(ValueError, match=r"study \d+ has \d+"):
        searches.candidate_scoring(spark, data_dir, most_tried_points=5)


def test_stepwise_search(spark, data_dir, tmp_path):
    trials = to_indexed_pandas(
        searches.svm_stepwise_search(spark, data_dir, str(tmp_path)), "trial"
    )
    assert trials["run_no"].tolist() == [1] * 11 + [2] * 10 and set(
        trials["log_gamma"]
    ) == {-6.6}
    assert trials["mean_auc"].max() > 0.72
    acquisition = to_indexed_pandas(
        Outputs(spark, str(tmp_path)).read("beliefs"), "trial", "log_c"
    )["improvement"]
    for trial in (3, 4, 5):
        assert (
            np.interp(
                trials["log_c"][trial], acquisition[trial].index, acquisition[trial]
            )
            > 0.9 * acquisition[trial].max()
        )
