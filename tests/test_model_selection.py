"""Tests for model comparisons: results against NumPy references, and model quality on held-out rows."""

import math

import numpy as np
import pytest
from tabmill.plans import points
from tabmill.sources.tables import read_table
from tests.compare import to_indexed_pandas, given


def fit_reference_probabilities(features, labels, n_classes):
    """Return probabilities from an L2 logistic or softmax model (C = 1) fit to labelled rows by Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    is_labelled = ~np.isnan(labels)
    free_classes = [1] if n_classes == 2 else list(range(n_classes))
    weights = np.zeros((n_classes, design.shape[1]))
    penalty = np.append(np.ones(features.shape[1]), 1e-9)
    for _ in range(30):
        exp_logits = np.exp(design @ weights.T)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        p = probabilities[is_labelled][:, free_classes]
        x = design[is_labelled]
        gradient = (
            p - (labels[is_labelled, None] == free_classes)
        ).T @ x + penalty * weights[free_classes]
        softmax_jacobian = p[:, :, None] * (np.eye(len(free_classes)) - p[:, None])
        hessian = np.einsum("rab,ri,rj->aibj", softmax_jacobian, x, x).reshape(
            gradient.size, -1
        )
        hessian += np.diag(np.tile(penalty, len(free_classes)))
        weights[free_classes] -= np.linalg.solve(hessian, gradient.ravel()).reshape(
            gradient.shape
        )
    return probabilities


def test_softmax_probabilities_match_reference(spark, odd_dir):
    petals = given(odd_dir, "sample_points").query("problem == 'petals'")
    petals = petals[np.isfinite(petals[["x1", "x2"]]).all(axis=1)]
    result = to_indexed_pandas(
        points.logistic_regression_fit(spark, odd_dir), "point_id"
    )
    expected = fit_reference_probabilities(
        petals[["x1", "x2"]].to_numpy(), petals["outcome"].to_numpy(), 3
    )
    np.testing.assert_allclose(np.stack(result["probabilities"]), expected, atol=1e-4)
    assert result["predicted"].tolist() == expected.argmax(axis=1).tolist()


def test_only_nonlinear_models_separate_xor_and_circles(spark, data_dir):
    result = to_indexed_pandas(
        points.decision_region_atlas(spark, data_dir), "problem", "model", "i", "j"
    )
    accuracy = result["train_accuracy"].groupby(["problem", "model"]).first().unstack()
    assert len(result) == 3 * 8 * 50 * 50 and (accuracy.loc["petals"] > 0.85).all()
    assert (accuracy.loc[["xor", "circles"], ["logistic", "linear_svm"]] < 0.8).all(
        axis=None
    )
    assert (
        accuracy.loc[
            ["xor", "circles"], ["rbf_svm", "knn", "tree", "forest", "boosted"]
        ]
        > 0.9
    ).all(axis=None)
    xor = given(data_dir, "sample_points").query("problem == 'xor'").dropna()
    corner = result.loc["xor", "knn", 0, 49]
    assert corner[["x1", "x2", "predicted"]].tolist() == pytest.approx(
        [xor["x1"].min() - 1, xor["x2"].max() + 1, 1]
    )


def test_only_nonlinear_models_fit_quartic(spark, data_dir):
    result = to_indexed_pandas(
        points.regression_curve_atlas(spark, data_dir), "problem", "model", "i"
    )
    r2 = result["train_r2"].groupby(["problem", "model"]).first()
    underfit = [("quartic", "least_squares"), ("quartic", "linear_svr")]
    assert (
        len(result) == 2 * 8 * 50
        and r2[underfit].between(0.55, 0.8).all()
        and (r2.drop(underfit) > 0.8).all()
    )
    assert (
        result["predicted"]["quartic", "forest"].nunique()
        >= result["predicted"]["quartic", "tree"].nunique()
        > 40
    )
    linear = (
        given(data_dir, "sample_points")
        .query("problem == 'linear'")
        .dropna(subset=["x1", "outcome"])
    )
    expected = np.polyval(
        np.polyfit(linear["x1"], linear["outcome"], 1), np.linspace(0, 120, 50)
    )
    np.testing.assert_allclose(result["predicted"]["linear", "least_squares"], expected)
