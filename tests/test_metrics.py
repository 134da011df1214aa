"""Tests for evaluation metrics against their mathematical definitions."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tabmill.operators import metrics
from tabmill.plans.definitions import load_sql_definition
from tabmill.plans.scores import approx_score_auc
from tests.compare import to_indexed_pandas, pairwise_auc, rows, run_sql

RNG = np.random.default_rng(0)
LABELS = RNG.integers(0, 2, 1500)
SIGNAL = LABELS + RNG.normal(size=len(LABELS))
SCORES = {
    "smooth": 1 / (1 + np.exp(-SIGNAL)),
    "tied": (1 / (1 + np.exp(-SIGNAL))).round(1),
    "extreme": 1 / (1 + np.exp(-30 * SIGNAL)),
    "crowded": 0.6 + 1e-9 * SIGNAL,
}


def make_scores_df(table, *models):
    data = [
        (model, int(label), float(score))
        for model in models
        for label, score in zip(LABELS, SCORES[model])
    ]
    return table(data, "model string, label int, score double")


def test_roc_auc_is_exact(table):
    aucs = to_indexed_pandas(
        metrics.roc_auc(make_scores_df(table, *SCORES), "label", "score", ["model"]),
        "model",
    )["auc"]
    assert aucs.to_dict() == pytest.approx(
        {name: pairwise_auc(LABELS, s) for name, s in SCORES.items()}, abs=1e-12
    )


def test_roc_auc_handles_ties_nulls_and_single_class(table):
    df = table(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None)], "label int, score double"
    )
    assert metrics.roc_auc(df, "label", "score").first() == (2, 2, 0.875)
    assert (
        metrics.roc_auc(df, "label", lit(0.0)).first()["auc"]
        == metrics.CONSTANT_SCORE_AUC
    )
    assert (
        metrics.roc_auc(df.where("label = 1"), "label", "score").first()["auc"] is None
    )


@pytest.mark.parametrize("model", SCORES)
def test_approximate_auc_is_within_tolerance(table, model):
    auc = metrics.approximate_roc_auc(
        make_scores_df(table, model), "label", "score", ["model"], 0.001
    ).first()["auc"]
    assert auc == pytest.approx(pairwise_auc(LABELS, SCORES[model]), abs=0.001)


def test_approximate_auc_matches_exact_auc_on_score_log(spark, odd_dir):
    result = to_indexed_pandas(approx_score_auc(spark, odd_dir), "model_name", "stage")
    groups = (
        run_sql(load_sql_definition("_usable_scores"), odd_dir)
        .to_pandas()
        .groupby(["model_name", "stage"])
    )
    assert result["n_positive"].tolist() == groups["survived"].sum().tolist()
    for key, scores in groups:
        labels = scores["survived"]
        exact_auc = (
            pairwise_auc(labels, scores["probability"])
            if labels.nunique() > 1
            else math.nan
        )
        assert result.loc[key, "auc"] == pytest.approx(
            exact_auc, abs=0.002, nan_ok=True
        )


def test_losses(table):
    df = table(
        [(1, 0.5, [0.5, 0.5]), (0, 1.0, [0.0, 1.0])],
        "label int, p double, ps array<double>",
    )
    loss = (math.log(2) - math.log(1e-15)) / 2
    result = df.agg(
        metrics.log_loss("label", "p"),
        metrics.multiclass_log_loss("label", "ps"),
        metrics.accuracy("label", metrics.predicted_class("p")),
        metrics.mean_squared_error("label", "p"),
        metrics.r_squared("label", "p"),
    )
    assert list(result.first()) == pytest.approx([loss, loss, 0.0, 0.625, -1.5])


def test_confusion_matrix_includes_zero_counts(table):
    df = table([(0, 1), (0, 1), (1, 1)], "label int, guess int")
    assert rows(metrics.confusion_matrix(df, "label", "guess", 2)) == [
        (0, 0, 0),
        (0, 1, 2),
        (1, 0, 0),
        (1, 1, 1),
    ]
