"""Binary logistic regression with cross-validated regularization strength."""

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from tabmill.learners.linear import (
    LOGISTIC,
    Fit,
    LinearModels,
    fit_linear,
    with_intercept,
)
from tabmill.learners.shards import ExampleShards, Shard
from tabmill.operators.metrics import predicted_class
from tabmill.operators.splits import with_folds


@dataclasses.dataclass(frozen=True)
class TunedLogisticModel:
    """A logistic regression model fitted on the full training set with the selected ``c``."""

    c: float
    weights: list[float]
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``score``, the probability of label 1."""
        terms = [
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        ]
        margin = sum(terms, lit(self.intercept))
        scored_df = df.withColumn("score", 1 / (1 + exp(-margin)))
        return scored_df.withColumn(
            "prediction", predicted_class("score").cast("double")
        )


@dataclasses.dataclass(frozen=True)
class TunedLogistic:
    """A learner that selects ``c`` by mean accuracy in stratified cross-validation.

    Ties resolve to the smallest ``c``. The per-fold and final models for all candidates are fitted in the same
    passes over the data.
    """

    candidates: Sequence[float] = tuple(np.logspace(-4, 4, 10).tolist())
    folds: int = 5

    def fit(self, examples: DataFrame) -> TunedLogisticModel:
        candidates = sorted(self.candidates)
        folds = self.folds
        fit_configs = [
            Fit(c, held_out=fold) for fold in [*range(folds), None] for c in candidates
        ]
        with ExampleShards(
            with_folds(
                examples.select("key", "features", "label"), "key", folds, "label"
            )
        ) as shards:
            if not shards.rows:
                return TunedLogisticModel(candidates[0], [], 0.0)
            models = fit_linear(
                shards, fit_configs, [with_intercept], LOGISTIC, folds, tolerance=1e-12
            )
            correct_counts, fold_sizes = shards.sum(
                lambda shard: _count_held_out_correct(shard, models, folds)
            )
        accuracy = (
            correct_counts[fold_sizes > 0] / fold_sizes[fold_sizes > 0, None]
        ).mean(axis=0)
        best_index = int(accuracy.round(12).argmax())
        *weights, intercept = models.weights[
            folds * len(candidates) + best_index
        ].tolist()
        return TunedLogisticModel(candidates[best_index], weights, intercept)


def _count_held_out_correct(
    shard: Shard, models: LinearModels, folds: int
) -> list[np.ndarray]:
    """Return each model's correct prediction count on its held-out fold, and the row count per fold."""
    correct_counts = []
    for fold in range(folds):
        fold_mask = shard["fold"] == fold
        margins = models.only(models.held_out == fold).outputs(
            shard["features"][fold_mask]
        )
        correct_counts.append(
            ((margins > 0) == shard["label"][fold_mask, None]).sum(axis=0)
        )
    return [np.array(correct_counts), np.bincount(shard["fold"], minlength=folds)]
