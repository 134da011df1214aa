"""Gaussian naive Bayes, fitted in a single aggregation pass and applied as a column expression."""

import dataclasses
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    var_pop,
    when,
)

from tabmill.functions import arrays
from tabmill.learners.base import MAX_CLASSES, NO_FOLD, Model, UntrainedModel


@dataclasses.dataclass(frozen=True)
class GaussianBayesModel:
    """A fitted model holding each class's row count, feature means and feature variances."""

    classes: dict[float, tuple[int, np.ndarray, np.ndarray]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``score``, the posterior probability of class 1."""
        labels = list(self.classes)
        log_joint = col("_evidence")
        relative_probs = {
            label: exp(log_joint[index] - array_max(log_joint))
            for index, label in enumerate(labels)
        }
        output_cols = {
            "prediction": get(
                lit(labels), arrays.position_of(log_joint, array_max(log_joint))
            ),
            "score": relative_probs.get(1.0, lit(0.0)) / sum(relative_probs.values()),
        }
        scored_df = df.withColumn(
            "_evidence",
            array(*[_log_likelihood(*stats) for stats in self.classes.values()]),
        )
        return scored_df.withColumns(output_cols).drop("_evidence")


@dataclasses.dataclass(frozen=True)
class GaussianBayes:
    """A Gaussian naive Bayes learner.

    ``smoothing`` is the fraction of the largest feature variance that is added to every variance.
    """

    smoothing: float = 1e-9

    def fit(self, examples: DataFrame) -> Model:
        return self._model(
            _compute_moments(examples.withColumn("fold", lit(NO_FOLD)), 1)
        )

    def fit_folds(self, examples: DataFrame, folds: int) -> list[Model]:
        """Fit one model per held-out fold in a single scan."""
        moments = _compute_moments(examples, folds)
        return [
            self._model([row for row in moments if row["fold"] != fold])
            for fold in range(folds)
        ]

    def _model(self, moments: list[Row]) -> Model:
        epsilon = self.smoothing * _pooled(moments)[2].max() if moments else 0.0
        if epsilon == 0:
            return UntrainedModel()
        class_stats = {}
        for label in sorted({row["label"] for row in moments}):
            num_rows, means, variances = _pooled(
                [row for row in moments if row["label"] == label]
            )
            class_stats[float(label)] = num_rows, means, variances + epsilon
        return GaussianBayesModel(class_stats)


def _compute_moments(examples: DataFrame, folds: int) -> list[Row]:
    value = col("value")
    is_constant = F.min(value) == F.max(value)
    feature_stats_df = (
        examples.select(
            "fold", "label", posexplode("features").alias("feature", "value")
        )
        .groupBy("fold", "label", "feature")
        .agg(
            count("*").alias("rows"),
            when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop(value)).alias("variance"),
        )
    )
    sorted_stats = sort_array(collect_list(struct("feature", "mean", "variance")))
    class_stats_df = feature_stats_df.groupBy("fold", "label").agg(
        F.max("rows").alias("rows"),
        sorted_stats["mean"].alias("means"),
        sorted_stats["variance"].alias("variances"),
    )
    moments = class_stats_df.orderBy("fold", "label").take(folds * MAX_CLASSES + 1)
    if len(moments) > folds * MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} classes.")
    return moments


def _pooled(moments: list[Row]) -> tuple[int, np.ndarray, np.ndarray]:
    counts, means, variances = (
        np.array([row[name] for row in moments])
        for name in ("rows", "means", "variances")
    )
    pooled_mean = means[0] + np.average(means - means[0], axis=0, weights=counts)
    return (
        int(counts.sum()),
        pooled_mean,
        np.average(variances + (means - pooled_mean) ** 2, axis=0, weights=counts),
    )


def _log_likelihood(num_rows: int, means: np.ndarray, variances: np.ndarray) -> Column:
    log_joint = lit(math.log(num_rows) - 0.5 * float(np.log(variances).sum()))
    for index, (mean, variance) in enumerate(zip(means.tolist(), variances.tolist())):
        deviation = col("features")[index] - mean
        log_joint -= deviation * deviation / (2 * variance)
    return log_joint
