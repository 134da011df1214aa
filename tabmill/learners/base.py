"""Learner and model interfaces used by validation and hyperparameter search."""

from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabmill.arrow import to_matrix
from tabmill.functions.draws import shuffle_key

MAX_CLASSES = 100
NO_FOLD = -1


class Model(Protocol):
    """A fitted model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (and ``score`` for classifiers) to a DataFrame with ``key`` and ``features``."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, examples: DataFrame) -> Model:
        """Fit a model that predicts ``label`` from ``features``."""


class UntrainedModel:
    """A fallback model that predicts null, used when there is no usable training data."""

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            dict.fromkeys(("prediction", "score"), lit(None).cast("double"))
        )


def class_counts(examples: DataFrame) -> dict[float, int]:
    """Return the row count per class, in ascending label order."""
    counts = (
        examples.groupBy(col("label").cast("double"))
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} classes.")
    return dict(sorted(counts))


def sample_features(
    examples: DataFrame, sample_size: int, seed: str, total_rows: int | None = None
) -> np.ndarray:
    """Return the features of ``sample_size`` randomly sampled rows, in random order.

    If ``total_rows`` is given, the input is prefiltered to about twice the sample size across all tasks, so that
    each task does not have to return a full sample.
    """
    sort_key = shuffle_key(seed, "key")
    fraction = (2 * sample_size + 100) / total_rows if total_rows else 1
    candidates_df = (
        examples.filter(sort_key < int(fraction * 2**64) - 2**63)
        if fraction < 1
        else examples
    )
    sample = (
        candidates_df.orderBy(sort_key, "key")
        .limit(sample_size)
        .select("features")
        .toArrow()["features"]
    )
    if len(sample) < sample_size and fraction < 1:
        return sample_features(examples, sample_size, seed)
    return to_matrix(sample).astype(float) if len(sample) else np.zeros(0)
