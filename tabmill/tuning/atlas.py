"""Model predictions over a mesh grid, for plotting decision regions or fitted curves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, floor, lit

from tabmill.learners.base import Learner
from tabmill.operators.joins import run_and_union

_POINTS_PER_TASK = 100_000


def build_mesh_grid(
    spark: SparkSession, ranges: Sequence[tuple[float, float]], steps: int
) -> DataFrame:
    """Return evenly spaced points with a ``key``, zero-based axis indices (``steps``) and coordinates (``features``)."""
    indices = [
        (floor(col("id") / steps**axis) % steps).cast("int")
        for axis in range(len(ranges))
    ]
    coordinates = [
        low + (high - low) * index / (steps - 1)
        for (low, high), index in zip(ranges, indices)
    ]
    num_points = steps ** len(ranges)
    points = spark.range(num_points, numPartitions=1 + num_points // _POINTS_PER_TASK)
    return points.select("id", array(*indices), array(*coordinates)).toDF(
        "key", "steps", "features"
    )


def predict_over_mesh(
    learners: Mapping[str, Learner], examples: DataFrame, points: DataFrame, fit: Column
) -> DataFrame:
    """Fit each learner and return a ``prediction`` for every ``model`` and grid point.

    Each row also includes ``n_train`` and the aggregate metric ``fit``, evaluated on the model's training predictions.
    """

    def fit_and_predict(learner: Learner) -> DataFrame:
        model = learner.fit(examples)
        n_train, train_metric = model.transform(examples).agg(count("*"), fit).first()
        train_stats = lit(n_train).cast("long").alias("n_train"), lit(
            train_metric
        ).cast("double").alias("fit")
        return model.transform(points).select(
            *points.columns, "prediction", *train_stats
        )

    return run_and_union(examples.sparkSession, fit_and_predict, learners, "model")
