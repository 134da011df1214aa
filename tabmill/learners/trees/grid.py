"""Training tree classifiers on pre-aggregated row counts, for tables with few features and many rows.

A tree distinguishes rows only by their bins, so Spark counts the rows once per label and cell of the bin grid. The
hundreds of training passes then read this aggregate, whose size does not grow with the table. Each cell is scored
once, and the predictions are joined to the rows by cell.
"""

import dataclasses
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
)

from tabmill.arrow import to_matrix
from tabmill.functions.draws import uniform
from tabmill.learners import mllib
from tabmill.learners.base import Model
from tabmill.learners.trees.bagging import predict_grid_with_forest
from tabmill.scratch import materialize
from tabmill.session import run_concurrently

# Cell predictions are broadcast, so grids with more cells than this fall back to training on the raw rows.
_MAX_CELLS = 2**18
_CELLS_PER_TASK = 2**13
_RANKS_PER_BIN = 8


@dataclasses.dataclass(frozen=True)
class Grid:
    """The ascending bin ``edges`` of each feature, computed from ``rows`` examples. Cells are numbered in C order."""

    edges: list[np.ndarray]
    rows: int

    @classmethod
    def around(
        cls, examples: DataFrame, n_bins: int = mllib.BINS, seed: int = 0
    ) -> "Grid | None":
        """Build the bin grid that MLlib's trees would use, or return None if it is too large to be worthwhile."""
        n_rows, n_features = examples.agg(
            count("*"), F.max(array_size("features"))
        ).first()
        if (
            not n_rows
            or n_bins**n_features >= n_rows
            or n_bins**n_features > _MAX_CELLS
        ):
            return None
        edges = run_concurrently(
            examples.sparkSession,
            lambda axis: _find_bin_edges(examples, axis, n_bins, seed),
            range(n_features),
        )
        return cls(edges, n_rows)

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins of each feature."""
        return tuple(len(edges) + 1 for edges in self.edges)

    def cell_of(self, features_col: str) -> Column:
        """Return the index of the grid cell that contains each row."""

        @arrow_udf("long")
        def locate(vectors: pa.Array) -> pa.Array:
            bins = [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, to_matrix(vectors).T)
            ]
            return pa.array(np.ravel_multi_index(bins, self.shape))

        return locate(features_col)

    def bins_of(self, cell_col: str) -> Column:
        """Convert a cell index to an array of per-feature bin indices."""
        strides = [math.prod(self.shape[axis + 1 :]) for axis in range(len(self.edges))]
        return array(
            *[
                floor(col(cell_col) / stride) % n_bins
                for stride, n_bins in zip(strides, self.shape)
            ]
        )


@dataclasses.dataclass(frozen=True)
class GridModel:
    """A fitted classifier stored as a lookup table, ``verdicts``, with a prediction for every grid cell."""

    grid: Grid
    verdicts: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns, including ``probabilities`` in ascending class order."""
        predictions = broadcast(self.verdicts.withColumnRenamed("cell", "_cell"))
        return (
            df.withColumn("_cell", self.grid.cell_of("features"))
            .join(predictions, "_cell", "left")
            .drop("_cell")
        )


@dataclasses.dataclass(frozen=True)
class GridCountClassifier:
    """Trains a tree, forest or boosted ``classifier`` on row counts per ``grid`` cell, or on raw rows without a grid.

    Decision trees and boosted trees match those trained on the raw rows. A random forest draws different bootstrap
    samples from the same distribution.
    """

    classifier: mllib.Classifier
    grid: Grid | None

    def fit(self, examples: DataFrame) -> Model:
        if self.grid is None:
            return self.classifier.fit(examples)
        estimator = self.classifier.estimator(self.grid.rows)
        n_cells = math.prod(self.grid.shape)
        n_tasks = math.ceil(n_cells / _CELLS_PER_TASK)
        bins = self.grid.bins_of("cell")
        binned = examples.select(
            self.grid.cell_of("features").alias("cell"), col("label").cast("double")
        )
        counts = binned.groupBy("cell", "label").agg(count("*").alias("weight"))
        counts = materialize(
            counts.repartition(n_tasks, "cell").sortWithinPartitions("cell", "label")
        )
        if isinstance(estimator, RandomForestClassifier):
            return GridModel(
                self.grid,
                materialize(
                    predict_grid_with_forest(counts, self.grid.shape, estimator)
                ),
            )
        # With more rows than maxBins squared, MLlib would find split thresholds from a sample and could miss some.
        estimator.setWeightCol("weight").setMaxBins(
            max(*self.grid.shape, math.isqrt(counts.count()) + 1)
        )
        weighted_classifier = dataclasses.replace(
            self.classifier, estimator=lambda _: estimator
        )
        model = weighted_classifier.fit(counts.withColumn("features", bins))
        grid_df = (
            examples.sparkSession.range(n_cells, numPartitions=n_tasks)
            .toDF("cell")
            .withColumn("features", bins)
        )
        return GridModel(
            self.grid, materialize(model.transform(grid_df).drop("features"))
        )


def _find_bin_edges(
    examples: DataFrame, axis: int, n_bins: int, seed: int
) -> np.ndarray:
    """Return MLlib's candidate split thresholds for one feature.

    MLlib does not expose them, but a tree fitted to the feature's quantile rank splits at every bin edge. Per-value
    jitter is added to the ranks so that two bins with the same rank also differ.
    """
    values = examples.select(col("features")[axis].cast("double").alias("value"))
    bucketizer = QuantileDiscretizer(
        numBuckets=_RANKS_PER_BIN * n_bins, inputCol="value", outputCol="rank"
    ).fit(values)
    ranked = bucketizer.transform(values).select(
        array("value"), col("rank") + uniform("edges", "value")
    )
    tree = (
        mllib.tree_regressor(bins=n_bins, seed=seed)
        .fit(ranked.toDF("features", "label"))
        .fitted
    )
    return np.unique(
        [
            float(threshold)
            for threshold in re.findall(r"<= (\S+)\)", tree.toDebugString)
        ]
    )
