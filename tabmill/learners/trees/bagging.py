"""A random forest trained on row counts per grid cell and class.

Poisson bootstrapping samples each row Poisson(1) times, so the ``n`` equivalent rows of a cell are sampled Poisson(n)
times in total. MLlib's forest cannot do this: it would sample or drop a weighted row as a whole.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, explode, lit, sequence

from tabmill.arrow import to_lists, to_vector
from tabmill.learners import mllib
from tabmill.learners.base import class_counts
from tabmill.session import core_count

# Probabilities are rounded to multiples of this unit, so their sums are exact and independent of tree order.
_UNIT = 2.0**-32
_ROUNDING_TOLERANCE = 1e-14


def predict_grid_with_forest(
    counts: DataFrame, shape: tuple[int, ...], estimator: RandomForestClassifier
) -> DataFrame:
    """Fit a Gini random forest on the ``weight`` per ``cell`` and ``label``, and predict every cell of the grid."""
    classes = list(class_counts(counts))
    n_trees = estimator.getNumTrees()
    max_depth = estimator.getMaxDepth()
    seed = estimator.getSeed() % 2**64

    def fit_predict_tree(group: pa.Table) -> pa.Table:
        tree, cell, label, weight = (
            to_vector(group[name]) for name in ("tree", "cell", "label", "weight")
        )
        rng = np.random.default_rng([seed, int(tree[0])])
        row_counts = np.zeros((len(classes), math.prod(shape)))
        row_counts[np.searchsorted(classes, label), cell] = weight
        probs = leaf_probabilities(
            np.indices(shape).reshape(len(shape), -1),
            rng.poisson(row_counts),
            max_depth,
            rng,
        )
        return pa.table(
            {
                "cell": np.arange(row_counts.shape[1]),
                "shares": to_lists(np.rint(probs.T / _UNIT) * _UNIT),
            }
        )

    tree_counts = counts.withColumn("tree", explode(sequence(lit(0), lit(n_trees - 1))))
    tree_counts = tree_counts.repartitionById(
        min(n_trees, core_count(counts.sparkSession)), "tree"
    )
    tree_probs = tree_counts.groupBy("tree").applyInArrow(
        fit_predict_tree, "cell long, shares array<double>"
    )
    mean_probs = array(*[avg(col("shares")[index]) for index in range(len(classes))])
    return mllib.add_prediction_columns(
        tree_probs.groupBy("cell").agg(mean_probs.alias("probabilities")), classes
    )


def leaf_probabilities(
    bins: np.ndarray, weights: np.ndarray, max_depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit one tree and return its leaf probabilities, indexed by class and cell. ``bins`` has one row per feature.

    As in MLlib, each node considers ``ceil(sqrt(n_features))`` features, ties go to the lowest feature and threshold,
    and leaves that predict the same class are merged into their parent.
    """
    cells, nodes, levels = (
        np.arange(bins.shape[1]),
        np.zeros(bins.shape[1], np.int64),
        [],
    )
    probs = np.zeros(weights.shape)
    while len(cells):
        active_weights = weights[:, cells]
        totals = _sum_class_weights(nodes, active_weights)
        levels.append((cells, nodes, totals / np.maximum(totals.sum(axis=0), 1)))
        probs[:, cells] = levels[-1][2][:, nodes]
        gains, thresholds = map(
            np.array,
            zip(
                *[
                    _find_best_splits(nodes, column[cells], active_weights, totals)
                    for column in bins
                ]
            ),
        )
        gains *= rng.random(gains.shape).argsort(axis=0) < math.ceil(
            math.sqrt(len(bins))
        )
        should_split = (
            gains.max(axis=0) > _ROUNDING_TOLERANCE * totals.sum(axis=0)
        ) & (len(levels) <= max_depth)
        cells, nodes = cells[should_split[nodes]], nodes[should_split[nodes]]
        feature = gains.argmax(axis=0)[nodes]
        nodes = 2 * (should_split.cumsum() - 1)[nodes] + (
            bins[feature, cells] > thresholds[feature, nodes]
        )
    predicted = probs.argmax(axis=0) == np.arange(len(weights))[:, None]
    for cells, nodes, node_probs in reversed(levels):
        should_prune = (
            np.count_nonzero(_sum_class_weights(nodes, predicted[:, cells]), axis=0)
            == 1
        )[nodes]
        probs[:, cells[should_prune]] = node_probs[:, nodes[should_prune]]
    return probs


def _find_best_splits(
    nodes: np.ndarray, bins: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest gain for one feature and the lowest threshold that achieves it."""
    n_bins = bins.max() + 1
    keys, inverse = np.unique(nodes * n_bins + bins, return_inverse=True)
    node, threshold = np.divmod(keys, n_bins)
    left_totals = (
        _sum_class_weights(inverse, weights).cumsum(axis=1)
        - (totals.cumsum(axis=1) - totals)[:, node]
    )
    gain = (
        _purity(left_totals)
        + _purity(totals[:, node] - left_totals)
        - _purity(totals)[node]
    )
    best = np.lexsort((-gain, node))[np.searchsorted(node, np.arange(totals.shape[1]))]
    return gain[best], threshold[best]


def _sum_class_weights(group_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, class_weights) for class_weights in weights]
    )


def _purity(weights: np.ndarray) -> np.ndarray:
    return (weights * weights).sum(axis=0) / np.maximum(weights.sum(axis=0), 1)
