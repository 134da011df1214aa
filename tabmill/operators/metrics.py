"""Model evaluation metrics. Grouping lets a single job evaluate every model and fold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    spark_partition_id,
    try_divide,
    var_pop,
    when,
)

from tabmill.functions.columns import ColumnLike, col
from tabmill.operators.aggregates import count_crosstab, with_band
from tabmill.operators.joins import lookup_join
from tabmill.scratch import checkpoint
from tabmill.session import estimate_shuffle_partitions

MIN_PROBABILITY = 1e-15
CONSTANT_SCORE_AUC = 0.5
DEFAULT_BAND_EDGES = tuple(i / 10 for i in range(11))
_COUNT_COLUMNS = ("n_positive", "n_negative")


def accuracy(label: ColumnLike, predicted: ColumnLike) -> Column:
    """Aggregate function: return the fraction of correct predictions."""
    return avg((col(label) == col(predicted)).cast("double"))


def predicted_class(probability: ColumnLike) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (col(probability) > 0.5).cast("int")


def row_log_loss(true_class_probability: Column) -> Column:
    """Return the per-row log loss, clipping the probability at ``MIN_PROBABILITY`` to keep the loss finite."""
    clipped = when(true_class_probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(
        true_class_probability
    )
    return -log(clipped)


def binary_row_log_loss(label: ColumnLike, probability: ColumnLike) -> Column:
    """Return the per-row log loss, given the probability of label 1."""
    return row_log_loss(
        when(col(label) == 1, col(probability)).otherwise(1 - col(probability))
    )


def log_loss(label: ColumnLike, probability: ColumnLike) -> Column:
    """Aggregate function: return the binary cross-entropy, given the probability of label 1."""
    return avg(binary_row_log_loss(label, probability))


def multiclass_log_loss(label: ColumnLike, probabilities: ColumnLike) -> Column:
    """Aggregate function: return the cross-entropy, given a probability array indexed by zero-based class label."""
    return avg(row_log_loss(get(col(probabilities), col(label).cast("int"))))


def mean_squared_error(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Aggregate function: return the mean squared error."""
    return avg((col(actual) - col(predicted)) ** 2)


def r_squared(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Aggregate function: return the coefficient of determination, or null for a constant target."""
    return 1 - try_divide(mean_squared_error(actual, predicted), var_pop(col(actual)))


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, num_classes: int
) -> DataFrame:
    """Return the row count ``n`` for every pair of classes in ``0 .. num_classes - 1``, including zero counts."""
    counts_df = df.groupBy(col(label), col(predicted)).agg(count("*").alias("n"))
    pairs_df = df.sparkSession.range(num_classes * num_classes, numPartitions=1).select(
        floor(F.col("id") / num_classes).cast("int").alias(label),
        (F.col("id") % num_classes).cast("int").alias(predicted),
    )
    return pairs_df.join(counts_df, [label, predicted], "left").fillna({"n": 0})


def count_labels_by_band(
    df: DataFrame,
    label: str,
    probability: ColumnLike,
    by: Sequence[str],
    edges: Sequence[float] = DEFAULT_BAND_EDGES,
) -> DataFrame:
    """Return the label counts ``n_0`` and ``n_1`` per group and probability band, excluding out-of-range scores."""
    banded_df = with_band(df, probability, edges, include_lowest=edges[0] == 0)
    return count_crosstab(
        banded_df, [*by, "band", "band_lo", "band_hi"], label, {0: "n_0", 1: "n_1"}
    )


def roc_auc(
    df: DataFrame,
    label: ColumnLike,
    score: ColumnLike,
    by: Sequence[str] = (),
    mean_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC per group, returning ``n_positive``, ``n_negative`` and ``auc``.

    Tied pairs count as 0.5, null scores are ignored, and the AUC is null if only one class is present.
    ``mean_exprs`` maps output names to additional per-row expressions to average in the same pass.

    Rows are pre-aggregated by score and the distinct scores are range-partitioned, so neither a large group nor a
    heavily tied score ends up in a single task. Concordant pairs are counted within each range, and cross-range
    pairs are derived from the range totals.
    """
    mean_exprs = mean_exprs or {}
    group_cols = [col(name) for name in by]
    counts_df = _count_labels_by_score(df, label, score, by, mean_exprs)
    num_partitions = estimate_shuffle_partitions(df)
    partitioned_df = counts_df.repartitionByRange(
        num_partitions, *group_cols, "_score"
    ).withColumn("_range", spark_partition_id())
    range_totals_df = _count_concordant_pairs(
        partitioned_df.repartitionById(num_partitions, "_range"),
        [*by, "_range"],
        "_score",
        list(mean_exprs),
    )
    return _compute_auc(
        _count_concordant_pairs(range_totals_df, by, "_range", list(mean_exprs)),
        by,
        list(mean_exprs),
    )


def roc_auc_from_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_by: str, concordant_col: str
) -> DataFrame:
    """Compute ``roc_auc`` from the ``n_positive``, ``n_negative`` and concordant pairs of disjoint score ranges."""
    return _compute_auc(
        _count_concordant_pairs(
            ranges_df.withColumnRenamed(concordant_col, "_wins"), by, order_by, []
        ),
        by,
        [],
    )


def approximate_roc_auc(
    df: DataFrame,
    label: ColumnLike,
    probability: ColumnLike,
    by: Sequence[str],
    tolerance: float = 0.001,
) -> DataFrame:
    """Approximate ``roc_auc`` within an absolute tolerance, using a bounded-size histogram built in one scan.

    Bins have equal width in log-odds, giving finer resolution where probabilities cluster near 0 and 1. Only pairs
    within a bin that holds several distinct scores can be miscounted, which bounds the error. If a group's error
    bound exceeds the tolerance, only the rows in its high-error bins are re-read and ranked exactly.
    """
    score = col(probability)
    log_odds = (
        when(score <= 0, -40.0)
        .when(score >= 1, 40.0)
        .otherwise(log(score) - log1p(-score))
    )
    bin_index = floor(greatest(log_odds, lit(-39.0)) * 512)
    bins_df = _count_labels_by_score(
        df.filter(score.isNotNull()),
        label,
        bin_index,
        by,
        {},
        (F.min(score) < F.max(score)).alias("_mixed"),
    )
    bins_df = bins_df.withColumn(
        "_doubt", when(F.col("_mixed"), F.col("_wins")).otherwise(0.0)
    )
    group_window = Window.partitionBy(*map(col, by))
    positives, negatives, error_bound = (
        F.sum(name).over(group_window).cast("double")
        for name in (*_COUNT_COLUMNS, "_doubt")
    )
    # Bins within the per-positive error budget need no refinement: together they cannot exceed the tolerance.
    budget_per_positive = tolerance * negatives
    needs_refinement = (error_bound > budget_per_positive * positives) & (
        F.col("_doubt") > budget_per_positive * F.col("n_positive")
    )
    bins_df = checkpoint(
        bins_df.withColumn("_crowded", needs_refinement).withColumnRenamed(
            "_score", "_bin"
        )
    )
    keys = [*by, "_bin"]
    high_error_bins_df = bins_df.filter("_crowded")
    if not high_error_bins_df.isEmpty():
        bin_rows_df = lookup_join(
            df.withColumn("_bin", bin_index),
            high_error_bins_df.select(*map(col, keys)),
            keys,
            "semi",
        )
        exact_df = roc_auc(bin_rows_df, label, probability, keys)
        exact_df = exact_df.withColumn(
            "_wins", F.col("auc") * F.col("n_positive") * F.col("n_negative")
        )
        bins_df = bins_df.filter("not _crowded").unionByName(
            exact_df, allowMissingColumns=True
        )
    return roc_auc_from_ranges(bins_df, by, "_bin", "_wins")


def _count_labels_by_score(
    df: DataFrame,
    label: ColumnLike,
    score: ColumnLike,
    by: Sequence[str],
    mean_exprs: Mapping[str, Column],
    *extra_aggs: Column
) -> DataFrame:
    """Count labels per group and score. Each tied positive-negative pair contributes 0.5 to ``_wins``."""
    grouped = df.filter(col(score).isNotNull()).groupBy(
        *map(col, by), col(score).alias("_score")
    )
    return grouped.agg(
        count_if(col(label) == 1).alias("n_positive"),
        count_if(col(label) == 0).alias("n_negative"),
        *[F.sum(expr.cast("double")).alias(name) for name, expr in mean_exprs.items()],
        *extra_aggs,
    ).withColumn("_wins", 0.5 * F.col("n_positive") * F.col("n_negative"))


def _count_concordant_pairs(
    counts_df: DataFrame, by: Sequence[str], order_by: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Sum ordered counts per group, adding the pairs formed by each row's positives and preceding rows' negatives."""
    preceding_window = (
        Window.partitionBy(*map(col, by))
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negative").over(preceding_window), lit(0)).cast(
        "double"
    )
    pair_counts_df = counts_df.withColumn(
        "_wins", F.col("_wins") + negatives_below * F.col("n_positive")
    )
    return pair_counts_df.groupBy(*map(col, by)).agg(
        *[
            F.sum(col(name)).alias(name)
            for name in (*_COUNT_COLUMNS, "_wins", *sum_columns)
        ]
    )


def _compute_auc(
    totals_df: DataFrame, by: Sequence[str], mean_columns: Sequence[str]
) -> DataFrame:
    positives, negatives = map(F.col, _COUNT_COLUMNS)
    auc = try_divide("_wins", positives.cast("double") * negatives)
    averages = [
        try_divide(col(name), positives + negatives).alias(name)
        for name in mean_columns
    ]
    return totals_df.select(
        *map(col, by), positives, negatives, auc.alias("auc"), *averages
    )
