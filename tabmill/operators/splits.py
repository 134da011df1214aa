"""Exact-size holdout sets, samples and cross-validation folds.

These splits avoid sorting or shuffling the rows. A few scans of the key column find the split boundaries, and each
row is assigned by comparing its key to them. Random splits use a seeded hash of the key instead, so results are
deterministic regardless of row order and cluster size. Keys must be unique.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, when

from tabmill.functions.columns import ColumnLike, col
from tabmill.functions.draws import shuffle_key, uniform
from tabmill.functions.logic import case_when
from tabmill.operators.ordering import with_position
from tabmill.operators.quantiles import order_statistics
from tabmill.session import run_concurrently

MAX_STRATA = 100


def exact_fraction_of(n_rows: int, share: float) -> Fraction:
    """Return ``share * n_rows`` without floating-point error, so that 7% of 100 does not round up to 8."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {share}.")
    return n_rows * Fraction(share).limit_denominator(1_000_000)


def fold_sizes(n_rows: int, folds: int) -> list[int]:
    """Return near-equal fold sizes, with one extra row in each of the first ``n_rows % folds`` folds."""
    return [n_rows // folds + (fold < n_rows % folds) for fold in range(folds)]


def assign_split_index(
    df: DataFrame, order_by: ColumnLike, get_sizes: Callable[[int], Sequence[int]]
) -> Column:
    """Return each row's split index, assigned in ascending order of the integer column ``order_by``.

    ``get_sizes`` maps the row count to the sizes of consecutive splits. Any remaining rows form a final split.
    """
    boundaries = order_statistics(
        df, order_by, lambda n: list(itertools.accumulate(get_sizes(n)))
    )
    return sum(
        [
            (col(order_by) >= boundary).cast("int")
            for boundary in boundaries
            if boundary is not None
        ],
        lit(0),
    )


def in_sample(
    df: DataFrame,
    key: str,
    share: float,
    seed: int | str,
    rounding: Callable[[Fraction], int] = math.floor,
) -> Column:
    """Return a predicate that samples an exact fraction of the rows without replacement."""
    return (
        assign_split_index(
            df,
            shuffle_key(seed, key),
            lambda n: [rounding(exact_fraction_of(n, share))],
        )
        == 0
    )


def is_in_latest_fraction(df: DataFrame, key: str, share: float) -> Column:
    """Return a predicate that selects the ``ceil(share * n_rows)`` rows with the highest integer keys."""
    return (
        assign_split_index(
            df, key, lambda n: [n - math.ceil(exact_fraction_of(n, share))]
        )
        == 1
    )


def with_holdout(
    df: DataFrame,
    key: str,
    share: float,
    seed: int | str,
    holdout_label: str = "test",
    exact: bool = True,
) -> DataFrame:
    """Add a ``split`` column: ``holdout_label`` for ``ceil(share * n_rows)`` random rows and ``train`` for the rest.

    ``exact=False`` uses Bernoulli sampling, which needs no scan but only matches ``share`` in expectation.
    """
    seed = f"split:{seed}"
    is_holdout = (
        in_sample(df, key, share, seed, math.ceil)
        if exact
        else uniform(seed, key) < share
    )
    return df.withColumn("split", when(is_holdout, holdout_label).otherwise("train"))


def with_folds(
    df: DataFrame,
    key: str,
    folds: int,
    stratify: str | None = None,
    seed: int | str | None = None,
    name: str = "fold",
) -> DataFrame:
    """Assign rows to contiguous, zero-indexed folds, with the larger folds first.

    Rows are ordered by the integer ``key``, or randomly if ``seed`` is set. If ``stratify`` is set, folds are
    assigned separately for each value of that column.
    """
    order_by = key if seed is None else shuffle_key(f"fold:{seed}", key)

    def assign_stratum_folds(in_stratum: Column) -> tuple[Column, Column]:
        return in_stratum, assign_split_index(
            df.filter(in_stratum), order_by, lambda n: fold_sizes(n, folds)
        )

    distinct_rows = (
        df.select(col(stratify)).distinct().take(MAX_STRATA + 1) if stratify else []
    )
    if len(distinct_rows) > MAX_STRATA:
        raise ValueError(f"Folds can be stratified by at most {MAX_STRATA} values.")
    stratum_filters = [
        col(stratify).eqNullSafe(value) for (value,) in distinct_rows
    ] or [lit(True)]
    return df.withColumn(
        name,
        case_when(
            run_concurrently(df.sparkSession, assign_stratum_folds, stratum_filters)
        ),
    )


def with_time_split(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    train_share: float,
    rounding: Callable[[Column], Column] = floor,
) -> DataFrame:
    """Assign the first ``train_share`` of each series to training and the rest to validation.

    Adds the columns ``pos``, ``n_rows``, ``n_train`` and ``split``.
    """
    fraction = exact_fraction_of(1, train_share)
    n_train = rounding(F.col("n_rows") * fraction.numerator / fraction.denominator)
    indexed_df = with_position(df, order_by, partition_by, "pos", "n_rows").withColumn(
        "n_train", n_train.cast("long")
    )
    return indexed_df.withColumn(
        "split", when(F.col("pos") < F.col("n_train"), "train").otherwise("valid")
    )
