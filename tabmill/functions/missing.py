"""Missing value handling.

NaN and sentinel values are converted to null on ingestion, because Spark sorts NaN above every number.
"""

import functools
import math
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when

from tabmill.functions.columns import ColumnLike, col


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null."""
    return nanvl(col(value), lit(None))


def is_finite(*values: ColumnLike) -> Column:
    """Return whether all values are finite. Supports predicate pushdown."""
    return functools.reduce(
        operator.and_,
        [(col(value) > -math.inf) & (col(value) < math.inf) for value in values],
    )


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), col(value))


def sentinel_to_null(value: ColumnLike, *sentinels: object) -> Column:
    """Replace the given missing-value sentinels with null."""
    return when(~col(value).isin(*sentinels), col(value))


def count_non_null(values: Iterable[ColumnLike]) -> Column:
    """Count the non-null values across columns in each row."""
    return functools.reduce(
        operator.add, [col(value).isNotNull().cast("int") for value in values]
    )


def row_sum(values: Iterable[ColumnLike]) -> Column:
    """Return the row-wise sum of non-null values, or 0 if all are null."""
    return functools.reduce(
        operator.add, [coalesce(col(value), lit(0).cast("long")) for value in values]
    )


def row_mean(values: Iterable[ColumnLike]) -> Column:
    """Return the row-wise mean of non-null values, or null if all are null."""
    values = list(values)
    return try_divide(row_sum(values), count_non_null(values))
