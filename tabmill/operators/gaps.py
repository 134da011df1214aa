"""Detect and drop missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DoubleType, FloatType

from tabmill.functions.columns import col
from tabmill.functions.missing import nan_to_null, count_non_null, sentinel_to_null
from tabmill.operators.selection import (
    apply_to_columns,
    columns_of_type,
    select_columns,
)


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return apply_to_columns(df, columns_of_type(df, DoubleType, FloatType), nan_to_null)


def replace_sentinels_with_nulls(
    df: DataFrame, sentinels: Mapping[str, object]
) -> DataFrame:
    """Replace NaN and the given per-column sentinel values with null."""
    return replace_nans_with_nulls(df).withColumns(
        {name: sentinel_to_null(name, sentinel) for name, sentinel in sentinels.items()}
    )


def count_non_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's count of non-null, non-NaN values, using a single scan."""
    row_count, *non_null_counts = (
        replace_nans_with_nulls(df)
        .agg(count("*"), *[count(col(name)) for name in df.columns])
        .first()
    )
    return row_count, dict(zip(df.columns, non_null_counts))


def keep_dense_rows(
    df: DataFrame,
    columns: Sequence[str],
    min_non_null: int,
    count_col: str = "n_filled",
) -> DataFrame:
    """Replace NaN with null and keep rows with at least ``min_non_null`` values in ``columns``, adding the count."""
    return (
        replace_nans_with_nulls(df)
        .withColumn(count_col, count_non_null(columns))
        .filter(col(count_col) >= min_non_null)
    )


def keep_dense_columns(
    df: DataFrame, min_non_null: int, non_null_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Keep columns with at least ``min_non_null`` non-missing values. Pass ``non_null_counts`` to skip the scan."""
    non_null_counts = (
        count_non_missing(df)[1] if non_null_counts is None else non_null_counts
    )
    return select_columns(
        df, [name for name in df.columns if non_null_counts[name] >= min_non_null]
    )
