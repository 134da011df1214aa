"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame

from tabmill.functions.columns import col


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and rename the columns of ``df`` to positional aliases to avoid name collisions."""
    stashed_cols = [col(name).alias(f"aside_{i}") for i, name in enumerate(df.columns)]
    return df.select(
        *stashed_cols, *(column.alias(name) for name, column in working_cols.items())
    )


def restore_columns(
    stashed_df: DataFrame, df: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the stashed columns of ``df`` and append ``result_cols``, which replace columns of the same name."""
    restored = [
        col(f"aside_{i}").alias(name)
        for i, name in enumerate(df.columns)
        if name.lower() not in result_cols
    ]
    return stashed_df.select(*restored, *result_cols)
