"""Exact quantiles and band edges.

Spark's ``percentile`` collects all distinct values of a group in a single task. This module instead computes
cumulative value counts over a distributed sort and keeps only the values at the requested ranks.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tabmill.functions.arithmetic import floor_divide
from tabmill.functions.columns import ColumnLike, col
from tabmill.functions.logic import case_when
from tabmill.functions.missing import finite_or_null, nan_to_null
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import with_running_sum

_HISTOGRAM_BITS = 10


class _ValueRange(NamedTuple):
    """An inclusive range of observed values and the number of rows below it."""

    low: int
    high: int
    below: int


def quantiles_from_counts(
    counts_df: DataFrame, num_bands: int, by: Sequence[str]
) -> DataFrame:
    """Compute the quantiles that split each group's values into equal-frequency bands.

    ``counts_df`` has one row per group and non-null ``value``, with its frequency in ``n``. The result has one row
    per group, with ``num_bands + 1`` ``quantiles`` from minimum to maximum, linearly interpolated at position
    ``q * (rows - 1)``. Positions use integer arithmetic, so an edge between equal values is exactly that value.
    """
    group_cols = [col(name) for name in by]
    ranked_df = with_running_sum(counts_df, "n", "stop", ["value"], by)
    ranked_df = lookup_join(
        ranked_df,
        ranked_df.groupBy(*group_cols).agg((F.sum("n") - 1).alias("last")),
        by,
        "inner",
    )
    edge_index = F.col("cut")
    max_rank = F.col("last")
    value = F.col("value")
    lower_rank = floor_divide(edge_index * max_rank, num_bands)
    start = F.col("stop") - F.col("n")
    stop = F.col("stop")
    bounds_df = (
        ranked_df.withColumn("cut", explode(lit(list(range(num_bands + 1)))))
        .filter((lower_rank + 1 >= start) & (lower_rank < stop))
        .groupBy(
            *group_cols,
            "cut",
            (edge_index * max_rank % num_bands / num_bands).alias("fraction"),
        )
        .agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    )
    lo = F.col("lo")
    hi = F.col("hi")
    fraction = F.col("fraction")
    quantile = when((fraction == 0) | (lo == hi), lo).otherwise(
        lo + fraction * (hi - lo)
    )
    sorted_quantiles = sort_array(
        collect_list(struct(edge_index, quantile.alias("quantile")))
    )
    return bounds_df.groupBy(*group_cols).agg(
        sorted_quantiles["quantile"].alias("quantiles")
    )


def quantile_edges(df: DataFrame, value: ColumnLike, num_bands: int) -> list[float]:
    """Return equal-frequency band edges, ignoring null and NaN, or an empty list if there are no values."""
    values_df = df.select(nan_to_null(value).cast("double").alias("value")).dropna()
    counts_df = (
        values_df.groupBy("value")
        .agg(F.count("*").alias("n"))
        .withColumn("scope", lit("all"))
    )
    rows = quantiles_from_counts(counts_df, num_bands, ["scope"]).collect()
    return rows[0]["quantiles"] if rows else []


def equal_width_edges(df: DataFrame, value: ColumnLike, num_bands: int) -> list[float]:
    """Return equal-width band edges spanning the finite values, or an empty list if there are none."""
    low, high = df.agg(
        F.min(finite_or_null(value)), F.max(finite_or_null(value))
    ).first()
    if low is None:
        return []
    return [low + index * (high - low) / num_bands for index in range(num_bands)] + [
        float(high)
    ]


def order_statistics(
    df: DataFrame, value: ColumnLike, get_ranks: Callable[[int], Sequence[int]]
) -> list[int | None]:
    """Return the integer values at the zero-based ranks ``get_ranks(row_count)``, with None for out-of-range ranks.

    Intended for a small number of ranks. Each scan builds a fixed-size histogram over the ranges containing them,
    narrowing each range about 1000-fold. Input rows are never shuffled, and at most seven such scans are needed.
    """
    values_df = df.select(col(value).alias("value")).dropna()
    row_count, low, high = values_df.agg(
        F.count("*"), F.min("value"), F.max("value")
    ).first()
    ranks = get_ranks(row_count)
    range_by_rank = {
        rank: _ValueRange(low, high, 0) for rank in ranks if rank < row_count
    }
    while unresolved := sorted(
        {bounds for bounds in range_by_rank.values() if bounds.low < bounds.high}
    ):
        refined_ranges = [
            *_subdivide_ranges(values_df, unresolved),
            *set(range_by_rank.values()).difference(unresolved),
        ]
        range_by_rank = {
            rank: max(bounds for bounds in refined_ranges if bounds.below <= rank)
            for rank in range_by_rank
        }
    return [
        range_by_rank[rank].low if rank in range_by_rank else None for rank in ranks
    ]


def _subdivide_ranges(
    values_df: DataFrame, ranges: list[_ValueRange]
) -> list[_ValueRange]:
    range_conditions = [
        F.col("value").between(bounds.low, bounds.high) for bounds in ranges
    ]
    shifts = [
        max((bounds.high - bounds.low).bit_length() - _HISTOGRAM_BITS, 0)
        for bounds in ranges
    ]
    range_index = case_when(list(zip(range_conditions, range(len(ranges)))))
    bucket = case_when(
        [
            (condition, shiftright("value", shift))
            for condition, shift in zip(range_conditions, shifts)
        ]
    )
    histogram = values_df.filter(
        functools.reduce(operator.or_, range_conditions)
    ).groupBy(range_index, bucket)
    rows_below = [bounds.below for bounds in ranges]
    subranges = []
    for index, _, low, high, count in sorted(
        histogram.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    ):
        subranges.append(_ValueRange(low, high, rows_below[index]))
        rows_below[index] += count
    return subranges
