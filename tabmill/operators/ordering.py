"""Distributed row numbering and running aggregates, over a whole table or groups of any size.

A plain window would sort each group in a single task. Instead, rows are range-partitioned into blocks that are
numbered or aggregated independently, and a window over one summary row per group and block computes the block
offsets. The blocks are checkpointed so that both steps see the same partition boundaries, even after a retry.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    product,
    spark_partition_id,
    when,
)

from tabmill.functions.columns import ColumnLike, col
from tabmill.operators.joins import lookup_join, merge
from tabmill.scratch import checkpoint
from tabmill.session import estimate_shuffle_partitions

_WHOLE = "_whole"
_BLOCK = "_block"
_SERIAL = "_serial"
_VALUE = "_value"


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group. ``size`` optionally names a column for the group's row count.

    ``order_by`` should break all ties; otherwise tied rows are numbered arbitrarily.
    """
    blocks_df, group_keys = _range_partition_and_sort(df, order_by, by)
    return _assign_positions(
        blocks_df, _summarise_blocks(blocks_df, group_keys), group_keys, name, size
    ).drop(_WHOLE, _BLOCK, _SERIAL)


def with_running_sum(
    df: DataFrame,
    value: ColumnLike,
    name: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos`` and the running sum. A null value yields null for that row without resetting the sum."""
    return _with_running_aggregate(df, value, name, order_by, by, F.sum, operator.add)


def with_running_product(
    df: DataFrame,
    value: ColumnLike,
    name: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos`` and the running product. A null value yields null for that row without resetting the product."""
    return _with_running_aggregate(df, value, name, order_by, by, product, operator.mul)


def join_on_position(
    left: DataFrame,
    right: DataFrame,
    on: str,
    order_by: Sequence[ColumnLike],
    suffix: str = "_right",
) -> DataFrame:
    """Left-join by matching column ``on`` to the zero-based row positions of ``right`` sorted by ``order_by``."""
    numbered_df = with_position(right, order_by, name="_position")
    return merge(
        left, numbered_df, {on: "_position"}, "left", suffix, nulls_match=False
    ).drop("_position")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    sort_keys = [col(key) for key in (*by, *order_by)]
    helper_cols = {_BLOCK: spark_partition_id(), _SERIAL: monotonically_increasing_id()}
    if not by:
        helper_cols[_WHOLE] = lit(True)
    partitioned_df = df.repartitionByRange(estimate_shuffle_partitions(df), *sort_keys)
    return checkpoint(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(helper_cols)
    ), [*by] or [_WHOLE]


def _preceding_blocks_window(group_keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*map(col, group_keys))
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _summarise_blocks(
    blocks_df: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    summary_df = blocks_df.groupBy(*map(col, group_keys), _BLOCK).agg(
        count("*").alias("_size"), F.min(_SERIAL).alias("_shift"), *extra_aggs
    )
    rows_before = coalesce(
        F.sum("_size").over(_preceding_blocks_window(group_keys)), lit(0)
    )
    group_size = F.sum("_size").over(Window.partitionBy(*map(col, group_keys)))
    return summary_df.withColumns(
        {"_shift": rows_before - F.col("_shift"), "_size": group_size}
    )


def _assign_positions(
    blocks_df: DataFrame,
    summary_df: DataFrame,
    group_keys: Sequence[str],
    name: str,
    size: str | None,
) -> DataFrame:
    if _WHOLE in group_keys:
        # An ungrouped summary has at most one row per partition, so it is safe to broadcast.
        numbered_df = blocks_df.join(broadcast(summary_df), [_WHOLE, _BLOCK])
    else:
        numbered_df = lookup_join(blocks_df, summary_df, [*group_keys, _BLOCK], "inner")
    numbered_df = numbered_df.withColumn(name, F.col(_SERIAL) + F.col("_shift"))
    return (numbered_df.withColumn(size, F.col("_size")) if size else numbered_df).drop(
        "_shift", "_size"
    )


def _with_running_aggregate(
    df: DataFrame,
    value: ColumnLike,
    name: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    blocks_df, group_keys = _range_partition_and_sort(
        df.withColumn(_VALUE, col(value)), order_by, by
    )
    summary_df = _summarise_blocks(
        blocks_df, group_keys, agg_func(_VALUE).alias("_carried")
    )
    summary_df = summary_df.withColumn(
        "_carried", agg_func("_carried").over(_preceding_blocks_window(group_keys))
    )
    block_window = Window.partitionBy(*map(col, group_keys), _BLOCK).orderBy(_SERIAL)
    local_agg = agg_func(_VALUE).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    running_agg = when(
        F.col(_VALUE).isNotNull(),
        coalesce(combine(F.col("_carried"), local_agg), local_agg),
    )
    numbered_df = _assign_positions(
        blocks_df, summary_df, group_keys, "pos", None
    ).repartitionById(estimate_shuffle_partitions(df), _BLOCK)
    return numbered_df.withColumn(name, running_agg).drop(
        _WHOLE, _BLOCK, _SERIAL, _VALUE, "_carried"
    )
