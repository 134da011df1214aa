"""Skew-aware joins.

A side is broadcast only after its size has been checked against ``spark.sql.autoBroadcastJoinThreshold``. Above
that threshold, hot keys are salted across several tasks and only their matching lookup rows are replicated.
"""

import functools
import math
import operator
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tabmill.functions.columns import ColumnLike, col
from tabmill.scratch import materialize
from tabmill.session import (
    Item,
    can_broadcast,
    run_concurrently,
    estimate_shuffle_partitions,
    max_shuffle_partitions,
)
from tabmill.sources.tables import literal_table

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 100_000
_MAX_SALTED_KEYS = 2_000


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    rows_per_salt: int | None = None,
    size: ColumnLike | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so that joining on ``on`` and ``SALT_COLUMN`` yields the same matches in smaller groups.

    The salt is a hash of the row's values and partition ID, which also spreads duplicate rows and is stable across
    task retries. Only the most frequent keys are salted; every other key has a small share of the rows and stays in
    one group. Rows are counted by key first, unless ``lookup_df`` provides the counts in its ``size`` column.
    """
    spark, rows_per_salt = rows.sparkSession, rows_per_salt or ROWS_PER_SALT
    if size is None:
        counts_df = rows.groupBy(*map(col, on)).agg(count("*").alias("_salts"))
    else:
        counts_df = (
            lookup_df.filter(col(size) > rows_per_salt)
            .groupBy(*map(col, on))
            .agg(F.max(col(size)).alias("_salts"))
        )
    hot_keys = (
        counts_df.filter(F.col("_salts") > rows_per_salt)
        .orderBy(desc("_salts"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return rows.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    max_salts = 4 * max_shuffle_partitions(spark)
    salt_counts = [
        (*row[:-1], min(math.ceil(row[-1] / rows_per_salt), max_salts))
        for row in hot_keys
    ]
    hot_keys_df = broadcast(literal_table(spark, salt_counts, counts_df.schema))
    num_salts = coalesce("_salts", lit(1))
    hashable_cols = [col(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    salted_df = _join(rows, hot_keys_df, on, "left").withColumn(
        SALT_COLUMN, pmod(xxhash64(spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated_df = _join(lookup_df, hot_keys_df, on, "left").withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.drop("_salts"), replicated_df.drop("_salts")


def apply_to_cogroups(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_task: int | None = ROWS_PER_SALT,
) -> DataFrame:
    """Cogroup ``rows`` with ``lookup_df`` and apply ``func`` for each key present on both sides.

    ``lookup_df`` must have few rows per key. Hot keys in ``rows`` are split across several calls; set
    ``rows_per_task`` to None to skip salting when all groups are known to be small.
    """
    keys = list(on)
    if rows_per_task is not None:
        (rows, lookup_df), keys = salt_hot_keys(rows, lookup_df, on, rows_per_task), [
            *on,
            SALT_COLUMN,
        ]

    def apply_if_matched(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left, right) if left.num_rows and right.num_rows else pa.table({})

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    lookup_df = lookup_df.select(*[col(name).alias(name) for name in lookup_df.columns])
    num_partitions = max(
        estimate_shuffle_partitions(rows), estimate_shuffle_partitions(lookup_df)
    )
    left_grouped, right_grouped = (
        side.repartition(num_partitions, *keys).groupBy(*keys)
        for side in (rows, lookup_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(apply_if_matched, schema)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``rows`` to a derived table with few rows per key, such as their own group totals.

    The join is null-safe. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. A lookup that may be too large
    to broadcast is materialized first, because aggregates are often far smaller than the planner estimates.
    """
    return _skew_aware_join(
        rows, lookup_df if can_broadcast(lookup_df) else materialize(lookup_df), on, how
    )


def join_with_known_sizes(
    rows: DataFrame,
    groups_df: DataFrame,
    on: Sequence[str],
    size: ColumnLike,
    how: str = "left",
) -> DataFrame:
    """Join skewed ``rows`` to a stored table of groups whose ``size`` column holds approximate row counts.

    This avoids a scan of ``rows`` to detect hot keys. Inaccurate sizes affect load balancing but not correctness.
    Null keys never match. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    return _skew_aware_join(rows, groups_df, on, how, nulls_match=False, size=size)


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str] | None = None,
    how: str = "inner",
    suffix: str = "_right",
    nulls_match: bool = True,
    skewed: str = "left",
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``right`` or ``outer`` equi-join.

    ``on`` either lists shared join keys, which appear once in the output, or maps left keys to right keys, which
    are both retained. It defaults to all shared columns. Other conflicting right column names get ``suffix``.
    ``skewed`` names the side with repeated keys.
    """
    key_mapping = _resolve_join_keys(left, right, on)
    shared_keys = [
        left_key for left_key, right_key in key_mapping.items() if left_key == right_key
    ]
    join_keys = [f"_key{index}" for index in range(len(key_mapping))]
    right_renames = {
        name: name + suffix
        for name in right.columns
        if name in left.columns and name not in shared_keys
    }
    output_columns = [
        *left.columns,
        *[
            right_renames.get(name, name)
            for name in right.columns
            if name not in shared_keys
        ],
    ]
    sides = {
        "left": left.withColumns(dict(zip(join_keys, map(col, key_mapping)))).drop(
            *shared_keys
        ),
        "right": right.withColumns(dict(zip(join_keys, map(col, key_mapping.values()))))
        .drop(*shared_keys)
        .withColumnsRenamed(right_renames),
    }
    if how not in ("inner", "outer", *sides):
        raise ValueError(f"Unknown kind of join {how!r}.")
    skewed_df = sides.pop(skewed)
    ((lookup_side, lookup_df),) = sides.items()

    joined_df = _skew_aware_join(
        skewed_df,
        lookup_df,
        join_keys,
        "left" if how in (skewed, "outer") else "inner",
        nulls_match,
    )
    if how in (lookup_side, "outer"):
        unmatched_df = _join(
            lookup_df,
            skewed_df.select(*join_keys).distinct(),
            join_keys,
            "anti",
            nulls_match,
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    key_renames = {
        key: name for key, name in zip(join_keys, key_mapping) if name in shared_keys
    }
    return joined_df.withColumnsRenamed(key_renames).select(*map(col, output_columns))


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``."""
    return lookup_join(rows, keys_df.distinct(), keys_df.columns, "anti")


def flag_matching_keys(rows: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Flag whether each row's key is in ``keys_df``, identifying matched and unmatched rows in a single join."""
    joined_df = lookup_join(
        rows, keys_df.distinct().withColumn(name, lit(True)), keys_df.columns
    )
    return joined_df.withColumn(name, col(name).isNotNull())


def with_group_size(rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add the row count of each row's group, or null if any key column is null."""
    non_null_df = rows.filter(
        functools.reduce(operator.and_, [col(key).isNotNull() for key in by])
    )
    return lookup_join(
        rows, non_null_df.groupBy(*map(col, by)).agg(count("*").alias(name)), by
    )


def union_tables(
    tables: Sequence[DataFrame] | Mapping[object, DataFrame], tag: str = "origin"
) -> DataFrame:
    """Union tables by column name, keeping duplicates. A mapping's keys are added as a leading ``tag`` column."""
    if isinstance(tables, Mapping):
        tables = [
            table.select(lit(name).alias(tag), "*") for name, table in tables.items()
        ]
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def run_and_union(
    spark: SparkSession,
    work: Callable[[Item], DataFrame],
    items: Mapping[object, Item],
    tag: str,
) -> DataFrame:
    """Run ``work`` on the items concurrently and union the results, with each item's key in the ``tag`` column."""
    return union_tables(
        dict(zip(items, run_concurrently(spark, work, items.values()))), tag
    )


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str] | Mapping[str, str] | None
) -> dict[str, str]:
    if on is None:
        on = [name for name in left.columns if name in right.columns]
    if not on:
        raise ValueError("The tables have no key to join on.")
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = True,
    size: ColumnLike | None = None,
) -> DataFrame:
    if can_broadcast(lookup_df):
        return _join(rows, broadcast(lookup_df), on, how, nulls_match)
    return _join(
        *salt_hot_keys(rows, lookup_df, on, size=size),
        [*on, SALT_COLUMN],
        how,
        nulls_match,
    ).drop(SALT_COLUMN)


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Join on shared key names, keeping the left keys. Right keys are aliased to avoid ambiguous self-joins."""
    aliases = {name: f"_other{index}" for index, name in enumerate(on)}

    def keys_equal(name: str) -> Column:
        return (
            col(name).eqNullSafe(col(aliases[name]))
            if nulls_match
            else col(name) == col(aliases[name])
        )

    condition = functools.reduce(operator.and_, map(keys_equal, on))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
