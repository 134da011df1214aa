"""Tests for DataFrame operators on small, hand-written datasets."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    desc,
    least,
    lit,
    pandas_udf,
    raise_error,
    spark_partition_id,
    sqrt,
    when,
)
from pyspark.sql.types import NumericType

from tabmill.operators import aggregates, gaps, joins, ordering, selection, splits
from tabmill.operators.correlation import correlation_matrix
from tabmill.operators.quantiles import (
    equal_width_edges,
    order_statistics,
    quantile_edges,
)
from tests.compare import to_indexed_pandas, rows


@pytest.fixture
def names(table):
    return table(
        [(3, "Ana"), (4, "Juan"), (5, "Carolina"), (6, "Pedro"), (None, "Nadie")],
        "id long, name string",
    )


@pytest.fixture
def ages(table):
    return table(
        [(1, 11), (2, 21), (3, 8), (4, 15), (4, 16), (None, 0)], "id long, age long"
    )


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which a third of the rows share one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 50)
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
@pytest.mark.parametrize("side", ["left", "right"])
def test_merge_matches_pandas(names, ages, how, side):
    expected = (
        to_indexed_pandas(names)
        .merge(to_indexed_pandas(ages), how=how)
        .sort_values(["id", "age"], ignore_index=True)
    )
    merged = to_indexed_pandas(
        joins.merge(names, ages, how=how, skewed=side)
    ).sort_values(["id", "age"], ignore_index=True)
    pd.testing.assert_frame_equal(
        merged.fillna({"name": ""}), expected.fillna({"name": ""})
    )


def test_merge_keeps_both_join_keys_and_suffixes_duplicate_columns(names, ages):
    merged_df = joins.merge(
        names,
        ages.withColumn("name", lit("x")),
        {"id": "age"},
        "left",
        nulls_match=False,
    )
    assert merged_df.columns == ["id", "name", "id_right", "age", "name_right"]
    with pytest.raises(ValueError, match="no key"):
        joins.merge(names.select("name"), ages)


def test_matching_keys_and_anti_join_are_complementary(names, ages):
    keys_df = ages.select("id").dropna()
    assert rows(
        joins.flag_matching_keys(names, keys_df, "found").where("found").drop("found")
    ) == [(3, "Ana"), (4, "Juan")]
    assert rows(joins.anti_join_keys(names, keys_df)) == [
        (5, "Carolina"),
        (6, "Pedro"),
        (None, "Nadie"),
    ]


def test_salting_splits_hot_keys_and_preserves_join_matches(skewed):
    lookup_df = skewed.groupBy("key").count()
    salted_df, replicated_df = joins.salt_hot_keys(
        skewed, lookup_df, ["key"], rows_per_salt=100
    )
    sizes = to_indexed_pandas(salted_df.groupBy("key", joins.SALT_COLUMN).count())
    assert sizes["count"].max() < 200
    assert replicated_df.count() == 50 + 2 * 10
    assert (
        len(
            to_indexed_pandas(salted_df).merge(
                to_indexed_pandas(replicated_df), on=["key", joins.SALT_COLUMN]
            )
        )
        == 3000
    )


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(3200, numPartitions=32).select(lit(7).alias("key"))
    salted_df, _ = joins.salt_hot_keys(
        duplicates_df, duplicates_df.distinct(), ["key"], rows_per_salt=100
    )
    assert (
        to_indexed_pandas(salted_df.groupBy(joins.SALT_COLUMN).count())["count"].max()
        <= 500
    )


def test_join_with_known_sizes_skips_counting_keys(spark, table, no_broadcasts):
    sizes_df = table(
        [(b"hot", 3 * joins.ROWS_PER_SALT), (b"cold", 1), (None, 9)],
        "key binary, n long",
    )
    keys_df = table(
        enumerate([b"hot"] * 50 + [b"cold", b"alone", None]), "id int, key binary"
    )
    joined_df = joins.join_with_known_sizes(keys_df, sizes_df, ["key"], "n")
    assert rows(joined_df.groupBy("n").count()) == [
        (1, 1),
        (3 * joins.ROWS_PER_SALT, 50),
        (None, 2),
    ]
    assert (
        joined_df.withColumn("task", spark_partition_id())
        .where("id < 50")
        .select("task")
        .distinct()
        .count()
        > 1
    )
    joins.join_with_known_sizes(
        spark.range(1).select(raise_error("read").cast("binary").alias("key")),
        sizes_df,
        ["key"],
        "n",
    )


def test_lookup_above_threshold_is_not_broadcast(spark, no_broadcasts):
    large_df = spark.range(3 * joins.ROWS_PER_SALT).withColumn(
        "key", least("id", lit(7))
    )
    result = joins.with_group_size(large_df, ["key"], "n")
    assert rows(result.groupBy("n").count()) == [(1, 7), (large_df.count() - 7,) * 2]
    assert joins.SALT_COLUMN in result._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_and_running_sums_span_partition_boundaries(skewed):
    df = skewed.withColumn("value", when(col("id") % 7 > 0, col("id")))
    result = to_indexed_pandas(
        ordering.with_running_sum(df, "value", "total", [desc("id")], ["key"]), "id"
    )[::-1]
    groups = result.groupby("key", dropna=False)
    assert result["pos"].equals(groups.cumcount())
    np.testing.assert_array_equal(result["total"], groups["value"].cumsum())


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    numbered_df = ordering.with_position(skewed, ["id"], ["key"], size="n").where(
        col("key") == -1
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert rows(numbered_df.select("n").distinct()) == [(1000,)]


def test_column_selection(table):
    df = table([(1, "a", 2.0)], "`max. wv (m/s)` int, b string, c double")
    assert selection.column_range(df, last="b") == ["max. wv (m/s)", "b"]
    assert selection.select_columns(
        df, selection.columns_of_type(df, NumericType)
    ).first() == (1, 2.0)
    assert selection.select_columns(df, slice(1, None)).columns == ["b", "c"]


def test_apply_to_columns_accepts_pandas_udf(ages):
    @pandas_udf("long")
    def double_values(values: pd.Series) -> pd.Series:
        return 2 * values

    assert (
        selection.apply_to_columns(ages, ["age"], double_values)
        .agg(F.max("age"))
        .first()[0]
        == 42
    )


def test_row_selection_respects_sort_order(names):
    assert [row.id for row in selection.head(names, {"id": False}, 2).collect()] == [
        6,
        5,
    ]
    assert [row.id for row in selection.tail(names, {"id": False}, 2).collect()] == [
        3,
        None,
    ]
    assert rows(selection.slice_labels(names, ["name"], "id", 5, 4)) == [
        (4, "Juan", 2),
        (5, "Carolina", 1),
    ]
    assert selection.slice_labels(names, ["name"], "id", last=99).isEmpty()


def test_flag_best_breaks_ties_by_lowest_key(table):
    scores_df = table(
        [("a", 3, 0.5), ("a", 2, 0.5), ("a", 1, None), ("b", 4, None)],
        "g string, k int, score double",
    )
    assert rows(
        selection.flag_best(scores_df, "score", "k", ["g"]).where("is_best").select("k")
    ) == [(2,), (4,)]


def test_drops_sparse_rows_and_columns(table):
    data = [
        (1.0, 2.0, 3.0, None),
        (None, math.nan, None, 0.0),
        (-5.0, 0.0, 25.0, None),
        (1.0, -1.0, None, None),
    ]
    df = table(data, "a double, b double, c double, d double")
    assert gaps.keep_dense_rows(df, df.columns, 2).count() == 3
    assert gaps.keep_dense_columns(df, 2).columns == ["a", "b", "c"]


@pytest.mark.parametrize(
    "values",
    [[5.0], [0.1] * 7, [1.0, 1.0, 1.0, 2.0, 50.0], np.arange(1001.0) ** 2 % 97],
)
def test_quantile_edges_match_numpy(table, values):
    df = table([(float(value),) for value in [*values, math.nan]], "x double")
    assert quantile_edges(df, "x", 10) == pytest.approx(
        np.quantile(values, np.linspace(0, 1, 11)).tolist()
    )


def test_bin_edges_are_empty_for_all_null_column(table):
    null_df = table([(None,)], "x double")
    assert quantile_edges(null_df, "x", 4) == equal_width_edges(null_df, "x", 4) == []


def test_custom_aggregate_uses_partial_aggregation(skewed):
    batch_count = aggregates.CustomAggregate(
        "id", lambda batch: (1,), lambda count: count
    )
    root_mean_square = aggregates.CustomAggregate(
        "id",
        lambda batch: ((batch**2).sum(), len(batch)),
        lambda sum_sq, count: sqrt(sum_sq / count),
        width=2,
    )
    native_rms = sqrt(avg(col("id") ** 2))
    result = to_indexed_pandas(
        aggregates.aggregate_by(
            skewed, ["key"], own=root_mean_square, native=native_rms, pieces=batch_count
        ),
        "key",
    )
    np.testing.assert_allclose(result["own"], result["native"])
    assert len(result) == 51 and result.loc[-1, "pieces"] > 1


def test_correlation_is_pairwise_and_stable_with_large_offsets(table):
    data = [
        (1e9 + 1, 2.0, 7.0, None),
        (1e9 + 2, 4.1, 7.0, None),
        (1e9 + 4, None, 8.0, None),
        (1e9, 0.0, 7.0, 1.0),
    ]
    df = table(data, "a double, b double, c double, d double")
    matrix = to_indexed_pandas(
        correlation_matrix(df, df.columns), "column_a", "column_b"
    )["r"].unstack()
    np.testing.assert_allclose(
        matrix, (to_indexed_pandas(df) - [1e9, 0, 0, 0]).corr(), atol=1e-12
    )


@pytest.mark.parametrize(
    ("count", "sizes"), [(11, [4, 4, 3]), (2, [1, 1]), (9, [3, 3, 3])]
)
def test_folds_are_contiguous_with_largest_first(spark, count, sizes):
    folds_df = splits.with_folds(spark.range(count), "id", 3)
    assert (
        to_indexed_pandas(folds_df, "id")["fold"].tolist()
        == np.arange(len(sizes)).repeat(sizes).tolist()
    )


def test_split_sizes_avoid_floating_point_rounding_errors(spark):
    df = spark.range(100)
    assert df.where(splits.in_sample(df, "id", 0.29, seed=1)).count() == 29
    assert rows(df.where(splits.is_in_latest_fraction(df, "id", 0.07))) == [
        (key,) for key in range(93, 100)
    ]
    assert splits.with_time_split(df, [], ["id"], 0.29).first()["n_train"] == 29
    assert (
        splits.with_time_split(spark.range(5), [], ["id"], 0.5, bround).first()[
            "n_train"
        ]
        == 2
    )


def test_order_statistics_of_clustered_repeated_and_extreme_values(table):
    values = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[7] * 500,
            *range(-50, 50),
            *[2**40 + 3**power for power in range(30)],
        ]
    )
    ranks = [0, 1, 300, len(values) - 20, len(values) - 1]
    df = table([(value,) for value in [None, *values]], "x long")
    assert order_statistics(df, "x", lambda count: [*ranks, count]) == [
        *[values[rank] for rank in ranks],
        None,
    ]


def test_holdout_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_holdout_rows(df, seed, **options):
        return rows(
            splits.with_holdout(df, "id", 0.2, seed, **options).where("split = 'test'")
        )

    ids_df = spark.range(1001)
    assert len(get_holdout_rows(ids_df, 1)) == 201
    assert (
        get_holdout_rows(ids_df, 1)
        == get_holdout_rows(ids_df.orderBy(desc("id")).repartition(3), 1)
        != get_holdout_rows(ids_df, 2)
    )
    assert 150 < len(get_holdout_rows(ids_df, 1, exact=False)) < 250
