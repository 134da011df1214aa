"""Check physical plans for predicate pushdown, column pruning and unwanted operators."""

import re

import pytest

from tabmill.operators import bars, metrics, ordering, splits
from tabmill.plans import wrangling
from tabmill.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordering.with_running_sum(df, "age", "total", ["passenger_id"]),
        lambda df: splits.with_time_split(df, ["sex"], ["passenger_id"], 0.8),
        lambda df: metrics.roc_auc(df, "survived", "fare", ["sex"]),
    ],
)
def test_global_operators_avoid_single_partition_cross_join_and_python_udfs(
    spark, data_dir, operator
):
    plan = get_executed_plan(operator(read_table(spark, data_dir, "passengers")))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|MapInArrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(wrangling.adult_passenger_extract(spark, data_dir))
    assert (
        "GreaterThan(age,18.0)" in plan
        and "ticket" not in plan
        and "Exchange" not in plan
    )
    assert "In(income" in get_executed_plan(
        wrangling.profile_lookup_by_key(spark, data_dir)
    )


def test_resampling_scans_once_and_aggregates_before_each_shuffle(spark, data_dir):
    plan = get_executed_plan(
        bars.resample_calendar(
            read_table(spark, data_dir, "intraday_bars"), ["W", "M", "BQ"]
        )
    )
    assert plan.count("FileScan") == 1 and "received_at" not in plan
    assert (
        len(re.findall(r"Exchange .*\n.*Aggregate", plan))
        == plan.count("Exchange")
        == 3
    )


def test_exact_splits_and_folds_do_not_shuffle(spark):
    split_df = splits.with_holdout(spark.range(99), "id", 0.2, seed=1)
    assert "Exchange" not in get_executed_plan(
        splits.with_folds(split_df, "id", 3, stratify="split", seed=1)
    )
