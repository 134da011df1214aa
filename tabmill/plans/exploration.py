"""Data profiling and contingency tables for the raw passengers table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, try_divide, var_samp

from tabmill.functions.missing import nan_to_null, row_sum
from tabmill.operators import profiling
from tabmill.operators.aggregates import (
    CustomAggregate,
    count_crosstab,
    crosstab,
    rate_by_band,
    aggregate_by,
    with_column_shares,
)
from tabmill.operators.gaps import replace_nans_with_nulls
from tabmill.operators.joins import union_tables
from tabmill.operators.quantiles import equal_width_edges, quantile_edges
from tabmill.sources.tables import read_table

CATEGORICAL_COLUMNS = ("survived", "pclass", "sex", "ticket", "cabin", "embarked")
OUTCOME_AGGREGATES = {
    "custom_mean": CustomAggregate(
        "survived", lambda batch: (batch.sum(), batch.count()), try_divide, width=2
    ),
    "custom_size": CustomAggregate(
        "survived", lambda batch: (len(batch),), lambda size: size.cast("long")
    ),
}


def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column except ``passenger_id``: type, missing and distinct counts, moments and exact quartiles."""
    return profiling.describe(
        read_table(spark, data_dir, "passengers").drop("passenger_id")
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for each categorical column, with ranks by count and first occurrence."""
    return profiling.value_frequencies(
        read_table(spark, data_dir, "passengers"), CATEGORICAL_COLUMNS, "passenger_id"
    )


def survival_by_age_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by sex and exact age decile.

    Decile boundaries use all non-missing ages, including those of unlabelled rows.
    """
    passengers_df = read_table(spark, data_dir, "passengers")
    age_edges = quantile_edges(passengers_df, "age", 10)
    rates_df = rate_by_band(
        passengers_df,
        nan_to_null("age"),
        age_edges,
        "sex",
        "survived",
        include_lowest=True,
    )
    return rates_df.toDF(
        "decile", "sex", "age_lo", "age_hi", "n_labelled", "survival_rate"
    )


def survival_by_fixed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by sex for ten-year age bins and, separately, for five equal-width fare bins."""
    passengers_df = read_table(spark, data_dir, "passengers")
    fare_edges = equal_width_edges(passengers_df, "fare", 5)
    rate_dfs = {
        "age": rate_by_band(passengers_df, "age", range(0, 100, 10), "sex", "survived"),
        "fare": rate_by_band(
            passengers_df, "fare", fare_edges, "sex", "survived", include_lowest=True
        ),
    }
    return union_tables(rate_dfs, "banding").withColumnRenamed("rate", "survival_rate")


def survival_by_class_and_sex(
    spark: SparkSession,
    data_dir: str,
    custom_aggs: Mapping[str, Column | CustomAggregate] = OUTCOME_AGGREGATES,
) -> DataFrame:
    """Compute counts, mean and variance of ``survived`` by class and sex, plus any custom aggregates."""
    return aggregate_by(
        read_table(spark, data_dir, "passengers"),
        ["pclass", "sex"],
        n_rows=count("*"),
        n_labelled=count("survived"),
        mean=avg("survived"),
        variance=var_samp("survived"),
        **custom_aggs,
    )


def outcome_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age, family size and fare by outcome to identify discriminative features."""
    passengers_df = replace_nans_with_nulls(read_table(spark, data_dir, "passengers"))
    features_df = passengers_df.withColumn("relatives", row_sum(["sibsp", "parch"]))
    mean_aggs = {
        f"mean_{name}": avg(name)
        for name in ("age", "sibsp", "parch", "relatives", "fare")
    }
    return aggregate_by(features_df, ["survived"], n_rows=count("*"), **mean_aggs)


def missing_age_crosstab(
    spark: SparkSession,
    data_dir: str,
    share_func: Callable[[Column, Column], Column] = try_divide,
) -> DataFrame:
    """Cross-tabulate missing age against outcome, with the count and ``share_func(count, column_total)`` per cell."""
    flagged_df = read_table(spark, data_dir, "passengers").withColumn(
        "age_missing", nan_to_null("age").isNull()
    )
    counts_df = count_crosstab(
        flagged_df, ["age_missing"], "survived", {0: "n_0", 1: "n_1"}
    )
    return with_column_shares(
        counts_df, {"n_0": "share_0", "n_1": "share_1"}, share_func
    )


def fare_by_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare by passenger class, pivoted on outcome."""
    fares_df = read_table(spark, data_dir, "passengers").filter(
        nan_to_null("fare").isNotNull()
    )
    return crosstab(
        fares_df,
        ["pclass"],
        "survived",
        {0: "mean_fare_0", 1: "mean_fare_1"},
        avg("fare"),
    )
