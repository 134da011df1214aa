"""Transformations and aggregations over each booking profile's ``payments`` array."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    explode,
    map_zip_with,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from tabmill.functions import arrays, maps, text
from tabmill.functions.arithmetic import present_value, divide
from tabmill.functions.missing import finite_or_null, nan_to_null
from tabmill.operators.selection import insert_column
from tabmill.sources.tables import read_table

EPSILON = 1e-9
SCHEDULE_OVERRIDES = {"pay_1": 0.0, "fee": 5.0}


def payment_present_value(
    spark: SparkSession, data_dir: str, rate: float = 1.0, first_period: int = 0
) -> DataFrame:
    """Compute the present value of each passenger's instalments. A missing instalment still counts as a period."""
    profiles_df = read_table(spark, data_dir, "passenger_profiles").filter(
        col("passenger_id").isNotNull()
    )
    instalments_df = profiles_df.select(
        "passenger_id", posexplode_outer("payments").alias("position", "payment")
    )
    payment = finite_or_null("payment")
    total_present_value = F.sum(
        present_value(payment, col("position") + first_period, rate)
    )
    return instalments_df.groupBy("passenger_id").agg(
        count(payment).alias("n_payments"),
        when(F.abs(total_present_value) >= EPSILON, total_present_value)
        .otherwise(0.0)
        .alias("present_value"),
    )


def payment_array_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each profile's finite payments, including the indices of the min and max."""
    profiles_df = read_table(spark, data_dir, "passenger_profiles")
    values = col("values")
    stats_df = profiles_df.withColumn(
        "values", coalesce(arrays.finite_elements("payments"), array())
    ).select(
        "profile_id",
        array_size(values).alias("n_values"),
        arrays.total(values).alias("total"),
        arrays.mean(values).alias("mean"),
        array_min(values).alias("minimum"),
        array_max(values).alias("maximum"),
        (array_max(values) - array_min(values)).alias("spread"),
        arrays.variance(values).alias("variance"),
        arrays.argmin("payments").alias("min_pos"),
        arrays.argmax("payments").alias("max_pos"),
    )
    return insert_column(
        stats_df, stats_df.columns.index("min_pos"), "std", sqrt("variance")
    )


def payment_array_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply element-wise arithmetic, filters, and cumulative sums and products to each profile's finite payments."""
    values = col("values")
    return (
        _read_profiles_with_payments(spark, data_dir)
        .withColumn("values", arrays.finite_elements("payments"))
        .select(
            "profile_id",
            transform(values, lambda x: x + 100).alias("plus_100"),
            transform(values, lambda x: x * x).alias("squares"),
            arrays.zip_shortest(arrays.between(values, 1), values, divide).alias(
                "ratios"
            ),
            F.filter(values, lambda x: x > 50).alias("over_50"),
            F.filter(values, lambda x: x < 0).alias("refunds"),
            arrays.cumulative_reduce(values, np.add).alias("running_sum"),
            arrays.cumulative_reduce(
                transform(values, lambda x: 1 + x / 1000), np.multiply
            ).alias("running_growth"),
        )
    )


def payment_array_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, slice, edit, repeat and sort each profile's payments after dropping nulls and NaNs."""
    values = col("values")
    extended = arrays.insert_at(
        arrays.set_at(array_append(values, 0.0), 0, 100.0), 1, 50.0
    )
    return (
        _read_profiles_with_payments(spark, data_dir)
        .withColumn(
            "values", F.filter("payments", lambda x: nan_to_null(x).isNotNull())
        )
        .withColumn("extended", extended)
        .select(
            "profile_id",
            array_size(values).alias("n_values"),
            arrays.element(values, 0).alias("first_payment"),
            arrays.element(values, -1).alias("last_payment"),
            arrays.between(values, 1, 3).alias("middle"),
            arrays.remove_first("extended", 0.0).alias("edited"),
            arrays.repeat(values, 2).alias("doubled"),
            sort_array(values).alias("rising"),
            sort_array(values, asc=False).alias("falling"),
        )
    )


def payment_schedule_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each profile's schedule after waiving the first instalment and adding a fee."""
    schedule = maps.keyed_by_position(
        transform("payments", nan_to_null),
        lambda i: text.concat_as_string("pay_", i + 1),
    )
    entries_df = (
        read_table(spark, data_dir, "passenger_profiles")
        .withColumn("schedule", schedule)
        .withColumn("merged", maps.merged("schedule", maps.literal(SCHEDULE_OVERRIDES)))
        .select(
            "profile_id",
            size("merged").alias("n_entries"),
            map_zip_with(
                "merged", "schedule", lambda _, new, old: array(new, old)
            ).alias("amounts"),
        )
        .select(
            "profile_id", "n_entries", explode("amounts").alias("entry_key", "amounts")
        )
    )
    amount = col("amounts")[0].alias("amount")
    original_amount = col("amounts")[1].alias("original_amount")
    return entries_df.select(
        "profile_id", "entry_key", amount, original_amount, "n_entries"
    )


def _read_profiles_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_profiles").filter(
        col("payments").isNotNull()
    )
