"""Filtering, sorting and joining passengers and their booking profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    isnan,
    lit,
    repeat,
    row_number,
    substring_index,
    when,
)

from tabmill.features.passengers import RARE_TITLES, deck, title
from tabmill.functions import arithmetic, text
from tabmill.functions.logic import replace_values, xor, case_when, not_in
from tabmill.functions.missing import finite_or_null, nan_to_null
from tabmill.operators import gaps, joins, ordering, selection
from tabmill.plans.inputs import ADULT_AGE
from tabmill.scratch import materialize
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import literal_table, read_table

PORT_NAMES = {"N": "Norhaven", "V": "Velmouth", "Z": "Zarport"}
INCOME_LOOKUP_KEYS = ("refused", "high", "refused", "none")


def adult_passenger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a filtered extract of adult passengers with a string key.

    Keeps adults who are in class 1 or 2 or paid a fare above 20, did not embark at V or K, and travel with either
    siblings/spouses or parents/children, but not both.
    """
    passengers = read_table(spark, data_dir, "passengers")
    filtered_df = passengers.filter(
        (col("age") > ADULT_AGE)
        & ~isnan("age")
        & (col("pclass").isin(1, 2) | (nan_to_null("fare") > 20))
        & not_in("embarked", ["V", "K"])
        & xor(col("sibsp") > 0, col("parch") > 0)
    ).select("passenger_id", *selection.column_range(passengers, "survived", "sex"))
    keyed_df = selection.replace_key_column(
        filtered_df,
        "passenger_id",
        "passenger_key",
        text.concat_as_string("passenger_", col("passenger_id")),
    )
    other_name = text.concat_as_string("OTHER_", col("full_name"))
    extract_df = selection.insert_column(
        keyed_df, keyed_df.columns.index("sex"), "other_name", other_name
    )
    return extract_df.withColumnRenamed("pclass", "travel_class")


def profile_lookup_by_key(
    spark: SparkSession,
    data_dir: str,
    lookup_keys: tuple[str, ...] = INCOME_LOOKUP_KEYS,
) -> DataFrame:
    """Look up profiles by income label; both the labels and the lookup keys may contain duplicates."""
    matched_df = selection.lookup_labels(
        read_table(spark, data_dir, "passenger_profiles"), "income", lookup_keys
    )
    return matched_df.select(
        "request_no", "profile_id", "income", "passenger_id", "province"
    )


def name_order_slice(
    spark: SparkSession, data_dir: str, boundary_rank: int = 3
) -> DataFrame:
    """Return passengers in name order, up to and including the one with the ``boundary_rank``-th smallest ID."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "full_name"
    )
    boundary_row = (
        passengers.select("passenger_id")
        .orderBy("passenger_id")
        .offset(boundary_rank - 1)
        .first()
    )
    if boundary_row is None:
        return literal_table(spark, [], "passenger_id long, pos long, full_name string")
    sort_order = selection.sort_keys({"full_name": True, "passenger_id": True})
    sliced_df = selection.slice_labels(
        passengers, sort_order, "passenger_id", last=boundary_row["passenger_id"]
    )
    return sliced_df.select("passenger_id", "pos", "full_name")


def fare_rank_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head, tail, positions 1 to 3 and second quarter of the passengers sorted by descending fare."""
    fares = read_table(spark, data_dir, "passengers").select(
        "passenger_id", nan_to_null("fare").alias("fare")
    )
    slice_predicates = {
        "head": lambda pos, row_count: pos < 5,
        "tail": lambda pos, row_count: pos >= row_count - 5,
        "listed": lambda pos, row_count: pos.isin(1, 2, 3),
        "middle": lambda pos, row_count: (pos >= floor(row_count / 4))
        & (pos < floor(row_count / 2)),
    }
    sort_order = selection.sort_keys({"fare": False, "passenger_id": True})
    return selection.slice_positions(fares, sort_order, slice_predicates).select(
        "slice_name", "pos", "passenger_id", "fare"
    )


def passenger_head_tail(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the first and last ``num_rows`` passengers by ID (file order), without a full sort."""
    passengers = gaps.replace_nans_with_nulls(read_table(spark, data_dir, "passengers"))
    sort_order = {"passenger_id": True}
    slices = {
        "head": selection.head(passengers, sort_order, num_rows),
        "tail": selection.tail(passengers, sort_order, num_rows),
    }
    row_index = (
        row_number().over(Window.partitionBy("slice_name").orderBy("passenger_id")) - 1
    )
    return joins.union_tables(slices, "slice_name").select(
        "slice_name", row_index.alias("place"), *passengers.columns
    )


def running_age_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's position in ID order and the running sum of non-missing ages."""
    ages = read_table(spark, data_dir, "passengers").select("passenger_id", "age")
    totals = ordering.with_running_sum(
        ages, nan_to_null("age"), "running_age", ["passenger_id"]
    )
    return totals.select("passenger_id", "pos", "running_age")


def profile_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join profiles to passengers on differently named join keys, keeping both key columns."""
    profiles = read_table(spark, data_dir, "passenger_profiles").select(
        "profile_id", col("passenger_id").alias("holder_id"), "province", "income"
    )
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "full_name", "pclass"
    )
    joined_df = joins.merge(
        profiles, passengers, {"holder_id": "passenger_id"}, nulls_match=False
    )
    return joined_df.select(
        "profile_id",
        "passenger_id",
        "holder_id",
        "full_name",
        "pclass",
        "province",
        "income",
    )


def profile_outer_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the left, right and full outer joins of passengers and profiles from a single full outer join."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "full_name", lit(1).alias("listed")
    )
    profiles = read_table(spark, data_dir, "passenger_profiles").select(
        "passenger_id", "profile_id", "income"
    )
    joined_df = joins.merge(
        passengers,
        profiles,
        ["passenger_id"],
        "outer",
        nulls_match=False,
        skewed="right",
    )
    has_passenger = col("listed").isNotNull()
    has_profile = col("profile_id").isNotNull()
    join_types = array(
        when(has_passenger, "left"), when(has_profile, "right"), lit("outer")
    )
    found_in = case_when(
        [(~has_profile, "passengers"), (~has_passenger, "profiles")], "both"
    ).alias("found_in")
    exploded_df = joined_df.withColumn("join_kind", explode(join_types)).filter(
        col("join_kind").isNotNull()
    )
    return exploded_df.select(
        "join_kind", "passenger_id", "profile_id", "full_name", "income", found_in
    )


def class_port_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich passengers with the port name and their class/port group's size and mean fare, including null-key groups."""
    passengers = read_table(spark, data_dir, "passengers")
    group_stats = passengers.groupBy("pclass", "embarked").agg(
        count("*").alias("group_size"), avg(nan_to_null("fare")).alias("group_fare")
    )
    enriched_df = joins.merge(
        passengers.select("passenger_id", "pclass", "embarked"),
        materialize(group_stats),
    )
    ports = literal_table(
        spark, PORT_NAMES.items(), "embarked string, port_name string"
    )
    return joins.merge(enriched_df, ports, how="left")


def join_on_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each passenger to the profile whose position in ``profile_id`` order equals the passenger's ID."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "full_name"
    )
    profiles = read_table(spark, data_dir, "passenger_profiles").select(
        "profile_id", "passenger_id", "income"
    )
    return ordering.join_on_position(
        passengers, profiles, "passenger_id", ["profile_id"], "_profile"
    )


def edited_passenger_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split passengers by whether they have any edits and write each subset to its own partition directory."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "full_name", "pclass"
    )
    edited_ids = read_table(spark, data_dir, "passenger_edits").select("passenger_id")
    subset = when(col("edited"), "edited").otherwise("untouched").alias("subset")
    flagged_df = joins.flag_matching_keys(passengers, edited_ids, "edited").select(
        "passenger_id", subset, "full_name", "pclass"
    )
    return Outputs(spark, out_dir).write("passengers", flagged_df, split_by="subset")


def append_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union passengers and profiles by column name, filling missing columns with null."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "sex", "pclass"
    )
    profiles = read_table(spark, data_dir, "passenger_profiles").select(
        "income", "province", "passenger_id"
    )
    return joins.union_tables({"passengers": passengers, "profiles": profiles})


def family_name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's surname, surname count, deck and age group."""
    age = nan_to_null("age")
    features_df = read_table(spark, data_dir, "passengers").select(
        "passenger_id",
        text.split_at("full_name", ",").alias("name_parts"),
        substring_index("full_name", ",", 1).alias("surname"),
        deck("cabin").alias("deck"),
        case_when(
            [(age.isNull(), "unknown"), (age > ADULT_AGE, "adult")], "child"
        ).alias("age_group"),
    )
    enriched_df = joins.with_group_size(features_df, ["surname"], "surname_count")
    return enriched_df.select(
        "passenger_id", "name_parts", "surname", "surname_count", "deck", "age_group"
    )


def rare_title_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse ``RARE_TITLES`` into one category, leave other titles unchanged, and count each title before and after.

    Also writes the ``passengers`` table with a ``merged_title`` column.
    """
    original_title = title("full_name")
    merged_df = read_table(spark, data_dir, "passengers").withColumn(
        "merged_title", replace_values(original_title, RARE_TITLES, "Rare")
    )
    titled_df = (
        Outputs(spark, out_dir)
        .write("passengers", merged_df)
        .filter(col("merged_title").isNotNull())
    )
    counts = titled_df.groupBy(original_title.alias("title"), "merged_title").agg(
        count("*").alias("n_before")
    )
    return counts.withColumn(
        "n_after", F.sum("n_before").over(Window.partitionBy("merged_title"))
    )


def fare_arithmetic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare and family metrics per passenger and format numbers as locale-independent labels."""
    fare = finite_or_null("fare")
    sibsp = col("sibsp").cast("long")
    pclass = col("pclass")
    num_relatives = sibsp + col("parch")
    parch_sibsp_diff = col("parch") - sibsp
    class_label = text.concat_as_string("class ", pclass, " ", repeat(lit("*"), pclass))
    return read_table(spark, data_dir, "passengers").select(
        "passenger_id",
        arithmetic.divide(fare, num_relatives).alias("fare_per_relative"),
        (fare * fare).alias("fare_squared"),
        arithmetic.round_half_even(fare).alias("fare_rounded"),
        arithmetic.floor_divide(parch_sibsp_diff, 8).alias("gap_quotient"),
        arithmetic.floor_mod(parch_sibsp_diff, 8).alias("gap_remainder"),
        text.format_thousands(fare).alias("fare_text"),
        text.format_percent(sibsp, num_relatives).alias("sibsp_percent"),
        when(pclass.between(1, 3), class_label).alias("class_label"),
    )
