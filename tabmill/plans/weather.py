"""Profiling and cleaning weather station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from tabmill.features.iterative import IterativeImputer
from tabmill.functions.logic import recode
from tabmill.functions.missing import finite_or_null
from tabmill.operators import gaps, profiling
from tabmill.operators.correlation import correlation_matrix
from tabmill.plans.inputs import FAILED_READING_SENTINEL, MEASURES
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for each pair of measures over pairwise-complete readings, to find redundant features."""
    return correlation_matrix(_read_clean_readings(spark, data_dir), MEASURES).toDF(
        "measure_a", "measure_b", "n_pairs", "r"
    )


def weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the minimum and maximum per measure and overall. Sentinel values are kept to expose failed readings."""
    extremes = profiling.extreme_cells(
        read_table(spark, data_dir, "weather_readings"), MEASURES, "reading_id"
    )
    return extremes.withColumnRenamed("column_name", "measure")


def approx_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure in one scan: exact counts, min and max, plus approximate quartiles and distinct counts."""
    profile = profiling.describe_approximately(
        _read_clean_readings(spark, data_dir), MEASURES
    )
    return profile.withColumnRenamed("column_name", "measure")


def drop_sparse_rows(
    spark: SparkSession, data_dir: str, min_non_missing: int = 2
) -> DataFrame:
    """Return the readings with at least ``min_non_missing`` measures present, along with each row's count."""
    return gaps.keep_dense_rows(
        read_table(spark, data_dir, "weather_readings"), MEASURES, min_non_missing
    )


def iterative_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute each measure by regression on the others, write the ``completed`` table and return the imputed values."""
    outputs = Outputs(spark, out_dir)
    readings = _read_clean_readings(spark, data_dir)
    imputer = IterativeImputer(inputCols=list(MEASURES)).fit(readings)
    outputs.save_model("imputer", imputer)
    means = dict(zip(imputer.getInputCols(), imputer.getOrDefault(imputer.means)))
    missing_measures = array_compact(
        array(*[when(finite_or_null(name).isNull(), name) for name in means])
    )
    flagged = readings.withColumn(
        "imputed_measures", missing_measures.cast("array<string>")
    )
    imputed = outputs.write("completed", imputer.transform(flagged)).withColumn(
        "measure", explode("imputed_measures")
    )
    return imputed.select(
        "reading_id",
        "measure",
        recode("measure", {name: means.get(name) for name in MEASURES})
        .cast("double")
        .alias("column_mean"),
        recode("measure", {name: col(name) for name in MEASURES}).alias("imputed"),
    )


def _read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "weather_readings")
    return gaps.replace_sentinels_with_nulls(
        readings, dict.fromkeys(MEASURES, FAILED_READING_SENTINEL)
    )
