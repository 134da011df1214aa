"""Shared constants and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tabmill.functions.missing import is_finite
from tabmill.session import ensure_min_parallelism
from tabmill.sources.tables import read_table

SEED = 42
ADULT_AGE = 18
NUM_DIGIT_CLASSES = 10
PREPARED_FEATURES = [f"f{i}" for i in range(1, 9)]

# Weather measurement columns in schema order, and the sentinel value for a failed sensor reading.
MEASURES = (
    "p_mbar",
    "t_degc",
    "tpot_k",
    "tdew_degc",
    "rh_pct",
    "vpmax_mbar",
    "vpact_mbar",
    "vpdef_mbar",
    "sh_gkg",
    "h2oc_mmol",
    "rho_gm3",
    "wv_ms",
    "max_wv_ms",
    "wd_deg",
)
FAILED_READING_SENTINEL = -9999.0


def read_prepared_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prepared passengers with a 0/1 outcome and finite features as ``key``, ``features`` and ``label``."""
    prepared_df = read_table(spark, data_dir, "prepared_passengers")
    return prepared_df.filter(
        col("survived").isin(0, 1) & is_finite(*PREPARED_FEATURES)
    ).select(
        col("passenger_id").alias("key"),
        array(*PREPARED_FEATURES).alias("features"),
        col("survived").alias("label"),
    )


def read_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the digit images with enough partitions to use all cores.

    Images compress well, so the scan alone yields too few input splits for the amount of work.
    """
    return ensure_min_parallelism(read_table(spark, data_dir, "digit_images"))
