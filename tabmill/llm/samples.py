"""Size-limited, class-balanced sampling for training the text classifiers."""

from pyarrow import Table
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from tabmill.functions.draws import uniform
from tabmill.sources.tables import literal_table

MAX_LABELS = 1024


def sample_by_label(examples: DataFrame, rows: int, size: int, seed: int) -> Table:
    """Return a stratified sample of distinct, untruncated ``text`` values with their ``label``.

    The limits of ``rows`` rows and ``size`` bytes are split equally across labels, allowing at least one row per label.
    Rows with a null label or null or empty text are excluded, as are texts larger than their label's byte limit.
    For a given seed, sampling depends only on the texts, so it is deterministic regardless of partitioning.
    """
    examples = examples.filter(col("label").isNotNull() & (col("text") != ""))
    counts = (
        examples.groupBy("label")
        .agg(approx_count_distinct("text"))
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"There are more than {MAX_LABELS} distinct labels; is this the label column?"
        )
    rows_per_label, bytes_per_label = (
        max(limit // max(len(counts), 1), 1) for limit in (rows, size)
    )

    schema = examples.select("label", lit(0.0).alias("rate")).schema
    rates = literal_table(
        examples.sparkSession,
        [(label, 1.25 * rows_per_label / count) for label, count in counts],
        schema,
    )
    candidates = examples.withColumn("draw", uniform(seed, "text")).join(
        broadcast(rates), "label"
    )
    candidates = candidates.filter(
        (col("draw") < col("rate")) & (octet_length("text") <= bytes_per_label)
    )
    running_window = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (F.count("*").over(running_window) <= rows_per_label) & (
        F.sum(octet_length("text")).over(running_window) <= bytes_per_label
    )
    sample = (
        candidates.select("draw", "label", "text")
        .distinct()
        .withColumn("fits", within_limits)
        .filter("fits")
    )
    sample = sample.select(
        "draw", "label", make_valid_utf8("text").alias("text")
    ).toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).drop_columns(
        "draw"
    )
