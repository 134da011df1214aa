"""Pearson correlation for all column pairs, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, signum, sqrt, try_divide, when

from tabmill.arrow import to_vector
from tabmill.functions.columns import col
from tabmill.functions.missing import finite_or_null
from tabmill.sources.tables import literal_table

_SUM_COLUMNS = ("n_pairs", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_LOWS = ("min_a", "min_b")
_HIGHS = ("max_a", "max_b")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and Pearson's ``r`` for each ordered pair ``(column_a, column_b)``.

    ``r`` is null if either column is constant over the rows where both are present. Values are mean-centred first
    to avoid catastrophic cancellation. Each task then uses matrix products to compute one row of partial sums per
    pair, because hundreds of separate aggregates would be too wide for Spark's code generation.
    """
    means = df.agg(*[avg(finite_or_null(name)) for name in columns]).first()
    centred_df = df.select(
        *[
            (col(name).cast("double") - (mean or 0.0))
            for name, mean in zip(columns, means)
        ]
    )
    schema = "pair long, " + ", ".join(
        f"{name} double" for name in (*_SUM_COLUMNS, *_LOWS, *_HIGHS)
    )
    partials_df = centred_df.toDF(*map(str, range(len(columns)))).mapInArrow(
        _compute_pairwise_sums, schema
    )
    stats_df = partials_df.groupBy("pair").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        *[F.min(name).alias(name) for name in _LOWS],
        *[F.max(name).alias(name) for name in _HIGHS],
    )

    def comoment(first: str, second: str) -> Column:
        return F.col(f"sum_{first}{second}") - F.col(f"sum_{first}") * F.col(
            f"sum_{second}"
        ) / F.col("n_pairs")

    has_variance = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    r = finite_or_null(
        try_divide(comoment("a", "b"), sqrt(comoment("a", "a") * comoment("b", "b")))
    )
    pairs = [
        (i * len(columns) + j, name_a, name_b)
        for i, name_a in enumerate(columns)
        for j, name_b in enumerate(columns)
    ]
    pairs_df = literal_table(
        df.sparkSession, pairs, "pair long, column_a string, column_b string"
    )
    return pairs_df.join(stats_df.filter(F.col("n_pairs") > 0), "pair", "left").select(
        "column_a",
        "column_b",
        coalesce(F.col("n_pairs").cast("long"), lit(0)).alias("n_pairs"),
        when(has_variance, when(F.abs(r) > 1, signum(r)).otherwise(r)).alias("r"),
    )


def _compute_pairwise_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums, minima, maxima = 0.0, np.inf, -np.inf
    for batch in batches:
        values = np.stack([to_vector(column) for column in batch.columns])
        is_valid = ~np.isnan(values)
        mask = is_valid.astype(float)
        zero_filled = np.where(is_valid, values, 0.0)
        sums = sums + np.stack(
            [
                mask @ mask.T,
                zero_filled @ mask.T,
                zero_filled**2 @ mask.T,
                zero_filled @ zero_filled.T,
            ]
        )
        valid_subsets = [values[:, row_mask] for row_mask in is_valid]
        minima = np.fmin(
            minima,
            np.stack(
                [
                    np.fmin.reduce(subset, axis=1, initial=np.inf)
                    for subset in valid_subsets
                ],
                axis=1,
            ),
        )
        maxima = np.fmax(
            maxima,
            np.stack(
                [
                    np.fmax.reduce(subset, axis=1, initial=-np.inf)
                    for subset in valid_subsets
                ],
                axis=1,
            ),
        )
    if np.ndim(sums):
        counts, totals, squares, products = sums
        matrices = (
            counts,
            totals,
            totals.T,
            squares,
            squares.T,
            products,
            minima,
            minima.T,
            maxima,
            maxima.T,
        )
        columns = {
            name: matrix.ravel()
            for name, matrix in zip((*_SUM_COLUMNS, *_LOWS, *_HIGHS), matrices)
        }
        yield pa.record_batch({"pair": np.arange(counts.size), **columns})
