"""Numeric binning with right-closed intervals, unlike Spark's built-in left-closed buckets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

from tabmill.functions.columns import ColumnLike, col
from tabmill.functions.logic import case_when


def band(
    value: ColumnLike, edges: Sequence[float], include_lowest: bool = False
) -> Column:
    """Return a ``(band, lo, hi)`` struct for the first bin with ``lo < value <= hi``, or null if none matches.

    ``include_lowest`` makes the lower edge of bin 0 inclusive. Duplicate edges produce empty bins.
    """
    if len(edges) < 2:
        return lit(None).cast("struct<band: int, lo: double, hi: double>")
    value = col(value)
    branches = [
        (
            value <= hi,
            struct(
                lit(index).alias("band"),
                lit(float(lo)).alias("lo"),
                lit(float(hi)).alias("hi"),
            ),
        )
        for index, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    return when(
        value >= edges[0] if include_lowest else value > edges[0], case_when(branches)
    )
