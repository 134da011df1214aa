"""Deterministic random values derived only from a seed and row key, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tabmill.functions.columns import ColumnLike, col

_FRACTION_BITS = 53


def shuffle_key(seed: int | str, *keys: ColumnLike) -> Column:
    """Return a 64-bit hash for sorting rows in a seeded random order."""
    return xxhash64(lit(str(seed)), *map(col, keys))


def uniform(
    seed: int | str, *keys: ColumnLike, low: float = 0.0, high: float = 1.0
) -> Column:
    """Sample uniformly from ``[low, high)``. Different seeds produce independent samples."""
    fraction = shiftrightunsigned(
        shuffle_key(seed, *keys), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)
    return low + (high - low) * fraction
