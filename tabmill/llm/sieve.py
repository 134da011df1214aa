"""Semi and anti joins of a wide table against a key set, without shuffling rows that cannot match.

The keys populate a fixed-size Bloom filter, stored as a table of at most ``SLOTS`` 64-bit words. Only that table is
broadcast. Rows that pass the filter go through a regular join, so results are exact for any number of keys; beyond
tens of millions of keys, only the false positive rate suffers.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    shiftright,
    xxhash64,
)

from tabmill.functions.columns import ColumnLike, col

SLOTS = 1 << 20
_HASH_BIT_OFFSETS = (40, 46, 52)


def bloom_semi_join(df: DataFrame, keys: DataFrame, *on: ColumnLike) -> DataFrame:
    """Return rows whose join key ``on`` is in ``keys``, plus false positives. Key types must match on both sides."""
    return _apply_bloom_filter(df, keys, on, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, *on: ColumnLike) -> DataFrame:
    """Return the rows that the Bloom filter rejects, the complement of ``bloom_semi_join``."""
    return _apply_bloom_filter(df, keys, on, "left_anti")


def listed(df: DataFrame, keys: DataFrame, *on: ColumnLike) -> DataFrame:
    """Return exactly the rows whose join key ``on`` is in ``keys``, using a null-safe semi join."""
    return _join_on_keys(bloom_semi_join(df, keys, *on), keys, on, "left_semi")


def exact_anti_join(df: DataFrame, keys: DataFrame, *on: ColumnLike) -> DataFrame:
    """Return the unmatched rows, the complement of ``listed``. Scans ``df`` twice to avoid a full shuffle."""
    candidates = bloom_semi_join(df, keys, *on)
    return bloom_anti_join(df, keys, *on).union(
        _join_on_keys(candidates, keys, on, "left_anti")
    )


def _apply_bloom_filter(
    df: DataFrame, keys: DataFrame, on: tuple[ColumnLike, ...], how: str
) -> DataFrame:
    slot, mask = _bloom_slot_and_mask(*map(col, keys.columns))
    slot_col, word_col = _unused_names(df, 2)
    bloom_filter = keys.groupBy(slot.alias(slot_col)).agg(bit_or(mask).alias(word_col))
    slot, mask = _bloom_slot_and_mask(*map(col, on))
    missing_bits = mask.bitwiseAND(bitwise_not(word_col))
    return df.join(
        broadcast(bloom_filter), (slot == F.col(slot_col)) & (missing_bits == 0), how
    )


def _bloom_slot_and_mask(*key_cols: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return key_hash.bitwiseAND(SLOTS - 1), functools.reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def _join_on_keys(
    df: DataFrame, keys: DataFrame, on: tuple[ColumnLike, ...], how: str
) -> DataFrame:
    aliases = _unused_names(df, len(on))
    conditions = [
        col(key).eqNullSafe(F.col(alias))
        for key, alias in zip(on, aliases, strict=True)
    ]
    return df.join(
        keys.toDF(*aliases), functools.reduce(operator.and_, conditions), how
    )


def _unused_names(df: DataFrame, count: int) -> list[str]:
    prefix = "key".ljust(max(map(len, df.columns)), "_")
    return [f"{prefix}{index}" for index in range(count)]
