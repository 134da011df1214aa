"""Assign records to shards of near-equal byte size, using split points from size-weighted key samples.

A record's key is a hash of its text followed by a hash of its id. This shuffles records across shards and keeps
duplicate texts adjacent, while still allowing a large duplicate group to be split. The key space starts as one range.
Each iteration samples the oversized ranges, splits them at the sample quantiles and computes exact range statistics.
A shard is a sequence of consecutive ranges, and slots are numbered per range, so no task has to hold a whole shard.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
)

from tabmill.arrow import to_vector
from tabmill.functions.columns import ColumnLike, col
from tabmill.functions.draws import shuffle_key, uniform
from tabmill.llm.columns import restore_columns, stash_columns
from tabmill.llm.words import starts
from tabmill.scratch import materialized

_RECORD_OVERHEAD = 16
_ID_BITS = 22
_PIECES_PER_BOUNDARY, _SAMPLES_PER_PIECE = 16, 8
# Soft limit on the range count, to bound collect and broadcast sizes. Ranges may exceed ``range_bytes`` to meet it.
_MAX_RANGES = 1 << 17


class _KeyRanges(NamedTuple):
    """Statistics for the sorted, non-empty key ranges: min and max key, row count, total bytes and max record size."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    largest: np.ndarray


def record_size(text: ColumnLike) -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus a fixed per-record overhead."""
    return coalesce(octet_length(col(text)), lit(0)).cast("long") + _RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    tolerance: float = 0.01,
    group_tolerance: float = 0.1,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each record's ``size``, zero-based ``shard``, and contiguous zero-based ``slot`` within that shard.

    Shard sizes deviate from the mean by at most the fraction ``tolerance``, unless a large record or a group of
    duplicate texts spans a boundary. A duplicate group is split only if it exceeds both ``group_tolerance`` of a shard
    and twice the largest record, or if it exceeds ``range_bytes``, the amount one task sorts at a time.

    Null and empty texts count only the overhead, and null ids are treated like any other id. Rows with the same id and
    text get adjacent slots in one shard. With few or very long records some shards may be empty, and empty input
    returns no rows. Input columns are preserved unless an output column overwrites them. Results are deterministic
    regardless of input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = col(text_col).cast("string")
    group_prefix = shiftleft(
        shiftrightunsigned(shuffle_key(seed, text), _ID_BITS + 2), _ID_BITS
    )
    key = group_prefix + shiftrightunsigned(shuffle_key(seed, id_col), 64 - _ID_BITS)
    records = stash_columns(docs, id=col(id_col), key=key, size=record_size(text))

    with materialized(records.select("key", "size")) as keys:
        ranges = _compute_range_stats(keys, np.zeros(1, np.int64))
        for iteration in itertools.count():
            split_counts = _compute_split_counts(
                ranges, num_shards, tolerance, group_tolerance, range_bytes
            )
            if not split_counts.any():
                break
            ranges = _compute_range_stats(
                keys,
                np.union1d(
                    ranges.low,
                    _sample_split_points(
                        keys, ranges, split_counts, f"{seed}/{iteration}"
                    ),
                ),
            )

    midpoints = starts(ranges.size) + ranges.size / 2
    shard_ids = np.minimum(
        midpoints / max(ranges.size.sum(), 1) * num_shards, num_shards - 1
    ).astype(np.int64)
    row_offsets = starts(ranges.rows)
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    sharded = records.withColumns(
        {
            "shard": _lookup_range_value(ranges.low, shard_ids),
            "first_slot": _lookup_range_value(ranges.low, first_slot),
        }
    )
    row_index = (
        row_number().over(
            Window.partitionBy("shard", "first_slot").orderBy("key", "id", "size")
        )
        - 1
    )
    sharded = sharded.withColumn("slot", F.col("first_slot") + row_index).withColumn(
        "shard", F.col("shard").cast("int")
    )
    return restore_columns(sharded, docs, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _lookup_range_value(lower_bounds: np.ndarray, values: np.ndarray) -> Column:
    """Look up the value for the range that contains each row's key."""

    def lookup(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(lower_bounds, to_vector(keys), "right") - 1]
        )

    return arrow_udf(lookup, "double" if values.dtype.kind == "f" else "long")("key")


def _compute_range_stats(keys: DataFrame, split_points: np.ndarray) -> _KeyRanges:
    stats = keys.groupBy(
        _lookup_range_value(split_points, split_points).alias("cut")
    ).agg(F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size"))
    return _KeyRanges(*map(to_vector, stats.toArrow().sort_by("cut").columns[1:]))


def _is_single_group(ranges: _KeyRanges) -> np.ndarray:
    return ranges.low >> _ID_BITS == ranges.high >> _ID_BITS


def _compute_split_counts(
    ranges: _KeyRanges,
    num_shards: int,
    tolerance: float,
    group_tolerance: float,
    range_bytes: int,
) -> np.ndarray:
    """Return each range's split count: 0 unless it is too large for a task or exceeds tolerance at a shard boundary."""
    total_bytes = max(ranges.size.sum(), 1)
    shard_bytes = total_bytes / num_shards
    range_bytes = max(range_bytes, total_bytes / _MAX_RANGES)
    boundaries = np.arange(1, num_shards) * shard_bytes
    start = starts(ranges.size)
    end = np.cumsum(ranges.size)
    crossings = np.searchsorted(boundaries, end, "left") - np.searchsorted(
        boundaries, start, "right"
    )
    group_limit = max(group_tolerance * shard_bytes, 2 * ranges.largest.max(initial=0))
    exceeds_tolerance = ranges.size > np.where(
        _is_single_group(ranges), group_limit, tolerance * shard_bytes
    )
    task_splits = np.where(
        ranges.size > range_bytes, np.ceil(2 * ranges.size / range_bytes), 0
    ).astype(np.int64)
    return np.maximum(
        exceeds_tolerance * crossings * _PIECES_PER_BOUNDARY, task_splits
    ) * (ranges.low < ranges.high)


def _sample_split_points(
    keys: DataFrame, ranges: _KeyRanges, split_counts: np.ndarray, seed: str
) -> np.ndarray:
    """Return split points on both sides of each size-weighted sample quantile, keeping groups intact if possible."""
    sample_prob = F.col("size") * _lookup_range_value(
        ranges.low, split_counts * _SAMPLES_PER_PIECE / ranges.size
    )
    sample = to_vector(
        keys.filter(uniform(seed, "key") < sample_prob)
        .select("key")
        .distinct()
        .toArrow()["key"]
    )
    # Always include the range's max key so that every oversized range is split at least once.
    sample = np.union1d(sample, ranges.high[split_counts > 0])
    start = np.searchsorted(sample, ranges.low, "left")
    end = np.searchsorted(sample, ranges.high, "right")
    step = np.where(_is_single_group(ranges), 1, 1 << _ID_BITS)
    split_points = []
    for index in np.flatnonzero(split_counts):
        quantiles = sample[
            np.linspace(
                start[index], end[index], split_counts[index], endpoint=False
            ).astype(np.int64)
        ]
        lower_bounds = quantiles - quantiles % step[index]
        split_points += [lower_bounds, lower_bounds + step[index]]
    return np.concatenate(split_points)
