"""Weighted source mixing by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated up to ``max_epochs`` times, and the resulting
stream is split into blocks. Output slots (``seats``, in apportionment terms) are allocated to sources by highest
quotient, shard by shard, so every shard has integer quotas and is itself well mixed. A seeded permutation then assigns
a source's blocks to its slots, exhausting one epoch before starting the next. Only the last block of a stream can be
partial, and it is assigned to the source's last possible slot.
"""

import itertools
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from tabmill.functions.columns import ColumnLike, col
from tabmill.functions.draws import shuffle_key
from tabmill.llm.columns import restore_columns, stash_columns
from tabmill.scratch import materialize
from tabmill.sources.tables import literal_table

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Each source is split into this many independently sorted buckets, so that no task sorts a whole source.
_NUM_BUCKETS = 4096
_MIN_BLOCKS_PER_SOURCE = 512
# The plan holds one quota per source and shard, and is broadcast. Larger plans are rejected rather than truncated.
_MAX_QUOTAS = 1 << 22
_PLAN_SCHEMA = (
    "planned string, source_size long, target double, block long, blocks long, lap long, stride long, shift long, "
    "seats array<long>"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function that takes the sources, in code
    point order with null last, and returns their weights. The target size is ``budget`` times the corpus word count.
    Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed by weight. A block
    has ``block_words`` words, or fewer if the mix would otherwise have under 512 blocks per source. A source with a
    positive target contributes at least one block, and one whose target is its cap contributes exactly that many words.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shards: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(
                "The budget cannot be negative; epochs, block size and shards must be at least 1."
            )


def word_count(text: ColumnLike) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(col(text).cast("string"), lit(r"\S+")), lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and source ``target``, ``taken`` and ``spans``.

    ``spans`` lists the document's selected ranges: ``words`` words from word offset ``start``, in the block assigned to
    the source's slot ``seat`` in ``shard``. ``taken`` is their total word count, including repeats.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never selected; long texts
    span multiple blocks. Null and duplicate ids are allowed, and every row counts as a document. Quotient ties go to
    the earlier source. Input columns are preserved unless a result column replaces them. Empty input returns no rows.
    """
    sort_key = shuffle_key(config.seed, id_col, text_col)
    sized_docs = stash_columns(
        docs,
        source=col(source_col).cast("string"),
        size=word_count(text_col),
        draw=sort_key,
        lane=pmod(sort_key, _NUM_BUCKETS),
    )
    buckets = materialize(
        sized_docs.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    )
    plan = _build_source_plan(
        docs.sparkSession, _source_sizes(buckets, config.shards), config
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("lane", struct("source", "lane"))

    buckets = with_join_key(
        buckets.withColumn("lane_start", _words_before("source", "lane"))
    ).select("lane", "lane_start")
    offset = F.col("lane_start") + _words_before("lane", "draw", "size")
    doc_offsets = (
        with_join_key(sized_docs).join(buckets, "lane").withColumn("offset", offset)
    )
    doc_offsets = doc_offsets.join(
        broadcast(plan), F.col("source").eqNullSafe(F.col("planned"))
    )
    selected_words = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.words
    )
    mixed = doc_offsets.withColumn(
        "spans", _selected_spans(config.max_epochs)
    ).withColumn("taken", selected_words)
    return restore_columns(
        mixed, docs, "size", "source_size", "target", "taken", "spans"
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mix as whole documents, emitting each row once for every selected block in which it starts."""
    stashed_docs = stash_columns(
        docs, doc_id=col(id_col), text=col(text_col), source=col(source_col)
    )
    start_spans = explode(F.filter("spans", lambda span: span.start == 0))
    return restore_columns(
        plan_mix(stashed_docs, config).withColumn("beginning", start_spans), docs
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], is_active = caps[over_cap], is_active & ~over_cap
    return shares


def apportion_sainte_lague(
    weights: np.ndarray, total_slots: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total_slots`` by highest quotient (weight / 1, 3, 5, ...), subject to ``caps``.

    Ties go to the earlier entry. Bisection finds the cutoff quotient, so runtime does not grow with the slot count.
    """
    caps = np.where(weights > 0, caps, 0)
    if total_slots >= caps.sum():
        return caps

    def allocate(inverse_quotient: float) -> np.ndarray:
        return np.minimum(np.floor((weights * inverse_quotient + 1) / 2), caps).astype(
            np.int64
        )

    low = 0.0
    high = float(np.max((2 * caps[weights > 0] + 1) / weights[weights > 0]))
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if allocate(middle).sum() <= total_slots else (low, middle)
        )
    allocation = allocate(low)
    allocation[
        np.flatnonzero(allocate(high) > allocation)[: total_slots - allocation.sum()]
    ] += 1
    return allocation


def _words_before(partition_col: str, *order_cols: str) -> Column:
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(running_window) - F.col("size")


def _source_sizes(buckets: DataFrame, shards: int) -> dict[str | None, int]:
    max_sources = _MAX_QUOTAS // shards
    totals = buckets.groupBy("source").agg(F.sum("size")).take(max_sources + 1)
    if len(totals) > max_sources:
        raise ValueError(
            f"A mix of {shards} shards can have {max_sources} sources; group the sources or use fewer shards."
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _allocate_source_blocks(
    targets: np.ndarray, stream_sizes: np.ndarray, block_size: int
) -> np.ndarray:
    """Allocate blocks per source: all of them if its target covers its stream, and at least one if it is positive."""
    caps = -(-stream_sizes // block_size)
    fully_used = targets >= stream_sizes
    weights = np.where(fully_used, 0.0, targets)
    return np.where(
        fully_used,
        caps,
        np.maximum(
            apportion_sainte_lague(weights, round(weights.sum() / block_size), caps),
            weights > 0,
        ),
    )


def _build_source_plan(
    spark: SparkSession, source_sizes: dict[str | None, int], config: MixConfig
) -> DataFrame:
    """Build the plan, with one row per source. ``seats`` holds the cumulative sum of its per-shard block quotas."""
    sources = list(source_sizes)
    sizes = np.array(list(source_sizes.values()), np.int64)
    raw_weights = (
        config.weights(sources)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in sources]
    )
    weights = np.array(raw_weights, float)
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Weights must be finite and cannot be negative.")
    stream_sizes = config.max_epochs * sizes
    targets = allocate_capped_shares(config.budget * sizes.sum(), weights, stream_sizes)
    total_words = round(targets.sum())
    block_size = min(
        max(total_words // (max(len(sources), 1) * _MIN_BLOCKS_PER_SOURCE), 1),
        config.block_words,
    )
    allocation = _allocate_source_blocks(targets, stream_sizes, block_size)
    full_blocks = stream_sizes // block_size
    total_slots = int(allocation.sum())
    slots = np.array(
        [
            apportion_sainte_lague(
                targets, total_slots * end // config.shards, allocation
            )
            for end in range(1, config.shards + 1)
        ]
    )

    rows = []
    for source, size, target, num_blocks, source_slots in zip(
        sources, sizes.tolist(), targets, full_blocks.tolist(), slots.T, strict=True
    ):
        epoch_blocks, rng = max(math.ceil(size / block_size), 1), random.Random(
            f"{config.seed}/{source!r}"
        )
        strides = itertools.count(rng.randrange(1, 1 << 20))
        stride = next(
            stride
            for stride in strides
            if math.gcd(stride, epoch_blocks * (num_blocks % epoch_blocks or 1)) == 1
        )
        rows.append(
            (
                source,
                size,
                target,
                block_size,
                num_blocks,
                epoch_blocks,
                stride,
                rng.randrange(epoch_blocks),
                source_slots.tolist(),
            )
        )
    return literal_table(spark, rows, _PLAN_SCHEMA)


def _selected_spans(max_epochs: int) -> Column:
    """Return the spans of a document that fall in selected blocks, across all epochs of its source."""
    size = F.col("size")
    block_size = F.col("block")
    epoch_blocks = F.col("lap")
    slots = F.col("seats")

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = F.col("offset") + epoch * F.col("source_size")

        def build_span(block_id: Column) -> Column:
            epoch_start = block_id - block_id % epoch_blocks
            permuted_index = (
                block_id % epoch_blocks * F.col("stride") + F.col("shift")
            ) % least(epoch_blocks, F.col("blocks") - epoch_start)
            start = greatest(block_id * block_size - doc_start, lit(0))
            end = least((block_id + 1) * block_size - doc_start, size)
            slot = when(
                block_id < F.col("blocks"), epoch_start + permuted_index
            ).otherwise(block_id)
            return struct(
                start.alias("start"), (end - start).alias("words"), slot.alias("seat")
            )

        block_ids = sequence(
            call_function("div", doc_start, block_size),
            call_function("div", doc_start + size - 1, block_size),
        )
        return transform(F.filter(block_ids, lambda _: size > 0), build_span)

    def with_shard(span: Column) -> Column:
        return span.withField(
            "shard", F.size(F.filter(slots, lambda shard_end: shard_end <= span.seat))
        )

    all_spans = flatten(
        transform(sequence(lit(0), lit(max_epochs - 1)), build_epoch_spans)
    )
    return transform(
        F.filter(all_spans, lambda span: span.seat < element_at(slots, -1)), with_shard
    )
