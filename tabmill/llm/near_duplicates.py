"""Near-duplicate document clustering with HyperMinHash, verified by exact Jaccard similarity of shingle sets.

1. Sketch every text once, and deduplicate documents with identical shingle sets.
2. Bucket similar documents by locality-sensitive hashing (LSH) on bands of registers. Each bucket's most central member
   is its hub. Buckets with the same hub form one candidate group, so a text is not shuffled once per band.
3. Split each group into blocks of bounded size. A task takes one block and the hub, estimates similarities from the
   registers, verifies candidate pairs on the full sets, and returns one cluster label per document, never pairs.
4. In multi-block groups, members of the hub's cluster need no further comparison with each other, so a large cluster
   takes linear work. Members with too many unique shingles to match anything, such as pages that share only a template,
   are pruned. The others are compared with the rest of the group one tile (pair of blocks) at a time, with no cap.

Every summary of identical sets, a bucket or a candidate group includes a row count, used to salt skewed join keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tabmill.arrow import to_vector
from tabmill.functions.columns import col
from tabmill.llm import hyperminhash, sieve
from tabmill.llm.components import connected_components
from tabmill.llm.words import segment_sums, batch_slices, spans, starts
from tabmill.operators.joins import join_with_known_sizes
from tabmill.scratch import Store, materialize, workspace
from tabmill.session import ensure_min_parallelism

# Every document counts as at least this many shingles when sizing blocks, which bounds the documents per block.
_MIN_DOC_LOAD = 512
_LINKABLE_FILTER = "size > 0 and id is not null"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and block sizing for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles. Banding, or the
    estimate, misses a pair exactly at the threshold with probability about ``miss_rate``; closer pairs far less often.
    ``block_shingles`` is the block size, and a task holds two blocks. It does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 3e-6
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, and the threshold and miss rate must lie between 0 and 1."
            )


def find_duplicate_clusters(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Clusters are connected components, and ``kept`` marks the document with the smallest id in each. Null or wordless
    texts have no shingles and match nothing. Rows with a null id also match nothing and are kept with a null component.
    Rows sharing an id count as copies of one document and each get a result. Texts are never truncated, and other
    columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).cast("string").alias("text")
    )
    with workspace(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, likeness))
        unique_sets = store(_deduplicate_sets(sketches))
        groups = store(_build_candidate_groups(unique_sets, likeness, store))
        profiles = store(
            _get_candidate_profiles(texts, unique_sets, groups.select("id"))
        )
        components = connected_components(
            _find_duplicate_links(groups, profiles, likeness, store), store
        )

        labelled = unique_sets.join(
            components, unique_sets.id == components.node, "left"
        ).filter("copies > 1 or node is not null")
        labels = store(
            labelled.select(
                "digest", coalesce("component", "id").alias("component"), "copies"
            )
        )
        clusters = join_with_known_sizes(
            sketches.filter(_LINKABLE_FILTER).drop("registers"),
            labels,
            ["digest"],
            "copies",
        )
        clusters = clusters.select(
            "id", "size", coalesce("component", "id").alias("component")
        )
        clusters = clusters.union(
            sketches.filter(f"not ({_LINKABLE_FILTER})").select("id", "size", "id")
        )
        clusters = materialize(clusters).withColumn(
            "kept", F.col("id").eqNullSafe(F.col("component"))
        )
    return clusters.toDF(id_col, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` whose id ``find_duplicate_clusters`` marks as ``kept``, preserving all columns."""
    clusters = find_duplicate_clusters(docs, likeness, id_col, text_col).toDF(
        "id", "size", "component", "kept"
    )
    return sieve.exact_anti_join(
        docs, clusters.filter("not kept").select("id"), col(id_col).cast("long")
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingle_sets in _iter_shingle_sets(batches, likeness):
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "registers": [
                        registers.tobytes()
                        for registers in hyperminhash.sketch(shingle_sets)
                    ],
                }
            )

    return ensure_min_parallelism(texts).mapInArrow(
        sketch_batches, "id long, size long, digest binary, registers binary"
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in filter(len, batches):
        for batch_slice in batch_slices(batch["text"]):
            yield batch[batch_slice], hyperminhash.shingle_sets(
                batch["text"][batch_slice], likeness.shingle_words
            )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "registers")]
    linkable = sketches.filter(_LINKABLE_FILTER)
    return linkable.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *first_values
    )


def _build_candidate_groups(
    unique_sets: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return (``hub``, ``id``, ``size``) rows such that any two sets sharing an LSH band share at least one group."""
    band_width = hyperminhash.band_width(likeness.threshold, likeness.miss_rate)
    band_bytes = band_width * hyperminhash.REGISTER_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(hyperminhash.BUCKETS // band_width - 1)))
    bucket = xxhash64(
        "band", substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = unique_sets.withColumn("band", band).select(
        bucket.alias("bucket"), "id", "size"
    )

    shared_buckets = store(
        bands.groupBy("bucket").agg((count("*") - 1).alias("peers")).filter("peers > 0")
    )
    filtered_bands = sieve.bloom_semi_join(
        bands, shared_buckets.select("bucket"), "bucket"
    )
    members = store(
        join_with_known_sizes(
            filtered_bands, shared_buckets, ["bucket"], "peers", "inner"
        )
    )
    hub_scores = members.groupBy("id").agg((-F.sum("peers")).alias("remoteness"))
    hubs = _summarise_groups(
        members.join(hub_scores, "id"),
        "bucket",
        F.min(struct("remoteness", "id")).id.alias("hub"),
    )
    return (
        _join_group_summary(members, store(hubs), "bucket")
        .groupBy("hub", "id")
        .agg(F.max("size").alias("size"))
    )


def _summarise_groups(
    members: DataFrame, group_col: str, *aggregations: Column
) -> DataFrame:
    return members.groupBy(group_col).agg(count("*").alias("heads"), *aggregations)


def _join_group_summary(
    members: DataFrame, summaries: DataFrame, group_col: str
) -> DataFrame:
    """Inner-join members with their group's aggregates."""
    return join_with_known_sizes(
        members, summaries, [group_col], "heads", "inner"
    ).drop("heads")


def _get_candidate_profiles(
    texts: DataFrame, unique_sets: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the registers and text of only the documents that belong to a candidate group."""
    filtered = [
        sieve.listed(table, ids, "id")
        for table in (texts, unique_sets.select("id", "registers"))
    ]
    combined = filtered[0].unionByName(filtered[1], allowMissingColumns=True)
    return combined.groupBy("id").agg(
        F.max("registers").alias("registers"), F.max("text").alias("text")
    )


def _find_duplicate_links(
    groups: DataFrame, profiles: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return verified edges that span every cluster in every candidate group."""
    block_counts = store(
        _summarise_groups(
            groups, "hub", _block_count(lit(True), likeness).alias("blocks")
        )
    )
    own_block = array(pmod(xxhash64("id"), "blocks"))
    tiles = when(
        F.col("id") == F.col("hub"), sequence(lit(0), F.col("blocks") - 1)
    ).otherwise(own_block)
    assignment_cols = {"tile": explode(tiles), "label": F.col("id"), "side": lit(0)}
    assignments = _join_group_summary(groups, block_counts, "hub").withColumns(
        assignment_cols
    )
    block_labels = store(_merge_clusters(assignments, profiles, likeness))

    multi_block_groups = block_counts.filter("blocks > 1").drop("blocks")
    if multi_block_groups.isEmpty():
        return block_labels.select("id", "label")
    unresolved_groups = store(
        block_labels.filter("not with_hub")
        .select("hub")
        .distinct()
        .join(multi_block_groups, "hub")
    )
    members = store(
        _join_group_summary(block_labels.filter("id != hub"), unresolved_groups, "hub")
    )
    members = store(_prune_candidates(members, profiles, likeness, store))
    cross_block_labels = _merge_clusters(
        _seats_across_blocks(members, likeness, store), profiles, likeness
    )
    return block_labels.select("id", "label").union(
        store(cross_block_labels.filter("merged").select("id", "label").distinct())
    )


def _block_count(condition: Column, likeness: SimilarityConfig) -> Column:
    load = least(greatest("size", lit(_MIN_DOC_LOAD)), lit(likeness.block_shingles))
    return ceil(F.sum(when(condition, load).otherwise(0)) / likeness.block_shingles)


def _prune_candidates(
    members: DataFrame, profiles: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Drop members that share too few shingles with their group to reach the threshold with any other member."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingle_sets in _iter_shingle_sets(batches, likeness):
            values = pa.array(
                [values.view(np.int64) for values in shingle_sets], pa.list_(pa.int64())
            )
            yield rows.select(["hub", "id"]).append_column("shingles", values)

    texts = members.join(profiles, "id").select("hub", "id", "text")
    doc_shingles = texts.mapInArrow(
        extract_shingles, "hub long, id long, shingles array<long>"
    )
    doc_shingles = doc_shingles.select(
        "hub", "id", explode("shingles").alias("shingle")
    )
    doc_frequencies = doc_shingles.groupBy("hub", "shingle").agg(
        count("*").alias("holders"), F.min("id").alias("id")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("hub", "id")
        .agg(count("*").alias("private"))
    )
    min_sizes = store(
        _summarise_groups(members, "hub", F.min("size").alias("smallest"))
    )

    max_intersection = F.col("size") - coalesce("private", lit(0))
    min_union = F.col("size") + greatest(F.col("smallest") - max_intersection, lit(0))
    member_stats = _join_group_summary(
        members.join(unique_counts, ["hub", "id"], "left"), min_sizes, "hub"
    )
    return member_stats.filter(
        _meets_threshold(max_intersection, min_union, likeness)
    ).select(*members.columns)


def _seats_across_blocks(
    members: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign members to tiles, pairing each block outside the hub's cluster with itself and every later block."""
    outside_hub = ~F.col("with_hub")
    count_exprs = _block_count(outside_hub, likeness).alias("outer"), _block_count(
        ~outside_hub, likeness
    ).alias("inner")
    block_counts = store(
        _summarise_groups(members, "hub", *count_exprs).filter("outer > 0")
    )
    outer_blocks = F.col("outer")
    total_blocks = F.col("outer") + F.col("inner")
    id_hash = xxhash64("id")
    block = when(outside_hub, pmod(id_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(id_hash, "inner")
    )
    assignments = _join_group_summary(members, block_counts, "hub").withColumn(
        "block", block
    )
    assignments = assignments.withColumn(
        "other",
        explode(
            sequence(
                lit(0), when(outside_hub, total_blocks).otherwise(outer_blocks) - 1
            )
        ),
    )
    return assignments.withColumns(
        {
            "tile": least("block", "other") * total_blocks + greatest("block", "other"),
            "side": (F.col("block") > F.col("other")).cast("int"),
            "label": when(outside_hub, F.col("label")).otherwise(F.col("hub")),
        }
    )


def _merge_clusters(
    assignments: DataFrame, profiles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Merge the labels of matching documents per tile, comparing side 0 with side 1, or itself if side 1 is empty."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        old_labels = to_vector(tile["label"])
        is_hub = to_vector(tile["id"]) == to_vector(tile["hub"])
        new_labels = _merge_verified_pairs(
            tile["text"].combine_chunks(),
            _find_candidate_pairs(tile, likeness),
            old_labels,
            likeness,
        )
        results = {
            "label": new_labels,
            "with_hub": np.isin(new_labels, new_labels[is_hub]),
            "merged": np.isin(new_labels, new_labels[new_labels != old_labels]),
        }
        return pa.table({name: tile[name] for name in ("hub", "id", "size")} | results)

    tiles = (
        assignments.select("hub", "tile", "side", "id", "size", "label")
        .join(profiles, "id")
        .groupBy("hub", "tile")
    )
    return tiles.applyInArrow(
        merge_tile,
        "hub long, id long, size long, label long, with_hub boolean, merged boolean",
    )


def _find_candidate_pairs(tile: pa.Table, likeness: SimilarityConfig) -> np.ndarray:
    """Return an upper-triangular mask of the pairs that may reach the threshold according to their sketches."""
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), hyperminhash.REGISTER_DTYPE
    ).reshape(len(tile), -1)
    sizes = to_vector(tile["size"])
    num_left_rows = np.count_nonzero(to_vector(tile["side"]) == 0)
    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    for row in range(min(num_left_rows, len(tile) - 1)):
        others = slice(num_left_rows if num_left_rows < len(tile) else row + 1, None)
        estimates, used_registers = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        candidate_mask[row, others] = hyperminhash.may_reach_threshold(
            estimates, used_registers, likeness.threshold, likeness.miss_rate
        )
    return candidate_mask


def _merge_verified_pairs(
    texts: pa.Array,
    candidate_mask: np.ndarray,
    labels: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Return the labels after merging candidate pairs whose exact Jaccard similarity meets the threshold."""
    has_candidate = candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
    if not has_candidate.any():
        return labels
    shingle_sets = hyperminhash.shingle_sets(
        texts.filter(has_candidate), likeness.shingle_words
    )
    sizes = np.zeros(len(texts), np.int64)
    sizes[has_candidate] = [len(shingles) for shingles in shingle_sets]
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = starts(sizes)
    last_seen_row = np.full(len(distinct_shingles), -1)
    labels = labels.copy()
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        others = np.flatnonzero(candidate_mask[row] & (labels != labels[row]))
        last_seen_row[shingle_ids[offsets[row] : offsets[row] + sizes[row]]] = row
        intersection = segment_sums(
            last_seen_row[shingle_ids[spans(offsets[others], sizes[others])]] == row,
            sizes[others],
        )
        matched_labels = labels[
            [
                row,
                *others[
                    _meets_threshold(
                        intersection,
                        sizes[row] + sizes[others] - intersection,
                        likeness,
                    )
                ],
            ]
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def _meets_threshold(
    intersection: Column | np.ndarray,
    union: Column | np.ndarray,
    likeness: SimilarityConfig,
) -> Column | np.ndarray:
    """Check the Jaccard threshold with integer arithmetic, so that a pair exactly at the threshold matches."""
    threshold = Fraction(likeness.threshold).limit_denominator(1_000_000)
    return intersection * threshold.denominator >= union * threshold.numerator
