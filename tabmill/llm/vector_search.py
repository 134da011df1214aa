"""Exact nearest neighbour search by inner product, implemented as a block join of queries and candidates.

Each task multiplies the int8 codes of a block pair tile by tile. The quantisation error has a known bound, so only
pairs that could still be in a query's top k are rescored from the original vectors. The bound is guaranteed, so no
true neighbour is pruned. A per-query heap then merges the partial top-k lists from all candidate blocks.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, explode, forall, lit, pmod, sequence, size

from tabmill.arrow import to_matrix, to_vector
from tabmill.functions.columns import col
from tabmill.scratch import materialize, workspace
from tabmill.session import core_count, max_shuffle_partitions

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_RESCORE_BATCH_VALUES = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_BATCH_ROWS = 10_000


class QuantisedVectors(NamedTuple):
    """Vectors with their int8 ``codes`` and L2 ``norm``; ``error`` bounds their distance from ``scale * codes``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    norm: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, scores are double precision, and ties go to the smaller id. Self-matches are excluded, only
    vectors of the same dimension are compared, and all candidates are returned if there are fewer than ``k``. Rows are
    dropped if the id is null or the vector is null, empty, all zeros or contains a null or non-finite value. Ids are
    deduplicated, keeping the greatest vector. Other columns are ignored, and the result is empty if either input is.
    Each block holds about ``block_values`` vector elements.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    with workspace(spark) as store:
        queries, candidates = (
            store(_prepare_vectors(df, id_col, vector_col))
            for df in (queries, candidates)
        )
        query_blocks, candidate_blocks = _block_count(
            queries, block_values
        ), _block_count(candidates, block_values)
        candidate_blocks = max(
            candidate_blocks, math.ceil(core_count(spark) / query_blocks)
        )
        grid = _assign_and_replicate_blocks(
            queries, "row", query_blocks, "column", candidate_blocks
        ).withColumn("asks", lit(True))
        grid = grid.unionByName(
            _assign_and_replicate_blocks(
                candidates, "column", candidate_blocks, "row", query_blocks
            ).withColumn("asks", lit(False))
        )
        block_pairs = grid.repartition(
            max_shuffle_partitions(spark), "row", "column"
        ).groupBy("row", "column", "length")
        partial_top_k = block_pairs.applyInArrow(
            lambda pair: _search_block_pair(pair, k),
            "query long, ids array<long>, scores array<double>",
        )
        by_query = partial_top_k.repartition("query").sortWithinPartitions("query")
        schema = "query_id long, rank int, vec_id long, score double"
        return materialize(
            by_query.mapInArrow(lambda batches: _merge_top_k(batches, k), schema)
        )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
    """Quantise each vector to int8 by scaling its largest absolute value to 127 and rounding."""
    scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    scaled = vectors / scale[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norm = scale * np.linalg.norm(scaled, axis=1)
    error = scale * np.linalg.norm(scaled - codes, axis=1)
    return QuantisedVectors(
        ids, vectors, codes, scale, error + _ROUNDING_TOLERANCE * norm, norm
    )


def inner_product_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on every pairwise inner product without reading the original vectors."""
    # NumPy matmul is only fast for floats, so pick a float type that represents every sum of code products exactly.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = products * np.outer(queries.scale, candidates.scale)
    margin = np.outer(queries.error, candidates.norm) + np.outer(
        queries.norm + queries.error, candidates.error
    )
    return estimate - margin, estimate + margin


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", size("vector"))
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return math.ceil((vectors.agg(F.sum("length")).first()[0] or 1) / block_values)


def _assign_and_replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each vector's id to a block and replicate the vector for every block on the other side of the join."""
    replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
    return vectors.withColumns(
        {block_col: pmod(F.hash("id"), lit(num_blocks)), replica_col: replica_ids}
    )


def _iter_quantised_tiles(
    table: pa.Table, tile_size: int
) -> Iterator[QuantisedVectors]:
    for start in range(0, len(table), tile_size):
        tile = table.slice(start, tile_size)
        yield quantise(
            to_vector(tile["id"]), to_matrix(tile["vector"]).astype(np.float64)
        )


def _search_block_pair(pair: pa.Table, k: int) -> pa.Table:
    is_query = to_vector(pair["asks"])
    candidates = list(_iter_quantised_tiles(pair.filter(~is_query), _TILE_CANDIDATES))
    schema = pa.schema(
        {
            "query": pa.int64(),
            "ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
    )
    results = [
        _find_top_k(queries, candidates, k)
        for queries in _iter_quantised_tiles(pair.filter(is_query), _TILE_QUERIES)
    ]
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema=schema) for columns in results], schema
    )


def _find_top_k(
    queries: QuantisedVectors, tiles: list[QuantisedVectors], k: int
) -> list[pa.Array]:
    """Return the query ids, along with the ids and scores of each query's top ``k`` candidates in ``tiles``."""
    query_idx = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in tiles:
        lower, upper = inner_product_bounds(queries, tile)
        is_self_match = queries.ids[:, None] == tile.ids
        if len(tile.ids) >= k and np.isneginf(thresholds).any():
            thresholds = np.fmax(
                thresholds,
                np.partition(np.where(is_self_match, -np.inf, lower), -k, axis=1)[
                    :, -k
                ],
            )
        row_idx, col_idx = np.nonzero(~((upper < thresholds[:, None]) | is_self_match))
        query_idx = np.append(query_idx, row_idx)
        ids = np.append(ids, tile.ids[col_idx])
        scores = np.append(
            scores, _exact_scores(queries.vectors, tile.vectors, row_idx, col_idx)
        )

        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == k - 1]
        top_k_idx = order[ranks < k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_k_idx]
        ids = ids[top_k_idx]
        scores = scores[top_k_idx]
    offsets = np.searchsorted(query_idx, np.arange(len(thresholds) + 1)).astype(
        np.int32
    )
    return [
        pa.array(queries.ids),
        pa.ListArray.from_arrays(offsets, ids),
        pa.ListArray.from_arrays(offsets, scores),
    ]


def _exact_scores(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products with a fixed summation order, so identical vectors tie exactly regardless of position."""
    scores = np.empty(len(left_idx))
    batch_size = max(_RESCORE_BATCH_VALUES // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores[batch_slice] = (
            left[left_idx[batch_slice]] * right[right_idx[batch_slice]]
        ).sum(axis=1)
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial top-k lists by streaming them through a heap of size ``k``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    results = []
    for query_id, group in itertools.groupby(rows, lambda row: row["query"]):
        entries = (
            (-score, id_)
            for row in group
            for score, id_ in zip(row["scores"], row["ids"], strict=True)
        )
        results += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(heapq.nsmallest(k, entries), 1)
        ]
        if len(results) >= _RESULT_BATCH_ROWS:
            yield pa.record_batch(
                list(zip(*results, strict=True)), schema=_RESULT_SCHEMA
            )
            results = []
    if results:
        yield pa.record_batch(list(zip(*results, strict=True)), schema=_RESULT_SCHEMA)
