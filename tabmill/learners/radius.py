"""Per-class counts of the labelled points within a radius of each query, without materialising the pairs.

Duplicate points are aggregated first, and the space is partitioned into cells. A cell that lies entirely within a
query's radius contributes its precomputed counts. A query is shuffled only to the cells that its radius boundary
intersects, and only those cells are searched.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if

from tabmill.arrow import to_lists, to_matrix
from tabmill.learners import neighbours
from tabmill.operators.joins import apply_to_cogroups
from tabmill.scratch import materialize

_DISTANCE_BATCH_SIZE = 1_000_000


def count_within_radius(
    examples: DataFrame,
    queries: DataFrame,
    classes: Sequence[float],
    radius: float,
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Return, for each query ``key``, the per-class ``counts`` of examples within ``radius`` (inclusive)."""
    if radius < 0:
        raise ValueError("A radius cannot be negative.")
    radius_sq = radius * radius
    class_totals = array(*[F.sum(col("counts")[i]) for i in range(len(classes))])
    points = examples.groupBy(
        col("features").cast("array<double>").alias("features")
    ).agg(
        F.min("key").alias("key"),
        array(*[count_if(col("label") == label) for label in classes]).alias("counts"),
    )
    space = neighbours.Space.around(materialize(points), 1, rows_per_task)
    boxes = space.boxes
    coords = [col("features")[axis] for axis in range(space.width)]
    cell_stats = space.points.groupBy("cell").agg(
        array(*map(F.min, coords)), array(*map(F.max, coords)), class_totals
    )
    cell_stats = {cell: stats for cell, *stats in cell_stats.collect()}

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            interior_counts = np.zeros((len(batch), len(classes)), np.int64)
            for cell, rows, _ in boxes.within(vectors, np.full(len(batch), radius_sq)):
                if cell not in cell_stats:
                    continue
                lower, upper, counts = cell_stats[cell]
                contained = (
                    _squared_norms(
                        np.maximum(vectors[rows] - lower, upper - vectors[rows])
                    )
                    <= radius_sq
                )
                intersects = (
                    _squared_norms(vectors[rows] - np.clip(vectors[rows], lower, upper))
                    <= radius_sq
                )
                interior_counts[rows[contained]] += counts
                cell_queries = batch.take(rows[intersects & ~contained])
                yield _build_routed_batch(
                    cell_queries, cell, np.zeros((len(cell_queries), 0), np.int64)
                )
            yield _build_routed_batch(batch, -1, interior_counts)

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        centres = to_matrix(cell_queries["features"])
        vectors = to_matrix(cell_points["features"])
        counts = to_matrix(cell_points["counts"])
        chunks = np.array_split(
            centres, len(centres) * vectors.size // _DISTANCE_BATCH_SIZE + 1
        )
        totals = np.concatenate(
            [
                (_squared_norms(chunk[:, None] - vectors) <= radius_sq) @ counts
                for chunk in chunks
            ]
        )
        return pa.table({"key": cell_queries["key"], "counts": to_lists(totals)})

    schema = "key long, features array<double>, cell long, counts array<long>"
    routed = materialize(
        neighbours.as_queries(queries).mapInArrow(route_queries, schema)
    )
    boundary = routed.filter("cell >= 0").drop("counts")
    interior = routed.filter("cell < 0").select("key", "counts")
    boundary_counts = apply_to_cogroups(
        boundary,
        space.points,
        ["cell"],
        search_cell,
        "key long, counts array<long>",
        rows_per_task,
    )
    return (
        interior.union(boundary_counts).groupBy("key").agg(class_totals.alias("counts"))
    )


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    """Return squared L2 norms, summed in a fixed order so a cell's bounds hold for its points despite rounding."""
    return sum(np.square(offsets[..., axis]) for axis in range(offsets.shape[-1]))


def _build_routed_batch(
    queries: pa.RecordBatch, cell: int, counts: np.ndarray
) -> pa.RecordBatch:
    with_cell = queries.append_column("cell", pa.array(np.full(len(queries), cell)))
    return with_cell.append_column("counts", to_lists(counts))
