"""Data-parallel aggregation: each task reduces its partition to a few arrays, and Spark sums the results.

Only the model-sized sums are collected to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, lit, spark_partition_id

from tabmill.arrow import to_matrix, to_vector
from tabmill.session import core_count, estimate_shuffle_partitions

Shard = dict[str, np.ndarray]
Arrays = Sequence[np.ndarray]

_PARTIAL_SUM_SCHEMA = "source int, arrays binary"
_FAN_IN = 16
# Training runs hundreds of passes, so partial sums are collected only if their combined size is within this limit.
_MAX_COLLECTED_CELLS = 100_000
_CELLS_PER_SHARD = 4_000_000
_SHARDS_PER_BUNDLE = 24


class Shards:
    """Training rows hash-partitioned into ``n_shards`` cached shards, each a dictionary of NumPy columns.

    Shard assignment and row order depend only on the unique ``key``, so results are reproducible across clusters and
    a lost shard is recomputed exactly. ``to_shard`` converts a shard's rows, which it receives sorted by key.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_shards: int,
        to_shard: Callable[[pa.RecordBatch], Shard],
    ):
        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                yield pack_shard(to_shard(pa.concat_batches(batches).sort_by("key")))

        self.count = n_shards
        self.table = self._laid_out(
            rows.repartition(n_shards, "key").mapInArrow(build_shard, "shard binary")
        ).persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.table.unpersist()

    def sum(
        self, reducer: Callable[[Shard], Arrays], cells: int = 1
    ) -> list[np.ndarray]:
        """Apply ``reducer`` to each shard and sum the results element-wise; see ``sum_over_partitions``."""
        return sum_over_partitions(
            self.table,
            lambda batches: map(reducer, unpack_shards(batches)),
            cells,
            self.count,
        )

    def map(
        self, mapper: Callable[[Shard], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``mapper`` to each shard and return the resulting rows."""
        return map_shards(self.table, mapper, schema)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df


class BundledShards(Shards):
    """Caches several shards per partition, for hundreds of short passes where task launch overhead would dominate.

    Sums use double precision, so bundling does not affect single-precision results.
    """

    def sum(
        self, reducer: Callable[[Shard], Arrays], cells: int = 1
    ) -> list[np.ndarray]:
        def reduce_as_float64(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            return (
                [np.asarray(array, float) for array in reducer(shard)]
                for shard in unpack_shards(batches)
            )

        return sum_over_partitions(self.table, reduce_as_float64, cells, self.tasks)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        n_cores = core_count(df.sparkSession)
        self.tasks = min(
            self.count, n_cores * math.ceil(self.count / (n_cores * _SHARDS_PER_BUNDLE))
        )
        return (
            df.withColumn("number", spark_partition_id())
            .repartitionById(self.tasks, "number")
            .drop("number")
        )


class ExampleShards(Shards):
    """Shards holding ``rows`` examples in total, with ``features`` stored as a matrix of ``width`` columns.

    Pass ``width`` to avoid computing the features just to infer it.
    """

    def __init__(self, examples: DataFrame, grain: int = 500, width: int | None = None):
        max_width = (
            coalesce(F.max(array_size("features")), lit(0))
            if width is None
            else lit(width)
        )
        self.rows, self.width = examples.agg(count("*"), max_width).first()
        super().__init__(
            examples, shard_count(self.rows, self.rows * self.width, grain), _as_arrays
        )


def shard_count(examples: int, cells: int, grain: int) -> int:
    """Return the number of shards: ``sqrt(examples / grain)``, or more if shards would exceed their size limit."""
    return math.ceil(max(1, math.sqrt(examples / grain), cells / _CELLS_PER_SHARD))


def map_shards(
    df: DataFrame, mapper: Callable[[Shard], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``mapper`` to each shard in a DataFrame of serialised shards and return the resulting rows."""
    return df.mapInArrow(
        lambda batches: (
            out for shard in unpack_shards(batches) for out in mapper(shard)
        ),
        schema,
    )


def pack_shard(shard: Shard) -> pa.RecordBatch:
    """Serialise a shard as one row of ``Shards.table``."""
    return pa.record_batch({"shard": [cloudpickle.dumps(shard)]})


def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Deserialise the shards in one partition of ``Shards.table``."""
    for batch in batches:
        for payload in batch["shard"]:
            yield pickle.loads(payload.as_buffer())


def sum_over_partitions(
    df: DataFrame,
    reducer: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    cells: int = 1,
    n_partitions: int | None = None,
) -> list[np.ndarray]:
    """Sum the array lists that ``reducer`` yields across all partitions, or return an empty list if there are none.

    Uses tree aggregation in a deterministic order. If the declared element count ``cells`` is small, the last few
    partial sums are collected and added on the driver. Large ones are merged on the executors, and only the total is
    collected.
    """
    partials = df.mapInArrow(
        lambda batches: _emit_partial_sum(reducer(batches)), _PARTIAL_SUM_SCHEMA
    )
    n_partials = n_partitions or 2 * estimate_shuffle_partitions(df)
    max_collected = (
        min(max(_MAX_COLLECTED_CELLS // cells, 1), _FAN_IN) if n_partitions else 1
    )
    while n_partials > max_collected:
        n_partials = math.ceil(n_partials / _FAN_IN)
        repartitioned = partials.repartitionById(
            n_partials, "source"
        ).sortWithinPartitions("source")
        partials = repartitioned.mapInArrow(_merge_partials, _PARTIAL_SUM_SCHEMA)
    return _sum_arrays(
        pickle.loads(payload.as_buffer())
        for payload in partials.toArrow().sort_by("source")["arrays"]
    )


def _as_arrays(rows: pa.RecordBatch) -> Shard:
    return {
        name: to_matrix(column) if pa.types.is_list(column.type) else to_vector(column)
        for name, column in zip(rows.column_names, rows.columns)
    }


def _sum_arrays(array_lists: Iterable[Arrays]) -> list[np.ndarray]:
    totals: list[np.ndarray] = []
    for arrays in array_lists:
        totals = (
            [total + array for total, array in zip(totals, arrays)]
            if totals
            else list(map(np.asarray, arrays))
        )
    return totals


def _emit_partial_sum(array_lists: Iterable[Arrays]) -> Iterator[pa.RecordBatch]:
    if totals := _sum_arrays(array_lists):
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch(
            {"source": partition_id, "arrays": [pickle.dumps(totals)]}
        )


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _emit_partial_sum(
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["arrays"]
    )
