"""SparkSession creation and helpers for tuning parallelism to the cluster and its configuration."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

_MAX_CONCURRENT_JOBS = 12
_INPUT_BYTES_PER_PARTITION = 4 << 20
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_spark_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests; the library itself works with any session."""
    builder = SparkSession.builder.appName("tabmill").config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the core count."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate the shuffle partition count for a compute-heavy stage from its input size, with at least one per core.

    Without an explicit count, Spark would coalesce these partitions based on byte size alone.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return min(
        max(input_bytes // _INPUT_BYTES_PER_PARTITION, core_count(df.sparkSession)),
        max_shuffle_partitions(df.sparkSession),
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores; otherwise return it unchanged."""
    num_cores = core_count(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping independent Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
