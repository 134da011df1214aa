"""Helpers for running ``availableNow`` streaming queries and replaying tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabmill.functions.logic import is_true
from tabmill.session import core_count, ensure_min_parallelism
from tabmill.sources import filesystem
from tabmill.sources.stores import Outputs

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame, str], None],
) -> None:
    """Process all available data, then stop. A later call with the same ``checkpoint_dir`` resumes from there.

    ``apply_batch`` receives each micro-batch with a tag that is stable across replays after a failure.
    For stateful queries, read the stream with a session from ``create_streaming_session``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully materialise the batch so that the state store commits, even if the sinks skip it as already processed.
        batch_df.persist().count()
        try:
            apply_batch(batch_df, f"batch{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_as_stream(
    df: DataFrame,
    arrival_col: str,
    outputs: Outputs,
    consume: Callable[[DataFrame], None],
) -> None:
    """Split a table at the midpoint of ``arrival_col``, write each part to an inbox and call ``consume`` after each.

    ``consume`` receives the inbox as a file stream with two micro-batches per part, so it stops midway and resumes.
    """
    spark = create_streaming_session(df.sparkSession)
    inbox = outputs.versions("inbox")
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    is_early = is_true(
        col(arrival_col)
        <= (lit(None) if min_arrival is None else (min_arrival + max_arrival) // 2)
    )
    for tag, condition in (("early", is_early), ("late", ~is_early)):
        if tag not in inbox.tags():
            with inbox.new(tag) as version_dir:
                ensure_min_parallelism(df.filter(condition)).write.parquet(version_dir)
        num_files = len(filesystem.glob_paths(spark, inbox.latest(), "*.parquet"))
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", math.ceil(max(num_files, 1) / 2)
        )
        consume(reader.parquet(f"{inbox.path}/*"))


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone a session, defaulting to the RocksDB state store and one shuffle partition per core.

    Explicit settings on the original session take precedence, and that session is not modified.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(core_count(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in defaults.items():
        cloned_session.conf.set(key, spark.conf.get(key, None) or value)
    return cloned_session
