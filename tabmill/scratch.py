"""Intermediate results in the cluster's shared scratch directory, where they survive executor loss."""

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tabmill.sources import filesystem

Store = Callable[[DataFrame], DataFrame]

_JOB_DIR_PROPERTY = "tabmill.job.folder"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint directory.

    If neither is set, a local session falls back to a temporary directory and any other session raises an error.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tabmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


@contextlib.contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Scope ``materialize`` and ``new_scratch_path`` to a job directory that is deleted on exit.

    Write the final result before leaving the block. The scope applies to the current thread and to threads that
    inherit its Spark local properties.
    """
    sc = spark.sparkContext
    previous_job_dir = sc.getLocalProperty(_JOB_DIR_PROPERTY)
    with filesystem.temporary_folder(spark, _get_job_dir(spark)) as job_dir:
        sc.setLocalProperty(_JOB_DIR_PROPERTY, job_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_DIR_PROPERTY, previous_job_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the scratch directory."""
    return f"{_get_job_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving its partitions and their row order.

    Spark deletes the files once they are no longer referenced if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is enabled, as it is by ``get_spark_session``.
    """
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and giving the planner size statistics."""
    return _materialize_parquet(df, new_scratch_path(df.sparkSession, "table"))


@contextlib.contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes an operator's intermediate results; its tables are deleted on exit."""
    with filesystem.temporary_folder(spark, _get_job_dir(spark)) as temp_dir:
        yield lambda df: _materialize_parquet(
            df, f"{temp_dir}/table-{uuid.uuid4().hex}"
        )


@contextlib.contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit. Intended for large, short-lived tables."""
    with workspace(df.sparkSession) as materialize_temp:
        yield materialize_temp(df)


def _get_job_dir(spark: SparkSession) -> str:
    return (
        spark.sparkContext.getLocalProperty(_JOB_DIR_PROPERTY)
        or f"{get_scratch_dir(spark)}/tabmill"
    )


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
