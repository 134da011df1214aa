"""Versioned output storage with atomic commits, so a failed job never exposes partial results.

Every write goes to a new version directory and becomes visible only once its commit marker exists. Readers ignore
uncommitted versions. Nothing is overwritten or deleted, so earlier versions stay readable until their owner removes them.
"""

import contextlib
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabmill.scratch import checkpoint, new_scratch_path
from tabmill.sources import filesystem
from tabmill.sources.tables import literal_table

Stage = TypeVar("Stage", bound=MLReadable)

_VERSION_GLOB = "v" + "[0-9]" * 8 + "*"
_COMMIT_MARKER = "_COMPLETE"
_PARTITION_COLUMN = "part"


class VersionStore:
    """The numbered version directories of a single artifact, such as a table or a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def complete(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return [
            marker_path.split("/")[0]
            for marker_path in filesystem.glob_paths(
                self.spark, self.path, f"{_VERSION_GLOB}/{_COMMIT_MARKER}"
            )
        ]

    def tags(self) -> set[str]:
        """Return the tags of the committed versions."""
        return {version.partition("-")[2] for version in self.complete()} - {""}

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        committed_versions = self.complete()
        if not committed_versions:
            raise FileNotFoundError(f"Nothing complete is stored in {self.path}.")
        return f"{self.path}/{committed_versions[-1]}"

    @contextlib.contextmanager
    def new(self, tag: str = "") -> Iterator[str]:
        """Yield the next version directory to write to, and commit it if the block exits without an error."""
        existing_versions = filesystem.glob_paths(self.spark, self.path, _VERSION_GLOB)
        next_version = (
            int(existing_versions[-1][1:].partition("-")[0]) + 1
            if existing_versions
            else 1
        )
        version_dir = f"{self.path}/v{next_version:08d}" + (f"-{tag}" if tag else "")
        yield version_dir
        filesystem.touch(self.spark, f"{version_dir}/{_COMMIT_MARKER}")


class Outputs:
    """The output directory for a job's tables and models; defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "job")

    def path(self, name: str) -> str:
        """Return the storage path for ``name``."""
        return f"{self.root}/{name}"

    def versions(self, name: str) -> VersionStore:
        """Return the version store for ``name``."""
        return VersionStore(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether a committed version of ``name`` exists."""
        return bool(self.versions(name).complete())

    def write(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write ``df`` as a full snapshot of the table and return the stored rows. Reruns do not add duplicates.

        ``split_by`` partitions the output by that column; each partition directory can be read as a standalone table.
        """
        with self.versions(name).new() as version_dir:
            df.write.parquet(version_dir, partitionBy=split_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(version_dir)
            .to(df.schema.toNullable())
        )

    def write_overlapping(
        self, name: str, df: DataFrame, split_by: str, partition_values: Sequence[str]
    ) -> DataFrame:
        """Write a snapshot like ``write``, optimized for wide rows that largely overlap the preceding row.

        ``partition_values`` must list every value of ``split_by``. ``df`` is scanned once per value, since a single
        pass would sort the wide rows by the partition column and spill them. Dictionary encoding is disabled because
        it would hide the repeated sequences that Zstandard can compress.
        """
        with self.versions(name).new() as version_dir:
            for value in partition_values:
                writer = (
                    df.filter(df[split_by] == value)
                    .drop(split_by)
                    .write.option("parquet.enable.dictionary", False)
                )
                writer.parquet(f"{version_dir}/{split_by}={value}", compression="zstd")
        return (
            self.spark.read.schema(df.schema)
            .parquet(version_dir)
            .to(df.schema.toNullable())
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.spark.read.parquet(self.versions(name).latest())

    def append(self, name: str, df: DataFrame, tag: str) -> None:
        """Append rows to a log idempotently, skipping the write if ``tag`` has already been committed."""
        versions = self.versions(name)
        if tag not in versions.tags():
            with versions.new(tag) as version_dir:
                df.write.parquet(version_dir)

    def read_log(self, name: str) -> DataFrame:
        """Read all rows that have been appended to a log."""
        return self.spark.read.parquet(
            *[
                f"{self.path(name)}/{version}"
                for version in self.versions(name).complete()
            ]
        )

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted stage or pipeline as a new version."""
        with self.versions(name).new() as version_dir:
            model.save(version_dir)

    def load_model(self, name: str, model_class: type[Stage]) -> Stage:
        """Load the latest stage or pipeline saved under ``name``."""
        return model_class.load(self.versions(name).latest())

    def save_weights(
        self, name: str, weights: Sequence[np.ndarray], note: Column | None = None
    ) -> None:
        """Save model weights as a table with one row per array. An optional ``note`` column is included in the same commit."""
        columns = {
            "array_no": pa.array(range(len(weights)), pa.int32()),
            "shape": pa.array([array.shape for array in weights], pa.list_(pa.int32())),
            "cells": pa.array([array.ravel() for array in weights]),
        }
        weights_df = self.spark.createDataFrame(pa.table(columns))
        self.write(
            name, weights_df if note is None else weights_df.withColumn("note", note)
        )

    def load_weights(self, name: str) -> list[np.ndarray]:
        """Load the latest weight arrays saved under ``name``."""
        weights_table = self.read(name).toArrow().sort_by("array_no")
        return [
            flat_array.values.to_numpy().reshape(shape.as_py())
            for flat_array, shape in zip(weights_table["cells"], weights_table["shape"])
        ]


class UpsertTable:
    """A partitioned table that applies upserts by rewriting only the affected partitions.

    ``partition_expr`` derives an integer from a row's key, such as a day or a hash bucket. Each partition is read from
    the latest committed version that contains it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self.partition = partition_expr.cast("long")
        self.versions = VersionStore(spark, path)

    def has_applied(self, tag: str) -> bool:
        """Return whether the changes with this tag have been committed."""
        return tag in self.versions.tags()

    def read(self, partitions: set[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        committed_versions = set(self.versions.complete())
        latest_paths = {}
        for relative_path in filesystem.glob_paths(
            self.spark, self.versions.path, f"{_VERSION_GLOB}/{_PARTITION_COLUMN}=*"
        ):
            version, _, partition_value = relative_path.partition(
                f"/{_PARTITION_COLUMN}="
            )
            if version in committed_versions and (
                partitions is None or int(partition_value) in partitions
            ):
                latest_paths[partition_value] = f"{self.versions.path}/{relative_path}"
        if not latest_paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*latest_paths.values())

    def merge(
        self,
        changes: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str = "",
    ) -> None:
        """Replace the affected partitions with ``merge_func(existing_rows, changes)``.

        Tags that have already been applied are skipped, so rerunning a tagged load or micro-batch is idempotent.
        """
        if tag and self.has_applied(tag):
            return
        changes = checkpoint(changes)
        affected_partitions = {
            row[0] for row in changes.select(self.partition).distinct().collect()
        }
        self.replace(merge_func(self.read(affected_partitions), changes), tag)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the partitions present in ``df`` with its rows, leaving other partitions unchanged."""
        partitioned_df = (
            df.to(self.schema)
            .withColumn(_PARTITION_COLUMN, self.partition)
            .hint("rebalance", _PARTITION_COLUMN)
        )
        with self.versions.new(tag) as version_dir:
            partitioned_df.write.parquet(version_dir, partitionBy=_PARTITION_COLUMN)
