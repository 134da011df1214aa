"""Reading well-formed tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabmill.sources import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_first_nonempty_dir(
    spark: SparkSession, candidate_dirs: Sequence[str]
) -> str | None:
    """Return the first directory that exists and contains a non-hidden entry, or None."""
    return next(
        (
            path
            for path in candidate_dirs
            if filesystem.glob_paths(spark, path, "[^._]*")
        ),
        None,
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values. It is embedded in the query plan, so the planner knows its exact size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema
    )
