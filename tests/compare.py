"""Helpers for collecting and comparing results, ignoring row order and allowing for floating-point error."""

import pathlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabmill.arrow import to_lists


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in pathlib.Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    actual = actual.drop_null()
    expected = expected.drop_null()
    if not len(actual):
        return
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            pc.list_value_length(actual), pc.list_value_length(expected), err_msg=name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual,
            expected.cast(actual.type),
            rtol=tolerance,
            atol=tolerance,
            err_msg=name,
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), f"{name}: values differ"


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def to_indexed_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert a small DataFrame to pandas, indexed and sorted by ``index_cols`` if given."""
    result = df.toArrow().to_pandas()
    return result.set_index(list(index_cols)).sort_index() if index_cols else result


def given(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas, indexed by its first column."""
    result = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return result.set_index(result.columns[0]).sort_index()


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def make_examples(spark: SparkSession, features, labels, **columns) -> DataFrame:
    """Build a training DataFrame with the row index as ``key``."""
    vectors = to_lists(np.asarray(features, float))
    return spark.createDataFrame(
        pa.table(
            {"key": range(len(labels)), "features": vectors, "label": labels, **columns}
        )
    )
