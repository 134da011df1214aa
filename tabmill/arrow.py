"""Convert numeric columns between Arrow and NumPy within a task."""

import numpy as np
import pyarrow as pa


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat column to a NumPy vector. Nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of same-shaped, possibly nested lists to a matrix with one flattened list per row."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    while pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        values = values.flatten()
    return to_vector(values).reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )
