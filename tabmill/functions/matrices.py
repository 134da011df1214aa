"""Matrix column functions. Each matrix is a row-major nested array with zero-based indices."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    get,
    lit,
    transform,
    when,
    zip_with,
)

from tabmill.functions import arrays
from tabmill.functions.columns import ColumnLike, col


def reshape(values: ColumnLike, height: int, width: int) -> Column:
    """Reshape a flat, row-major array into a matrix."""
    return array(
        *[F.slice(col(values), index * width + 1, width) for index in range(height)]
    )


def from_function(
    height: int, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Build a matrix by applying ``func`` to each pair of row and column indices."""
    return arrays.from_function(
        height, lambda r: arrays.from_function(width, lambda c: func(r, c))
    )


def identity(size: int) -> Column:
    """Return the identity matrix of the given size."""
    return from_function(size, size, lambda r, c: (r == c).cast("int"))


def row(matrix: ColumnLike, index: int) -> Column:
    """Return the matrix row at ``index`` as an array."""
    return arrays.element(matrix, index)


def column(matrix: ColumnLike, index: int) -> Column:
    """Return the matrix column at ``index`` as an array."""
    return transform(col(matrix), lambda cells: arrays.element(cells, index))


def block(matrix: ColumnLike, rows: range, columns: range) -> Column:
    """Return the submatrix for contiguous row and column ranges."""
    row_slice = arrays.between(matrix, rows.start, rows.stop)
    return transform(
        row_slice, lambda cells: arrays.between(cells, columns.start, columns.stop)
    )


def fill_block(
    matrix: ColumnLike, rows: range, columns: range, value: object
) -> Column:
    """Return the matrix with every cell in the given block set to ``value``."""

    def fill_row(cells: Column, r: Column) -> Column:
        def fill_cell(cell: Column, c: Column) -> Column:
            in_block = r.between(rows.start, rows.stop - 1) & c.between(
                columns.start, columns.stop - 1
            )
            return when(in_block, value).otherwise(cell)

        return transform(cells, fill_cell)

    return transform(col(matrix), fill_row)


def combine_elementwise(
    first: ColumnLike, second: ColumnLike, func: arrays.BinaryOperator
) -> Column:
    """Apply ``func`` element-wise to two matrices of the same shape."""
    return zip_with(
        col(first), col(second), lambda left, right: zip_with(left, right, func)
    )


def trace(matrix: ColumnLike, data_type: str = "double") -> Column:
    """Sum the main diagonal using an accumulator of type ``data_type``."""
    diagonal = array_compact(transform(col(matrix), lambda cells, r: get(cells, r)))
    return aggregate(diagonal, lit(0).cast(data_type), lambda acc, x: acc + x)
