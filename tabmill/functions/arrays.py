"""Array column functions. Indices are 0-based, negative indices count from the end, and slices exclude ``stop``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    arrow_udf,
    concat,
    flatten,
    forall,
    greatest,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tabmill.arrow import to_vector
from tabmill.functions.columns import ColumnLike, col
from tabmill.functions.logic import is_true
from tabmill.functions.missing import is_finite

BinaryOperator = Callable[[Column, Column], Column]


def full(length: Column | int, value: object) -> Column:
    """Create an array filled with ``value``."""
    return array_repeat(lit(value), length)


def from_function(
    length: Column | int, element_fn: Callable[[Column], Column]
) -> Column:
    """Create an array by applying ``element_fn`` to each index."""
    return transform(full(length, 0), lambda _, index: element_fn(index))


def element(values: ColumnLike, position: int) -> Column:
    """Return the element at ``position``, or null if out of bounds."""
    return try_element_at(col(values), lit(position + 1 if position >= 0 else position))


def between(values: ColumnLike, start: int = 0, stop: int | None = None) -> Column:
    """Return the slice from ``start`` to ``stop``, clamped to the array bounds."""
    size = array_size(col(values))

    def resolve_index(position: int) -> Column:
        return lit(position) if position >= 0 else greatest(size + position, lit(0))

    end = size if stop is None else resolve_index(stop)
    return F.slice(
        col(values),
        resolve_index(start) + 1,
        greatest(end - resolve_index(start), lit(0)),
    )


def set_at(values: ColumnLike, position: int, value: object) -> Column:
    """Replace the element at ``position``. An out-of-bounds position leaves the array unchanged."""
    target_index = position if position >= 0 else array_size(col(values)) + position
    return transform(
        col(values),
        lambda old, index: when(index == target_index, value).otherwise(old),
    )


def insert_at(values: ColumnLike, position: int, value: object) -> Column:
    """Insert ``value`` before ``position``, or append it if the position is past the end."""
    return concat(
        between(values, 0, position), array(lit(value)), between(values, position)
    )


def remove_first(values: ColumnLike, value: object) -> Column:
    """Remove only the first occurrence of ``value``."""
    values = col(values)
    position = array_position(values, value).cast("int")
    remaining = concat(
        F.slice(values, 1, position - 1),
        F.slice(values, position + 1, array_size(values)),
    )
    return when(position > 0, remaining).otherwise(values)


def repeat(values: ColumnLike, times: int) -> Column:
    """Concatenate ``times`` copies of the array."""
    return flatten(array_repeat(col(values), times))


def finite_elements(values: ColumnLike) -> Column:
    """Filter out null, NaN and infinite elements."""
    return F.filter(col(values), lambda value: is_finite(value))


def all_finite(values: ColumnLike) -> Column:
    """Return whether the array is non-null and contains only finite numbers."""
    return is_true(forall(col(values), lambda value: is_finite(value)))


def zip_shortest(
    left: ColumnLike, right: ColumnLike, combine: BinaryOperator
) -> Column:
    """Combine two arrays element-wise, truncating to the shorter one."""
    length = least(array_size(col(left)), array_size(col(right)))
    return zip_with(
        F.slice(col(left), 1, length), F.slice(col(right), 1, length), combine
    )


def total(values: ColumnLike) -> Column:
    """Sum the elements from left to right, returning 0 for an empty array."""
    return aggregate(col(values), lit(0.0), lambda acc, value: acc + value)


def mean(values: ColumnLike) -> Column:
    """Return the mean, or null for an empty array."""
    return try_divide(total(values), array_size(col(values)))


def variance(values: ColumnLike) -> Column:
    """Compute the population variance with Welford's algorithm: exactly 0 if constant, null if empty."""

    def update(state: Column, value: Column) -> Column:
        count = state["n"] + 1
        new_mean = state["mean"] + (value - state["mean"]) / count
        sum_squares = state["squares"] + (value - state["mean"]) * (value - new_mean)
        return struct(
            count.alias("n"), new_mean.alias("mean"), sum_squares.alias("squares")
        )

    initial_state = struct(*[lit(0.0).alias(name) for name in ("n", "mean", "squares")])
    return aggregate(
        col(values),
        initial_state,
        update,
        lambda state: try_divide(state["squares"], state["n"]),
    )


def position_of(values: ColumnLike, value: Column) -> Column:
    """Return the index of the first occurrence of ``value``, or null if not found."""
    return (nullif(array_position(col(values), value), lit(0)) - 1).cast("int")


def argmin(values: ColumnLike) -> Column:
    """Return the first index of the smallest finite element."""
    return position_of(values, array_min(finite_elements(values)))


def argmax(values: ColumnLike) -> Column:
    """Return the first index of the largest finite element, e.g. the class of a one-hot or probability vector."""
    return position_of(values, array_max(finite_elements(values)))


def cumulative_reduce(values: ColumnLike, ufunc: np.ufunc) -> Column:
    """Compute a left-to-right inclusive prefix scan. Results are null from the first null element onwards.

    Spark's ``aggregate`` would copy the accumulator per element. This runs in linear time, batching arrays by length.
    """

    @arrow_udf("array<double>")
    def scan(lists: pa.Array) -> pa.Array:
        lengths = to_vector(pc.list_value_length(lists).fill_null(0))
        elements = lists.flatten()
        offsets = np.append(0, lengths.cumsum()).astype(np.int32)
        result = to_vector(elements).copy()
        null_mask = to_vector(elements.is_null())
        for length in np.unique(lengths):
            indices = offsets[:-1][lengths == length, None] + np.arange(length)
            with np.errstate(all="ignore"):
                result[indices] = ufunc.accumulate(result[indices], axis=1)
            null_mask[indices] = np.logical_or.accumulate(null_mask[indices], axis=1)
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(result, mask=null_mask), mask=lists.is_null()
        )

    return scan(col(values).cast("array<double>"))


def norm(values: ColumnLike) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(
        total(transform(col(values).cast("array<double>"), lambda value: value * value))
    )


def one_hot(label: ColumnLike, num_classes: int) -> Column:
    """One-hot encode a label, returning null if it is outside ``0 .. num_classes - 1``."""
    indicators = array(
        *[(col(label) == index).cast("int") for index in range(num_classes)]
    )
    return when(col(label).between(0, num_classes - 1), indicators)
