"""Map column functions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    create_map,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    transform,
    try_element_at,
)

from tabmill.functions.columns import ColumnLike, col


def literal(entries: Mapping[object, object]) -> Column:
    """Create a map literal from a Python dictionary."""
    return create_map(*[lit(item) for entry in entries.items() for item in entry])


def keyed_by_position(values: ColumnLike, key_fn: Callable[[Column], Column]) -> Column:
    """Convert an array to a map keyed by ``key_fn(index)``. A null array returns an empty map."""
    values = coalesce(col(values), array())
    return map_from_arrays(transform(values, lambda _, index: key_fn(index)), values)


def lookup(map_col: ColumnLike, key: Column | object) -> Column:
    """Return the value for ``key``, or null if the key is absent."""
    return try_element_at(col(map_col), lit(key))


def merged(base: ColumnLike, overrides: ColumnLike) -> Column:
    """Merge two maps. Entries in ``overrides`` take precedence, even when their value is null."""
    base_only = map_filter(
        col(base), lambda key, _: ~array_contains(map_keys(col(overrides)), key)
    )
    return map_concat(base_only, col(overrides))
