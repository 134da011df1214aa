"""Null-safe predicates, conditionals and value mappings. Comparisons with null are treated as false."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tabmill.functions.columns import ColumnLike, col


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def xor(left: Column, right: Column) -> Column:
    """Return the exclusive or of two conditions, treating null as false."""
    return is_true(left) != is_true(right)


def is_in(value: ColumnLike, options: Iterable[object]) -> Column:
    """Return whether the value is in ``options``. Null returns false."""
    return is_true(col(value).isin(list(options)))


def not_in(value: ColumnLike, options: Iterable[object]) -> Column:
    """Return whether the value is not in ``options``. Unlike SQL ``NOT IN``, null returns true."""
    return ~is_in(value, options)


def case_when(
    branches: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the result of the first matching ``(condition, result)`` branch."""
    expr = when(*branches[0])
    for condition, result in branches[1:]:
        expr = expr.when(condition, result)
    return expr.otherwise(otherwise)


def recode(value: ColumnLike, mapping: Mapping[object, object]) -> Column:
    """Map values using a dictionary. Unmapped values become null."""
    return case_when([(col(value) == old, new) for old, new in mapping.items()])


def replace_values(
    value: ColumnLike, to_replace: Iterable[object], replacement: object
) -> Column:
    """Replace any value in ``to_replace`` with ``replacement``, leaving other values unchanged."""
    return when(is_in(value, to_replace), replacement).otherwise(col(value))
