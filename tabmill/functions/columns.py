"""Helpers for referencing columns whose names contain dots, spaces or brackets."""

import itertools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(column: ColumnLike) -> Column:
    """Reference a column by its literal name, quoting it. Column expressions are returned unchanged."""
    if isinstance(column, str):
        return F.col("`" + column.replace("`", "``") + "`")
    return column


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to each name that collides with an earlier one, ignoring case as Spark does."""
    seen = {}
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())
