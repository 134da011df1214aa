"""Select columns and rows by name, type, label or position."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, min_by, struct, when
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from tabmill.functions.columns import ColumnLike, col
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import with_position
from tabmill.sources.tables import literal_table


def column_range(
    df: DataFrame, first: str | None = None, last: str | None = None
) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive, in schema order."""
    names = df.columns
    return names[
        names.index(first) if first else 0 : names.index(last) + 1 if last else None
    ]


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of columns with the given data types, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def select_columns(df: DataFrame, columns: Sequence[str] | slice) -> DataFrame:
    """Select columns by literal name or by positional slice."""
    return df.select(
        *map(col, df.columns[columns] if isinstance(columns, slice) else columns)
    )


def insert_column(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Insert a computed column at index ``position``."""
    columns = [col(col_name) for col_name in df.columns]
    return df.select(*columns[:position], value.alias(name), *columns[position:])


def replace_key_column(df: DataFrame, key: str, name: str, value: Column) -> DataFrame:
    """Replace the key column with a computed column, preserving its position."""
    return df.withColumn(key, value).withColumnRenamed(key, name)


def apply_to_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each listed column with the result of ``func``, an expression builder or a pandas UDF."""
    return df.withColumns({name: func(col(name)) for name in columns})


def lookup_labels(df: DataFrame, key: str, labels: Sequence[object]) -> DataFrame:
    """Return the rows matching each label, adding the label's index in ``labels`` as ``request_no``.

    Duplicate labels return their rows once per occurrence. Unmatched labels return no rows.
    """
    schema = StructType([StructField("request_no", IntegerType()), df.schema[key]])
    labels_df = literal_table(df.sparkSession, enumerate(labels), schema)
    return lookup_join(df.where(col(key).isin(list(labels))), labels_df, [key], "inner")


def slice_labels(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    key: str,
    first: object = None,
    last: object = None,
) -> DataFrame:
    """Return the rows from label ``first`` to label ``last`` inclusive in the given order, adding ``pos``.

    Omitting a label leaves that end unbounded. If either label is not found, the result is empty.
    """
    indexed_df = with_position(df, order_by)
    position = F.col("pos")
    start, stop = indexed_df.agg(
        F.min(position if first is None else when(col(key) == first, position)),
        F.max(position if last is None else when(col(key) == last, position)),
    ).first()
    return indexed_df.where(position.between(lit(start), lit(stop)))


def slice_positions(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    slices: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Select named, possibly overlapping slices using a single sort, adding ``slice_name`` and ``pos``.

    Each slice is defined by a predicate on the row position and the total row count.
    """
    indexed_df = with_position(df, order_by, size="_rows")
    slice_names = [
        when(predicate(F.col("pos"), F.col("_rows")), name)
        for name, predicate in slices.items()
    ]
    exploded_df = indexed_df.withColumn("slice_name", explode(array(*slice_names)))
    return exploded_df.where(F.col("slice_name").isNotNull()).drop("_rows")


def sort_keys(columns: Mapping[str, bool]) -> list[Column]:
    """Build sort expressions from ``{column: ascending}``, with nulls last in both directions."""
    return [
        col(name).asc_nulls_last() if asc else col(name).desc_nulls_last()
        for name, asc in columns.items()
    ]


def head(df: DataFrame, order_by: Mapping[str, bool], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by ``{column: ascending}``, without a full sort."""
    return df.orderBy(*sort_keys(order_by)).limit(n_rows)


def tail(df: DataFrame, order_by: Mapping[str, bool], n_rows: int = 5) -> DataFrame:
    """Return the last ``n_rows`` rows ordered by ``{column: ascending}``, without a full sort."""
    reverse_order = [
        col(c).desc_nulls_first() if asc else col(c).asc_nulls_first()
        for c, asc in order_by.items()
    ]
    return df.orderBy(*reverse_order).limit(n_rows).orderBy(*sort_keys(order_by))


def flag_best(
    df: DataFrame,
    score: str,
    key: str,
    group_by: Sequence[str] = (),
    name: str = "is_best",
) -> DataFrame:
    """Flag the highest-scoring row in each group, breaking ties by lowest key and ranking null scores last.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    sort_key = struct(col(score).isNull(), -col(score), col(key))
    best_df = df.groupBy(*map(col, group_by)).agg(
        min_by(col(key), sort_key).alias(key), lit(True).alias(name)
    )
    return lookup_join(df, best_df, [*group_by, key]).withColumn(
        name, col(name).isNotNull()
    )
