"""Schema inference for CSV files.

Spark's built-in inference applies one file's header to all files, trims numbers, and parses tokens such as ``NaN`` as
numbers. Here each file uses its own header, and a column is numeric only if all of its values are strictly numeric.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    explode,
    get,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from tabmill.functions import text
from tabmill.functions.columns import col
from tabmill.functions.logic import case_when
from tabmill.operators.joins import lookup_join
from tabmill.scratch import materialize
from tabmill.sources import folders

MAX_HEADERS = 1_000
_BYTE_ORDER_MARK = "\ufeff"
_FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,]*),'
_TYPES = ("bigint", "double", "string")


def read_inferred_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Union a directory's CSV files by column name, inferring each column as ``bigint``, ``double`` or ``string``.

    Empty and missing fields are null, and values are not trimmed. Lines whose field count differs from their header's
    are dropped. For duplicate column names, the first occurrence is used. Raises ``ValueError`` if there are more than
    ``MAX_HEADERS`` distinct headers.
    """
    lines = folders.read_lines_with_first_flag(spark, folder).filter(
        F.col("line") != ""
    )
    header_without_bom = ltrim("line", lit(_BYTE_ORDER_MARK)).alias("header")
    headers = materialize(
        lines.filter("is_first").select("file_name", header_without_bom)
    )
    distinct_headers = (
        headers.groupBy("header")
        .agg(F.min("file_name").alias("first"))
        .orderBy("first")
        .take(MAX_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise ValueError(
            f"The files of {folder} have over {MAX_HEADERS} different headers; are they one table?"
        )
    columns_by_header = {
        header: next(csv.reader([header])) for header, _ in distinct_headers
    }
    column_names = list(
        dict.fromkeys(
            name
            for header_columns in columns_by_header.values()
            for name in header_columns
        )
    )
    if not column_names:
        return lines.select().limit(0)

    file_layouts = headers.select(
        "file_name", _split_fields(F.col("header")).alias("names")
    )
    field_indices = transform(
        lit(column_names), lambda name: array_position("names", name).cast("int") - 1
    )
    file_layouts = file_layouts.select(
        "file_name", size("names").alias("width"), field_indices.alias("places")
    )
    records = lookup_join(
        lines.filter("not is_first"), file_layouts, ["file_name"], "inner"
    )
    records = records.withColumn(
        "fields", explode(array(_split_fields(F.col("line"))))
    ).filter("size(fields) = width")
    values = [
        nullif(get("fields", F.col("places")[index]), lit(""))
        for index in range(len(column_names))
    ]
    raw_df = materialize(
        records.select(
            *[value.alias(f"column{index}") for index, value in enumerate(values)]
        )
    )

    type_indices = raw_df.agg(
        *[coalesce(F.max(_infer_type_index(name)), lit(-1)) for name in raw_df.columns]
    ).first()
    return raw_df.select(
        *[
            col(name).cast(_TYPES[type_index])
            for name, type_index in zip(raw_df.columns, type_indices)
        ]
    ).toDF(*column_names)


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1), unquote
    )


def _infer_type_index(column_name: str) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that can represent each value, or null for null values."""
    candidates = [
        text.parse_whole(column_name),
        text.parse_decimal(column_name),
        col(column_name),
    ]
    return case_when(
        [(value.isNotNull(), type_index) for type_index, value in enumerate(candidates)]
    )
