"""Parsing and validating lines against a declared schema.

Each parser adds the typed columns and ``problem``, which is null for valid lines and holds an error message otherwise.
No data line is dropped, so the valid and invalid counts always add up to the number of data lines read.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    exists,
    from_csv,
    from_json,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    schema_of_variant,
    substring_index,
    transform,
    when,
)

from tabmill.functions import arrays, text
from tabmill.functions.columns import col
from tabmill.functions.missing import finite_or_null
from tabmill.sources.stores import Outputs

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_FIELD_COUNT_ERROR = "wrong number of fields"
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": col,
    "int": lambda token: text.parse_whole(token, "int"),
    "long": text.parse_whole,
    "double": lambda token: finite_or_null(text.parse_decimal(token)),
    "timestamp_ntz": text.parse_timestamp,
}


@dataclasses.dataclass(frozen=True)
class Field:
    """A column in a declared schema. ``parser`` overrides the default text parser for its data type."""

    name: str
    data_type: str
    required: bool = False
    parser: Callable[[Column], Column] | None = None


def parse_delimited(
    lines: DataFrame, fields: Sequence[Field], quoted: bool = False
) -> DataFrame:
    """Parse comma-separated lines, treating empty fields as null.

    ``quoted`` enables double-quoted fields, in which a quote is escaped by doubling it.
    """
    if quoted:
        names = [f"field{index}" for index in range(len(fields))]
        schema = ", ".join(
            f"{name} string" for name in [*names, _CORRUPT_RECORD_COLUMN]
        )
        record = from_csv(
            "line",
            schema,
            {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        )
        tokens = [F.col("_record")[name] for name in names]
        is_malformed = F.col("_record")[_CORRUPT_RECORD_COLUMN].isNotNull()
    else:
        record = text.split_at("line", ",")
        tokens = [get("_record", index) for index in range(len(fields))]
        is_malformed = array_size("_record") != len(fields)

    typed_columns = {}
    checks = [(is_malformed, _FIELD_COUNT_ERROR)]
    for field, token in zip(fields, tokens):
        token = nullif(token, lit(""))
        typed_columns[field.name] = (field.parser or _PARSERS[field.data_type])(token)
        if field.required:
            checks.append((token.isNull(), f"{field.name} is missing"))
        checks.append(
            (
                token.isNotNull() & col(field.name).isNull(),
                f"{field.name} is no {field.data_type}",
            )
        )
    return _with_validation_error(
        lines.withColumn("_record", record).withColumns(typed_columns), checks
    ).drop("_record")


def parse_json(lines: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse one JSON object per line using a ``{key: field}`` mapping. Missing keys are null; extra keys are ignored.

    String columns accept only JSON strings, and numeric columns accept only finite JSON numbers.
    """
    schema = ", ".join(
        [
            *[f"`{key}` {field.data_type}" for key, field in fields.items()],
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    record = F.col("_record")
    is_malformed = record[_CORRUPT_RECORD_COLUMN].isNotNull() | ~text.matches(
        "line", r"(?s)\s*\{.*\}\s*"
    )
    checks = [(is_malformed, "no complete object of the declared types")]
    checks += [
        (record[key].isNull(), f"{field.name} is missing")
        for key, field in fields.items()
        if field.required
    ]
    checks += [
        (_is_type_mismatch(key, field), f"{field.name} is no {field.data_type}")
        for key, field in fields.items()
    ]
    # Parse string fields again as variants to preserve their JSON type; the first parse coerces any value to a string.
    variant_schema = ", ".join(
        f"`{key}` variant"
        for key, field in fields.items()
        if field.data_type == "string"
    )
    json_columns = {
        "_record": from_json("line", schema, strict_options),
        "_texts": from_json("line", variant_schema or schema, strict_options),
    }
    parsed_df = lines.withColumns(json_columns)
    typed_df = parsed_df.withColumns(
        {field.name: record[key] for key, field in fields.items()}
    )
    return _with_validation_error(typed_df, checks).drop(*json_columns)


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Parse space- or tab-separated values into ``numbers``. Comments start with ``#``; lines without tokens are skipped."""
    tokens = regexp_extract_all(substring_index("line", "#", 1), lit(r"[^ \t]+"), 0)
    parsed_df = lines.withColumn(
        "numbers", transform(tokens, text.parse_decimal)
    ).filter(array_size(tokens) > 0)
    return _with_validation_error(
        parsed_df, [(exists("numbers", isnull), "a token is no number")]
    )


def parse_labelled_pixels(
    lines: DataFrame,
    label_column: str,
    num_classes: int,
    num_pixels: int,
    max_pixel_value: int = 255,
) -> DataFrame:
    """Parse comma-separated integers into a 0-based class label followed by the ``pixels`` array."""
    numbers = F.col("_numbers")
    parsed_df = lines.withColumn(
        "_numbers", text.split_at("line", ",").try_cast("array<int>")
    )
    checks = [
        (array_size(numbers) != num_pixels + 1, _FIELD_COUNT_ERROR),
        (
            ~text.matches("line", "[0-9,+-]*") | exists(numbers, isnull),
            "a field is no whole number",
        ),
        (~col(label_column).between(0, num_classes - 1), "label out of range"),
        (
            (array_min(numbers) < 0) | (array_max("pixels") > max_pixel_value),
            "pixel out of range",
        ),
    ]
    labelled_df = parsed_df.withColumns(
        {label_column: arrays.element(numbers, 0), "pixels": arrays.between(numbers, 1)}
    )
    return _with_validation_error(labelled_df, checks).drop("_numbers")


def write_with_quarantine(
    parsed_df: DataFrame, columns: Sequence[str], output_store: Outputs, table_name: str
) -> DataFrame:
    """Write valid records to ``table_name`` and invalid records to ``quarantine``; return the stored valid records."""
    provenance_columns = [
        column
        for column in ("file_name", "member_name", "line_no")
        if column in parsed_df.columns
    ]
    is_invalid = F.col("problem").isNotNull()
    selected_columns = dict.fromkeys([*provenance_columns, *columns, "problem"])
    cached_df = parsed_df.select(
        *map(col, selected_columns), when(is_invalid, F.col("line")).alias("line")
    ).persist()
    try:
        output_store.write(
            "quarantine",
            cached_df.filter(is_invalid).select(*provenance_columns, "problem", "line"),
        )
        return output_store.write(
            table_name, cached_df.filter(~is_invalid).select(*map(col, columns))
        )
    finally:
        cached_df.unpersist()


def _is_type_mismatch(key: str, field: Field) -> Column:
    """Return whether Spark parsed a JSON value that is invalid for the field's declared type."""
    is_present = F.col("_record")[key].isNotNull()
    if field.data_type == "string":
        return is_present & ~schema_of_variant(F.col("_texts")[key]).eqNullSafe(
            "STRING"
        )
    return (
        is_present & finite_or_null(field.name).isNull()
        if field.data_type == "double"
        else lit(False)
    )


def _with_validation_error(
    parsed_df: DataFrame, checks: Sequence[tuple[Column, str]]
) -> DataFrame:
    # Use an array: with a check per field, a CASE WHEN chain would compile to a method too large for the JIT.
    first_error = get(
        array_compact(array(*[when(failed, message) for failed, message in checks])), 0
    )
    return parsed_df.withColumn(
        "problem",
        (
            coalesce("problem", first_error)
            if "problem" in parsed_df.columns
            else first_error
        ),
    )
