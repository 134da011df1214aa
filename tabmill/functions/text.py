"""String splitting, formatting and strict parsing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    get,
    lit,
    nullif,
    split,
    substring,
    try_divide,
    when,
)

from tabmill.functions.columns import ColumnLike, col

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def matches(text: ColumnLike, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches a regular expression."""
    return col(text).rlike(rf"\A(?:{pattern})\z")


def split_at(text: ColumnLike, separator: str) -> Column:
    """Split on a literal separator, preserving whitespace and empty strings."""
    return split(col(text), re.escape(separator))


def part(text: ColumnLike, separator: str, index: int) -> Column:
    """Split the string and return the part at a zero-based index, or null if out of range."""
    return get(split_at(text, separator), index)


def char_at(text: ColumnLike, index: int) -> Column:
    """Return the character (code point) at a zero-based index, or null if the string is too short."""
    return nullif(substring(col(text), index + 1, 1), lit(""))


def concat_as_string(*values: Column | str) -> Column:
    """Concatenate string literals and columns of any type, returning null if any input is null."""
    return concat(*[lit(value).cast("string") for value in values])


def format_thousands(number: ColumnLike, decimals: int = 2) -> Column:
    """Format a number like ``1,204.50`` regardless of locale, using half-even rounding."""
    return format_number(col(number), decimals)


def format_percent(numerator: ColumnLike, denominator: Column | float = 1.0) -> Column:
    """Format a ratio like ``38%`` using half-even rounding, or return null if the denominator is 0."""
    percentage = try_divide(col(numerator) * 100.0, lit(denominator))
    return concat_as_string(bround(percentage).try_cast("long"), "%")


def parse_whole(text: ColumnLike, data_type: str = "long") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow."""
    return when(matches(text, INTEGER_PATTERN), col(text).try_cast(data_type))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double.

    Returns null for any other input, such as ``NaN`` or ``1.5d``.
    """
    return when(matches(text, DECIMAL_PATTERN), col(text).try_cast("double"))


def parse_timestamp(text: ColumnLike) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null on invalid input."""
    well_formed = matches(
        text, rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_PATTERN}"
    )
    return when(well_formed, col(text).try_cast("timestamp_ntz"))


def parse_day_first_timestamp(text: ColumnLike) -> Column:
    """Strictly parse ``dd.MM.yyyy HH:mm:ss`` as ``timestamp_ntz``, returning null on invalid input."""
    text = col(text)
    well_formed = matches(
        text, rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR_PATTERN} {_TIME_PATTERN}"
    )
    iso_text = concat_as_string(
        text.substr(7, 4),
        "-",
        text.substr(4, 2),
        "-",
        text.substr(1, 2),
        text.substr(11, 9),
    )
    return when(well_formed, iso_text.try_cast("timestamp_ntz"))
