"""Permissive parsing of delimited text. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, replace, substring_index, when

# Stricter than Spark's casts, which accept padding, hex floats, type suffixes, "nan" and "inf".
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def unquoted_field(fields: Column | str, index: int) -> Column:
    """Return the field at `index` with double quotes removed, or null if it is out of range.

    Removing quotes per field is much cheaper than per line, since most fields are never read.
    """
    return replace(get(fields, index), lit('"'))


def leading_field(remainder: Column, separator: str) -> Column:
    """Return the first field of a line's remainder, or null if only empty fields remain."""
    return when(
        remainder.rlike(f"[^{separator}]"), substring_index(remainder, separator, 1)
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, exponent and padding. Overflow returns infinity."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
