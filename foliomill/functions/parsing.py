"""Strict string parsers. Malformed input returns null rather than raising or being coerced.

Spark's built-in casts are too lenient for a back-office export: they accept ``2023`` as a date and
``1d`` or ``NaN`` as numbers. Each value is therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from foliomill.functions.bounds import finite_or_null

# Capture group 1 of each pattern is the substring to cast.
DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
INTEGER_PATTERN = r"\A([+-]?[0-9]++)(?:\.0++)?\z"
NUMBER_PATTERN = r"\A([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Anything after a space or ``T`` is ignored."""
    return _matched(text, DATE_PATTERN).try_cast("date")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. An all-zero fractional part, as in ``3.0``, is accepted."""
    return _matched(text, INTEGER_PATTERN).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return finite_or_null(_matched(text, NUMBER_PATTERN).try_cast("double"))


def _matched(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1)
