"""Detect empty strings and parse numeric and timestamp strings. Values are matched in full, without trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, octet_length, rlike, when

# Regular expressions for numbers, dates and times.
NUMBER_PATTERN = "[-+]?[0-9]+([.][0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

STRICT_TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}"
LENIENT_TIMESTAMP_PATTERN = f"{DATE_PATTERN}([ T]{TIME_PATTERN}([.][0-9]{{1,6}})?)?"


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_filled(text: Column | str) -> Column:
    """Return true unless the string is null or empty. Whitespace and zero count as filled."""
    return coalesce(octet_length(text) > 0, lit(False))


def looks_numeric(text: Column | str) -> Column:
    """Return true for ASCII digits with an optional sign and fractional part. Null returns false."""
    return coalesce(fully_matches(text, NUMBER_PATTERN), lit(False))


def as_number(text: Column | str) -> Column:
    """Parse the string as a double, returning null if it is not numeric."""
    return _parse(text, NUMBER_PATTERN, "double")


def as_timestamp(text: Column | str, lenient: bool = False) -> Column:
    """Parse the string as a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid.

    ``lenient`` also accepts a date without a time, a ``T`` separator and up to six fractional digits.
    """
    return _parse(
        text,
        LENIENT_TIMESTAMP_PATTERN if lenient else STRICT_TIMESTAMP_PATTERN,
        "timestamp_ntz",
    )


def _parse(text: Column | str, pattern: str, sql_type: str) -> Column:
    # A cast alone is too permissive: it trims whitespace and accepts exponents and partial dates.
    value = col(text) if isinstance(text, str) else text
    return when(fully_matches(value, pattern), value.try_cast(sql_type))
