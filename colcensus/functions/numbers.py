"""Arbitrary-precision numbers stored as strings. Input numbers must satisfy ``looks_numeric``; nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lpad,
    ltrim,
    rtrim,
    split_part,
    substring_index,
    translate,
    when,
)


def split_number(text: Column) -> tuple[Column, Column, Column]:
    """Split a number into an is-negative flag, integer digits and fractional digits, without zero padding."""
    integer_part = ltrim(substring_index(text, ".", 1), lit("+-0"))
    fraction = rtrim(split_part(text, lit("."), lit(2)), lit("0"))
    return (
        text.startswith("-") & (concat(integer_part, fraction) != ""),
        integer_part,
        fraction,
    )


def normalize_number(text: Column) -> Column:
    """Return the canonical form of a number, with no plus sign, zero padding or negative zero."""
    is_negative, integer_part, fraction = split_number(text)
    decimals = rtrim(concat(lit("."), fraction), lit("."))
    return concat(
        when(is_negative, "-").otherwise(""),
        when(integer_part == "", "0").otherwise(integer_part),
        decimals,
    )


def encode_numeric_sort_key(text: Column) -> Column:
    """Build a sort key whose byte order matches numeric order. Decode it with :func:`decode_numeric_sort_key`."""
    is_negative, integer_part, fraction = split_number(text)
    magnitude_key = concat(
        lpad(length(integer_part).cast("string"), 10, "0"), integer_part, fraction
    )
    negative_key = concat(
        lit("-"), translate(magnitude_key, "0123456789", "9876543210"), lit("~")
    )
    return concat(
        when(is_negative, negative_key).otherwise(magnitude_key),
        lit(" "),
        normalize_number(text),
    )


def decode_numeric_sort_key(key: Column | str) -> Column:
    return substring_index(key, " ", -1)
