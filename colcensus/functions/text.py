"""Canonical string representation of values, used to compute lengths, modes and patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    format_string,
    lit,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    substring_index,
    timestamp_add,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)
_JSON_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC"}


def is_text_comparable(dtype: DataType) -> bool:
    """Return whether values of this type are equal if and only if their string representations are."""
    return (
        isinstance(dtype, (NumericType, DateType, TimestampNTZType))
        or dtype == StringType()
    )


def get_comparable_type(dtype: DataType) -> DataType:
    """Return the data type that :func:`plain_value` produces for ``dtype``."""
    if is_text_comparable(dtype):
        return dtype
    if isinstance(dtype, BooleanType):
        return LongType()
    return TimestampNTZType() if isinstance(dtype, TimestampType) else StringType()


def plain_value(value: Column, dtype: DataType) -> Column:
    """Convert a value to the cheapest Spark grouping key that has the same string representation."""
    if is_text_comparable(dtype):
        return value
    if isinstance(dtype, BooleanType):
        return value.cast("bigint")
    if isinstance(dtype, TimestampType):
        return timestamp_add(
            "MICROSECOND", unix_micros(value), expr("TIMESTAMP_NTZ'1970-01-01'")
        )
    if isinstance(dtype, BinaryType):
        return F.hex(value)
    if isinstance(dtype, _NESTED_TYPES):
        return to_json(value, _JSON_OPTIONS)
    return value.cast(StringType())


def render_text(value: Column, dtype: DataType) -> Column:
    """Render a value as a string, independent of the session time zone and ANSI mode. Nulls propagate.

    Booleans become ``1`` or ``0``, decimals keep their scale, and floating-point numbers use their
    shortest representation without an exponent. Timestamps are in UTC without trailing fractional
    zeros, binary is hex-encoded, and arrays, maps and structs are serialized as compact JSON.
    """
    value = plain_value(value, dtype)
    dtype = get_comparable_type(dtype)
    if isinstance(dtype, (FloatType, DoubleType)):
        return _format_float(value, dtype)
    if isinstance(dtype, DecimalType):
        # Outside ANSI mode, a plain cast would format small decimals in scientific notation.
        return value.try_cast("string")
    return value.cast("string")


def _format_float(value: Column, dtype: DataType) -> Column:
    magnitude = F.abs(value)
    return (
        when(
            magnitude.between(1e-3, 9_999_999),
            _strip_trailing_zeros(value.cast("string")),
        )
        .when(magnitude == 0, "0")
        .when(magnitude >= float("inf"), value.cast("string"))
        .when(
            value.isNotNull(),
            concat(
                when(value < 0, "-").otherwise(""),
                _format_extreme_float(magnitude, dtype),
            ),
        )
    )


def _format_extreme_float(magnitude: Column, dtype: DataType) -> Column:
    """Format a positive number in plain notation where the JVM would print an exponent and possibly extra digits."""

    def round_trips(candidate: Column) -> Column:
        return candidate.try_cast(dtype.simpleString()) == magnitude

    is_double = isinstance(dtype, DoubleType)
    precisions = (1, 15, 16, 17) if is_double else (1, 6, 7, 8, 9)
    candidates = array(
        *(format_string(f"%.{precision - 1}e", magnitude) for precision in precisions)
    )
    text = transform(
        F.slice(F.filter(candidates, round_trips), 1, 1), _expand_scientific_notation
    )[0]
    if not is_double:
        return text
    integer_candidates = array(
        *(F.round(magnitude.cast("bigint"), -zeros) for zeros in (4, 3, 2, 1, 0))
    )
    return (
        when(
            magnitude.between(1, 2**53),
            _strip_trailing_zeros(magnitude.cast("decimal(38,12)").cast("string")),
        )
        .when(
            magnitude.between(2**53, 9.2e18),
            F.filter(integer_candidates, round_trips)[0].cast("string"),
        )
        .otherwise(text)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to plain notation. The value must be an integer or less than 1."""
    digits = regexp_replace(scientific, "[.]|0*e.*", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    fraction = concat(lit("0."), repeat(lit("0"), -1 - exponent), digits)
    return when(exponent < 0, fraction).otherwise(rpad(digits, exponent + 1, "0"))


def _strip_trailing_zeros(decimal_text: Column) -> Column:
    return rtrim(rtrim(decimal_text, lit("0")), lit("."))
