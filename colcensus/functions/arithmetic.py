"""Decimal division with half-up rounding (ties round away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

# Spark never reduces a decimal result's scale below six, so arithmetic at that scale is lossless.
EXACT_SCALE = 6
EXACT_TYPE = f"decimal(38,{EXACT_SCALE})"


def exact_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return ``numerator / denominator`` as a decimal, rounded once to ``scale`` places.

    Both operands are column names or SQL expressions. The numerator is an integer or a decimal
    of up to six places, and the denominator is a count. The result is null on division by zero
    or decimal overflow.
    """
    dividend = f"try_cast({numerator} AS {EXACT_TYPE})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({dividend} - {dividend} % {divisor}) / {divisor}"
    scaled_remainder = f"try_multiply({dividend} % {divisor}, {10**scale}BD)"
    # Division itself rounds, so truncate the result to one decimal place first to avoid double rounding.
    fraction_digits = f"round(({scaled_remainder} - {scaled_remainder} % ({divisor} * 0.1)) / {divisor})"
    integer_type = f"decimal({37 - scale},0)"
    fraction = f"CAST(try_cast({fraction_digits} AS {integer_type}) * 1E-{scale}BD AS decimal({scale + 1},{scale}))"
    return expr(f"try_cast({quotient} AS {integer_type}) + {fraction}")


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return :func:`exact_ratio` as a double, falling back to floating-point arithmetic on decimal overflow."""
    approx_ratio = expr(
        f"round(try_divide(double({numerator}), {denominator}), {scale})"
    )
    return coalesce(
        exact_ratio(numerator, denominator, scale).cast("double"), approx_ratio
    )
