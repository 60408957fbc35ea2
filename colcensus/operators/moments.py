"""Arbitrary-precision sums and rounding for exact means and standard deviations."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit, regexp_extract_all, when

from colcensus.functions import named
from colcensus.functions.numbers import split_number

# The product of two limbs of this size fits in a 64-bit integer.
_LIMB_DIGITS = 9


@dataclass
class ExactSums:
    total: Fraction = Fraction(0)
    squares: Fraction = Fraction(0)


def compute_exact_sums(counts: DataFrame, with_squares: bool) -> dict[int, ExactSums]:
    """Compute the ``freq``-weighted sum of ``text`` per ``column_id``, and optionally the sum of squares.

    Numbers are split into limbs (fixed-width digit groups), and Spark sums the limbs, or their products,
    per power of ten. The size of the collected result depends on the digit count, not the row count.
    """
    is_negative, integer_part, fractional_part = split_number(col("text"))
    digits = concat(integer_part, fractional_part, lit("0" * (_LIMB_DIGITS - 1)))
    limbs = counts.select(
        "column_id",
        "freq",
        when(is_negative, -1).otherwise(1).alias("sign"),
        (length(integer_part) - _LIMB_DIGITS).alias("top"),
        regexp_extract_all(digits, lit(f".{{{_LIMB_DIGITS}}}"), 0)
        .cast("array<bigint>")
        .alias("limbs"),
    )
    # A limb paired with NULL contributes to the plain sum rather than the sum of squares.
    multipliers_sql = (
        "array_append(limbs, NULL)" if with_squares else "array(bigint(NULL))"
    )
    terms = limbs.selectExpr("*", "posexplode(limbs) AS (i, limb)")
    terms = terms.selectExpr("*", f"posexplode({multipliers_sql}) AS (j, other)")
    power_sql = (
        f"top - {_LIMB_DIGITS} * i + if(other IS NULL, 0, top - {_LIMB_DIGITS} * j)"
    )
    by_power = terms.groupBy(
        "column_id", *named(is_square="other IS NOT NULL", power=power_sql)
    )

    sums: dict[int, ExactSums] = defaultdict(ExactSums)
    for row in by_power.agg(
        *named(part="sum(CAST(limb * nvl(other, sign) AS decimal(18,0)) * freq)")
    ).collect():
        partial_sum = int(row.part) * Fraction(10) ** row.power
        if row.is_square:
            sums[row.column_id].squares += partial_sum
        else:
            sums[row.column_id].total += partial_sum
    return sums


def round_half_up(number: Fraction, scale: int) -> Fraction:
    """Round to ``scale`` decimal places, with ties rounded away from zero."""
    unscaled = math.floor(abs(number) * 10**scale + Fraction(1, 2))
    return Fraction(-unscaled if number < 0 else unscaled, 10**scale)


def round_sqrt(number: Fraction, scale: int) -> Fraction:
    """Return the exact square root rounded half-up to ``scale`` decimal places."""
    return Fraction(
        (math.isqrt(math.floor(4 * number * 100**scale)) + 1) // 2, 10**scale
    )


def format_decimal(number: Fraction, scale: int) -> str:
    """Format a number with at most ``scale`` decimal places, without an exponent or trailing zeros."""
    integer_part, fractional_part = divmod(int(abs(number) * 10**scale), 10**scale)
    return (
        f"{'-' if number < 0 else ''}{integer_part}"
        + f".{fractional_part:0{scale}}".rstrip("0").rstrip(".")
    )
