"""Compute means and standard deviations with iterative sigma clipping to exclude sentinel values and typos."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from colcensus.functions import named
from colcensus.operators.columns import ColumnSet, per_number_type
from colcensus.operators.frames import create_local_table
from colcensus.operators.measures import count_numeric_values
from colcensus.workspace import scratch_scope

# Digits per limb, chosen so that the product of two limbs and a row count fits in a decimal.
_LIMB_DIGITS = 12
_RESULT_SCHEMA = (
    "table_name string, field string, rounds int, kept_count bigint, dropped_count bigint, "
    "numeric_min double, numeric_max double, numeric_mean double, numeric_std_dev double"
)


@dataclass(frozen=True)
class _Moments:
    """Exact aggregates of a column's retained values, computed on their unscaled integer form."""

    count: int
    total: int
    squares: int
    low: int
    high: int

    @property
    def scatter(self) -> int:
        """The variance multiplied by the squared count."""
        return self.count * self.squares - self.total**2

    def bounds(self, deviations: Fraction) -> tuple[int, int]:
        """Return the current range narrowed to within ``deviations`` standard deviations of the mean."""
        margin = math.isqrt(math.floor(deviations**2 * self.scatter))
        return max(self.low, -((margin - self.total) // self.count)), min(
            self.high, (self.total + margin) // self.count
        )


@per_number_type()
def trimmed_statistics(columns: ColumnSet, deviations: float = 3) -> DataFrame:
    """Iteratively drop outliers until none remain, then compute statistics on the retained values.

    An outlier is more than ``deviations`` standard deviations from the mean. Only integer and decimal
    columns are supported. The source is scanned once; each iteration is then one aggregation over the
    distinct values of the columns that have not converged. All arithmetic is exact, so a value
    exactly on the boundary is always retained.
    """
    if deviations < 1:
        raise ValueError("trimming at less than one deviation could drop every value")
    if not all(column.is_exact_number for column in columns):
        raise TypeError("trimming takes integer and decimal columns")
    scale_factor = 10**columns.scale
    with scratch_scope():
        counts = count_numeric_values(columns)
        precision = counts.schema["num"].dataType.precision
        unscaled_sql = f"CAST(replace(try_cast(num AS string), '.') AS decimal({precision},0)) AS num"
        unscaled_df = counts.selectExpr("column_id", unscaled_sql, "freq")
        steps = _trim_outliers(unscaled_df, precision, Fraction(str(deviations)))
    rows = [
        (
            column.table,
            column.name,
            *_summarize_steps(steps.get(column.id, []), scale_factor),
        )
        for column in columns
    ]
    return create_local_table(columns.spark, rows, _RESULT_SCHEMA)


def _trim_outliers(
    unscaled_df: DataFrame, precision: int, deviations: Fraction
) -> dict[int, list[_Moments]]:
    """Return each column's moments before trimming and after every step that dropped some of its values."""
    steps: dict[int, list[_Moments]] = {}
    bounds_schema = (
        f"column_id int, low decimal({precision},0), high decimal({precision},0)"
    )
    retained_df = unscaled_df
    while True:
        updated_bounds = []
        for column_id, moments in _compute_moments(retained_df, precision).items():
            steps.setdefault(column_id, []).append(moments)
            low, high = moments.bounds(deviations)
            if (low, high) != (moments.low, moments.high):
                updated_bounds.append((column_id, Decimal(low), Decimal(high)))
        if not updated_bounds:
            return steps
        bounds_df = broadcast(
            create_local_table(unscaled_df.sparkSession, updated_bounds, bounds_schema)
        )
        retained_df = unscaled_df.join(bounds_df, "column_id").where(
            "num BETWEEN low AND high"
        )


def _summarize_steps(steps: Sequence[_Moments], scale_factor: int) -> tuple:
    if not steps:
        return 0, 0, 0, None, None, None, None
    final = steps[-1]
    mean, std_dev = (
        numerator / (final.count * scale_factor)
        for numerator in (final.total, math.sqrt(final.scatter))
    )
    return (
        len(steps) - 1,
        final.count,
        steps[0].count - final.count,
        final.low / scale_factor,
        final.high / scale_factor,
        mean,
        std_dev,
    )


def _compute_moments(unscaled_df: DataFrame, precision: int) -> dict[int, _Moments]:
    """Compute each column's moments, splitting large numbers into limbs (digit groups) to avoid overflow."""
    base = 10**_LIMB_DIGITS
    limb_indices = range(math.ceil(precision / _LIMB_DIGITS))
    limb_pairs = list(product(limb_indices, limb_indices))

    def build_limb_sql(index: int) -> str:
        lower_digits = (
            "num" if index == limb_indices[-1] else f"num % {base ** (index + 1)}BD"
        )
        return (
            f"CAST({lower_digits} div {base**index}BD AS decimal({_LIMB_DIGITS},0))"
            if len(limb_indices) > 1
            else "num"
        )

    aggregates = named(
        size="sum(freq)",
        low="min(num)",
        high="max(num)",
        totals=f"array({', '.join(f'sum({build_limb_sql(i)} * freq)' for i in limb_indices)})",
        products=f"array({', '.join(f'sum({build_limb_sql(i)} * {build_limb_sql(j)} * freq)' for i, j in limb_pairs)})",
    )
    return {
        row.column_id: _Moments(
            count=row.size,
            total=sum(
                int(partial_sum) * base**i
                for i, partial_sum in zip(limb_indices, row.totals)
            ),
            squares=sum(
                int(partial_sum) * base ** (i + j)
                for (i, j), partial_sum in zip(limb_pairs, row.products)
            ),
            low=int(row.low),
            high=int(row.high),
        )
        for row in unscaled_df.groupBy("column_id").agg(*aggregates).collect()
    }
