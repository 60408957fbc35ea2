"""Exact ranks over value counts, without sorting a whole column or group in one task.

Both operators take rows with a number ``num`` and its row count ``freq``. When a group is too
large for one task to sort, its range is split into equal-width buckets, and oversized buckets
are split again. Bucketing affects only how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from colcensus.functions import named
from colcensus.functions.numbers import decode_numeric_sort_key, encode_numeric_sort_key
from colcensus.operators.frames import (
    null_safe_join,
    create_local_table,
    lookup_join,
    get_rows_per_task,
)
from colcensus.workspace import materialize

_NUM_BUCKETS = 1024
_GROUPS_SPLIT_PER_PASS = 100_000


def percentile_rank_sql(percent: float, count_col: str) -> str:
    """Build SQL for the rank at ``percent`` of ``count_col`` values, rounded half-up. Rank 0 has no value."""
    quantile = Fraction(str(percent)) / 100
    return f"({count_col} * {2 * quantile.numerator} + {quantile.denominator}) div {2 * quantile.denominator}"


def percentile_value_sql(percent: float, count_col: str = "total_freq") -> str:
    """Build a SQL aggregate that selects the value at a percentile's rank from a group's running totals."""
    return f"max(if({_contains_rank_sql(percentile_rank_sql(percent, count_col))}, num, NULL))"


def _contains_rank_sql(rank: str) -> str:
    return f"{rank} BETWEEN cum_freq - freq + 1 AND cum_freq"


def magnitude_bucket() -> Column:
    """Return a log-scale bucket id that is non-decreasing in ``num``.

    It needs no range, so bucket counts from separate runs can be merged. Buckets widen with magnitude.
    At the midpoint of a range starting at zero, they are as narrow as those of an equal-width pass.
    """
    return expr(f"rint(signum(num) * log1p(abs(num)) * {_NUM_BUCKETS // 2})")


def compute_percentiles(
    counts: DataFrame,
    percents: Mapping[str, float],
    bounds: DataFrame | None = None,
    bucket_counts: DataFrame | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Compute the ``value_count`` and the exact value of each named percentile per ``column_id``.

    Values are not interpolated. A column with any null ``num`` is treated as non-numeric and omitted.
    ``counts`` is read several times, so it should be materialized. Each pass keeps only the buckets
    containing a target rank, each about a thousandth of the range, and only the remaining rows are sorted.
    ``num`` may also be a string that sorts in numeric order. To skip the first pass, supply each numeric
    column's ``value_count``, ``size``, ``low`` and ``high`` as ``bounds``. To skip the second, supply its
    ``freq``, ``size``, ``low`` and ``high`` per :func:`magnitude_bucket` as ``bucket_counts``.

    With ``as_text``, ``num`` is the double approximation of ``text``, and the results are full-precision decimal
    strings. Rounding preserves order, so strings are compared only for candidates left after filtering on the doubles.
    """
    if not all(0 <= percent <= 100 for percent in percents.values()):
        raise ValueError("percentiles must lie between 0 and 100")
    counts = counts.select("column_id", "num", "freq", *(["text"] if as_text else []))
    if bounds is None:
        count_exprs = named(value_count="sum(freq)", numbers="count(num)")
        bounds = (
            counts.groupBy("column_id")
            .agg(*_build_range_aggregates(), *count_exprs)
            .where("numbers = size")
        )
    ranges = bounds.selectExpr(
        "column_id", "value_count", "0L AS rows_before", "size", "low", "high"
    )
    candidates, has_oversized_range = _narrow_to_rank_ranges(
        counts, ranges, percents, bucket_counts
    )

    if as_text:
        candidates = candidates.withColumn("num", encode_numeric_sort_key(col("text")))
        if has_oversized_range:
            # Many high-precision numbers can round to the same double, so split them by their exact sort keys.
            ranges = candidates.groupBy("column_id", "value_count", "rows_before").agg(
                *_build_range_aggregates()
            )
            candidates, has_oversized_range = _narrow_to_rank_ranges(
                candidates.select("column_id", "num", "freq"), ranges, percents
            )
    if has_oversized_range:
        # Different representations of the same number cannot be split further, so aggregate them into one row.
        by_number = candidates.groupBy("column_id", "value_count", "rows_before", "num")
        candidates = by_number.agg(*named(freq="sum(freq)"))
    percentile_exprs = {
        name: percentile_value_sql(percent, "value_count")
        for name, percent in percents.items()
    }
    ranked = candidates.repartition("column_id").withColumn(
        "cum_freq", _cumulative_row_count("num")
    )
    percentiles = ranked.groupBy("column_id").agg(
        *named(value_count="max(value_count)", **percentile_exprs)
    )
    return (
        percentiles.withColumns(
            {name: decode_numeric_sort_key(name) for name in percents}
        )
        if as_text
        else percentiles
    )


def _narrow_to_rank_ranges(
    counts: DataFrame,
    ranges: DataFrame,
    percents: Mapping[str, float],
    bucket_counts: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Filter ``counts`` to the ranges containing the target ranks.

    Returns those rows joined to their ranges, and whether any range with a single ``num`` is still oversized.
    """
    spark = counts.sparkSession
    # Another pass is cheaper than a large sort, so narrow the ranges to well below the per-task row limit.
    max_rows = get_rows_per_task(spark) // 10
    while True:
        # Safe to collect: there is at most one range per column and percentile, regardless of table size.
        range_rows = ranges.collect()
        ranges = broadcast(create_local_table(spark, range_rows, ranges.schema))
        candidates = counts.join(ranges, "column_id").where(
            "num >= low AND num <= high"
        )
        oversized_ranges = [row for row in range_rows if row["size"] > max_rows]
        if all(row["low"] == row["high"] for row in oversized_ranges):
            return candidates, bool(oversized_ranges)
        ranges = _find_rank_ranges(
            (
                _split_into_buckets(candidates)
                if bucket_counts is None
                else _merge_bucket_counts(bucket_counts)
            ),
            percents,
        )
        bucket_counts = None


def _split_into_buckets(candidates: DataFrame) -> DataFrame:
    is_text = dict(candidates.dtypes)["num"] == "string"
    return (
        candidates.withColumn(
            "slice", _text_bucket() if is_text else _numeric_bucket(str(_NUM_BUCKETS))
        )
        .groupBy("column_id", "value_count", "rows_before", "slice")
        .agg(*_build_range_aggregates(), *named(freq="sum(freq)"))
    )


def _merge_bucket_counts(bucket_counts: DataFrame) -> DataFrame:
    """Merge partial bucket counts into one row per column and bucket."""
    return (
        bucket_counts.groupBy("column_id", "slice")
        .agg(
            *named(size="sum(size)", low="min(low)", high="max(high)", freq="sum(freq)")
        )
        .selectExpr(
            "*",
            "sum(freq) OVER (PARTITION BY column_id) AS value_count",
            "0L AS rows_before",
        )
    )


def _find_rank_ranges(
    bucket_counts: DataFrame, percents: Mapping[str, float]
) -> DataFrame:
    rank_exprs = [
        f"greatest({percentile_rank_sql(percent, 'value_count')}, 1)"
        for percent in percents.values()
    ]
    return (
        bucket_counts.withColumn("cum_freq", _cumulative_row_count("slice"))
        .where(" OR ".join(map(_contains_rank_sql, rank_exprs)))
        .selectExpr(
            "column_id",
            "value_count",
            "cum_freq - freq AS rows_before",
            "size",
            "low",
            "high",
        )
    )


def _cumulative_row_count(order_col: str) -> Column:
    window_sql = f"PARTITION BY column_id, rows_before ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    return expr(f"rows_before + sum(freq) OVER ({window_sql})")


def add_running_totals(
    counts: DataFrame, keys: Sequence[str], weights: Sequence[str] = ("freq",)
) -> DataFrame:
    """Add ``cum_<weight>``, the inclusive running sum ordered by ``num``, and the group total ``total_<weight>``.

    ``counts`` must be materialized, with one row per group of ``keys`` and distinct non-null number.
    Supports any number of groups, of any size.
    """
    bucketed, bucket_cols = _bucket_skewed_groups(counts, keys)
    running_totals = bucketed.withColumns(
        _build_window_sums([*keys, *bucket_cols], ["num"], weights)
    )
    if not bucket_cols:
        return running_totals

    bucket_totals = (
        bucketed.where(
            " OR ".join(f"{bucket_col} IS NOT NULL" for bucket_col in bucket_cols)
        )
        .groupBy(*keys, *bucket_cols)
        .agg(*named(**{weight: f"sum({weight})" for weight in weights}))
        .withColumns(_build_window_sums(keys, bucket_cols, weights))
    )
    offset_exprs = {
        f"before_{weight}": f"cum_{weight} - {weight}" for weight in weights
    }
    offset_exprs |= {f"group_{weight}": f"total_{weight}" for weight in weights}
    offsets = materialize(
        bucket_totals.select(*keys, *bucket_cols, *named(**offset_exprs))
    )
    adjusted_cols = {
        f"cum_{weight}": expr(f"cum_{weight} + nvl(before_{weight}, 0)")
        for weight in weights
    }
    adjusted_cols |= {
        f"total_{weight}": expr(f"nvl(group_{weight}, total_{weight})")
        for weight in weights
    }
    return (
        lookup_join(running_totals, offsets, [*keys, *bucket_cols])
        .withColumns(adjusted_cols)
        .drop(*bucket_cols, *offset_exprs)
    )


def _build_window_sums(
    keys: Sequence[str], order_cols: Sequence[str], weights: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    frames = {
        "cum": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{prefix}_{weight}": F.sum(weight).over(frame)
        for prefix, frame in frames.items()
        for weight in weights
    }


def _bucket_skewed_groups(
    counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add bucket id columns until every bucket fits in one task. Ids are null where no split is needed."""
    spark = counts.sparkSession
    max_rows = get_rows_per_task(spark)
    bucket_cols: list[str] = []
    while True:
        oversized_groups = (
            counts.groupBy(*keys, *bucket_cols)
            .agg(*_build_range_aggregates())
            .where(f"size > {max_rows} AND low < high")
        )
        # Groups beyond the per-pass limit remain oversized and are split in a later pass.
        groups_to_split = oversized_groups.limit(_GROUPS_SPLIT_PER_PASS).toArrow()
        if groups_to_split.num_rows == 0:
            return counts, bucket_cols
        bounds = broadcast(
            spark.createDataFrame(groups_to_split, oversized_groups.schema)
        )
        bucket_col = f"slice_{len(bucket_cols)}"
        counts = (
            null_safe_join(counts, bounds, [*keys, *bucket_cols], "left")
            .withColumn(
                bucket_col, _numeric_bucket(f"greatest(64, size * 4 div {max_rows})")
            )
            .drop("size", "low", "high")
        )
        bucket_cols.append(bucket_col)


def _build_range_aggregates() -> list[Column]:
    return named(size="count(1)", low="min(num)", high="max(num)")


def _text_bucket() -> Column:
    """Return a bucket key: the common prefix of ``low`` and ``high`` plus the next three characters of ``num``."""
    common_prefix_sql = (
        r"regexp_extract(concat(low, '|', high), r'^([^|]*)[^|]*[|]\1', 1)"
    )
    return expr(f"left(num, length({common_prefix_sql}) + 3)")


def _numeric_bucket(num_buckets_sql: str) -> Column:
    """Return a bucket id that is non-decreasing in ``num`` from ``low`` to ``high``, or null without a range.

    Each endpoint gets its own bucket, so every split makes progress. A range whose width
    overflows is split at zero.
    """
    position_sql = "try_divide(double(try_subtract(num, low)), nullif(double(try_subtract(high, low)), double('inf')))"
    return expr(
        f"CASE WHEN num = low THEN -1 WHEN num = high THEN {num_buckets_sql} + 1 "
        f"WHEN num < high THEN nvl(floor({position_sql} * {num_buckets_sql}), int(num > 0)) END"
    )
