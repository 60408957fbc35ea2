"""Exact statistics of numeric columns: distributions, percentiles, histograms and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

from colcensus.functions import column_named, exact_ratio, first_column, named
from colcensus.functions.kinds import fully_matches
from colcensus.operators.columns import PassthroughColumn, ColumnSet, per_number_type
from colcensus.operators.ranks import (
    compute_percentiles,
    percentile_rank_sql,
    add_running_totals,
    percentile_value_sql,
)
from colcensus.schema import QUARTILES
from colcensus.workspace import materialize

_DECIMAL_PATTERN = "[-+]?[0-9]{1,24}([.][0-9]{1,4})?"


def count_numeric_values(columns: ColumnSet) -> DataFrame:
    """Return materialized ``(column_id, num, freq)`` counts, one row per column and distinct finite number."""
    counts = (
        columns.counts()
        .where(columns.present)
        .select("column_id", columns.numeric_value.alias("num"), "freq")
    )
    return columns.materialize(counts).where("num IS NOT NULL")


@per_number_type("num")
def cumulative_distribution(columns: ColumnSet) -> DataFrame:
    """Return each column's distinct numbers with their frequency (``freq``) and cumulative frequency (``cum``)."""
    ranked = add_running_totals(count_numeric_values(columns), ["column_id"])
    return columns.label(ranked).selectExpr(
        "table_name", "field", "num", "freq", "cum_freq AS cum"
    )


@per_number_type("num")
def percentile_table(columns: ColumnSet, percents: Sequence[float]) -> DataFrame:
    """Return one row per column and percentile, with the target rank and the value at that rank."""
    percents_by_name = {
        f"at_{index}": percent for index, percent in enumerate(percents)
    }
    percentiles = columns.complete(
        compute_percentiles(count_numeric_values(columns), percents_by_name)
    ).fillna(0, ["value_count"])
    structs_sql = ", ".join(
        f"struct({percent} AS pct, {percentile_rank_sql(percent, 'value_count')} AS target_rank, {name} AS num)"
        for name, percent in percents_by_name.items()
    )
    unpivoted = percentiles.selectExpr("*", f"inline(array({structs_sql}))")
    return unpivoted.select(
        "table_name", "field", "pct", "value_count", "target_rank", "num"
    )


@per_number_type("bin_start", "bin_end")
def histograms(columns: ColumnSet, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. Constant columns get one bin.

    One scan finds the ranges and a second counts the values per bin, so only aggregates are shuffled.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    numbers = (
        columns.cells()
        .select("column_id", columns.numeric_value.alias("num"))
        .where("num IS NOT NULL")
    )
    ranges = materialize(
        numbers.groupBy("column_id").agg(*named(low="min(num)", high="max(num)"))
    )

    quotient_sql = _bin_quotient(numbers.schema["num"].dataType, bins)
    bin_counts = (
        numbers.join(broadcast(ranges), "column_id")
        .groupBy(
            "column_id",
            *named(bin_no=f"int(if(low = high, 0, least({bins - 1}, {quotient_sql})))"),
        )
        .count()
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, if(low = high, 0, {bins - 1}))) AS bin_no"
    )
    return columns.label(
        all_bins.join(bin_counts, ["column_id", "bin_no"], "left")
    ).selectExpr(
        "table_name",
        "field",
        "bin_no",
        f"low + (high - low) * bin_no / {bins} AS bin_start",
        f"low + (high - low) * (bin_no + 1) / {bins} AS bin_end",
        "nvl(count, 0) AS freq",
    )


def _bin_quotient(dtype: DataType, bins: int) -> str:
    if not isinstance(dtype, DecimalType):
        return f"floor((num - low) * {bins} / (high - low))"
    quotient_sql = f"(num - low) * {bins} div (high - low)"
    if dtype.precision + len(str(bins)) <= 36:
        return quotient_sql
    # Spark would reduce the scale to fit these results. Use unscaled integers to avoid that rounding.
    unscaled_template = "CAST(replace(try_cast({} AS string), '.') AS decimal(38,0))"
    num, low, high = map(unscaled_template.format, ("num", "low", "high"))
    return f"nvl(try_multiply(try_subtract({num}, {low}), {bins}) div try_subtract({high}, {low}), {quotient_sql})"


@per_number_type("num", "lower_fence", "upper_fence")
def outlier_rows(
    columns: ColumnSet, row_id: PassthroughColumn = first_column, reach: float = 3
) -> DataFrame:
    """Return the cells more than ``reach`` interquartile ranges below their column's Q1 or above its Q3."""
    margin_sql = f"{Decimal(str(reach)):f} * (upper - lower)"
    fences = compute_percentiles(
        count_numeric_values(columns), {"lower": 25, "upper": 75}
    ).selectExpr(
        "column_id",
        f"lower - {margin_sql} AS lower_fence",
        f"upper + {margin_sql} AS upper_fence",
    )
    cells = columns.cells(row_id=row_id).withColumn("num", columns.numeric_value)
    cells_with_fences = cells.join(broadcast(columns.label(fences)), "column_id")
    outliers = cells_with_fences.where("num < lower_fence OR num > upper_fence")
    return outliers.select(
        "table_name", "field", "row_id", "num", "lower_fence", "upper_fence"
    )


def compute_decimal_statistics(columns: ColumnSet) -> DataFrame:
    """Compute exact statistics for numeric strings with up to 24 integer digits and 4 decimal places."""
    parsed_number = when(
        fully_matches("text", _DECIMAL_PATTERN), expr("try_cast(text AS decimal(28,4))")
    )
    by_number = columns.cells().groupBy("column_id", parsed_number.alias("num"))
    counts = columns.materialize(by_number.agg(*named(freq="count(1)")))
    base_stats = counts.groupBy("column_id").agg(
        *named(
            number_count="sum(if(num IS NULL, 0, freq))",
            skipped_count="sum(if(num IS NULL, freq, 0))",
            distinct_numbers="count(num)",
            numeric_min="min(num)",
            numeric_max="max(num)",
        )
    )
    numeric_counts = counts.where("num IS NOT NULL")
    all_stats = columns.complete(
        base_stats,
        _compute_decimal_means(numeric_counts),
        compute_percentiles(numeric_counts, {"numeric_median": 50}),
    )

    count_cols = ["number_count", "skipped_count", "distinct_numbers"]
    stat_cols = ["numeric_min", "numeric_max", "numeric_mean", "numeric_median"]
    return all_stats.fillna(0, count_cols).selectExpr(
        "table_name",
        "field",
        *count_cols,
        *(f"CAST({name} AS decimal(38,4)) AS {name}" for name in stat_cols),
    )


def _compute_decimal_means(counts: DataFrame) -> DataFrame:
    """Compute each column's mean to four decimal places, using long division to avoid decimal overflow.

    Whole trillions are summed separately and divided first. Reducing the quotient's magnitude by up
    to two leaves a remainder with the same sign as the sum, so it rounds in the correct direction.
    """
    sums = counts.groupBy("column_id").agg(
        *named(
            n="sum(freq)",
            trillions="sum(CAST(num div 1E12BD AS decimal(12,0)) * freq)",
            rest="sum(num % 1E12BD * freq)",
        )
    )
    quotient_sql = "CAST(int(sign(trillions)) * greatest(abs(trillions div n) - 2, 0) AS decimal(12,0)) AS taken"
    divided = sums.selectExpr("*", quotient_sql).selectExpr(
        "*", "(trillions - taken * n) * 1E12BD + rest AS remainder"
    )
    mean = expr("taken * 1E12BD") + exact_ratio("remainder", "n", 4)
    return divided.select("column_id", mean.alias("numeric_mean"))


def profile_by_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute per-group statistics, including quartiles, for the non-null values of a numeric ``measure``.

    Values are pre-aggregated before any shuffle and high-cardinality groups are ranked in
    buckets, so the keys can be arbitrarily skewed.
    """
    group_cols = [f"key_{index}" for index in range(len(keys))]
    values = (
        df.select(*map(column_named, [*keys, measure]))
        .toDF(*group_cols, "num")
        .where("num IS NOT NULL")
    )
    counts = materialize(
        values.groupBy(*group_cols, "num").agg(*named(freq="count(1)"))
    )
    ranked = add_running_totals(
        counts.selectExpr("*", "double(num) * freq AS mass"),
        group_cols,
        ["freq", "mass"],
    )

    addend_sql = (
        "CAST(num AS decimal(19,0))"
        if isinstance(values.schema["num"].dataType, IntegralType)
        else "num"
    )
    sum_of_squares_sql = "sum(freq * pow(double(num) - total_mass / total_freq, 2))"
    agg_exprs = {
        "rec_count": "sum(freq)",
        "cardinality": "count(1)",
        "top_value": "min(struct(-freq, num)).num",
        "numeric_min": "min(num)",
        "numeric_max": "max(num)",
        **{name: percentile_value_sql(percent) for name, percent in QUARTILES.items()},
        "numeric_mean": f"double(sum({addend_sql} * freq)) / sum(freq)",
        "numeric_std_dev": f"if(count(1) = 1, 0, sqrt({sum_of_squares_sql} / sum(freq)))",
    }
    return ranked.groupBy(*group_cols).agg(*named(**agg_exprs)).toDF(*keys, *agg_exprs)
