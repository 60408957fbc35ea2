"""Profile statistics (totals, min/max and moments) computed in one pass over the value summary."""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import FloatType, StructType

from colcensus.functions import named
from colcensus.functions.numbers import (
    decode_numeric_sort_key,
    normalize_number,
    encode_numeric_sort_key,
)
from colcensus.operators.columns import ColumnSet, SourceColumn
from colcensus.operators.frames import create_local_table
from colcensus.operators.moments import (
    format_decimal,
    compute_exact_sums,
    round_half_up,
    round_sqrt,
)
from colcensus.operators.ranks import magnitude_bucket, compute_percentiles
from colcensus.options import ProfileOptions
from colcensus.schema import (
    LIST_FIELDS,
    NUMERIC_FIELDS,
    QUARTILES,
    TIMESTAMP_FIELDS,
    get_profile_schema,
)

log = logging.getLogger(__name__)

# Squaring is quadratic in a number's length, so exact statistics are limited to this many characters.
MAX_EXACT_NUMBER_LENGTH = 1000
# Numbers with up to this many digits round-trip through a double.
_DOUBLE_DIGITS = 15

# Most numbers fit this type and are summed in the main pass. Columns that do not fit need an extra pass.
_SHORT_DECIMAL_SCALE = 6
_SHORT_DECIMAL_TYPE = f"decimal(30,{_SHORT_DECIMAL_SCALE})"
_EMPTY_COUNTS = dict.fromkeys(
    [
        "rec_count",
        "fill_count",
        "present_count",
        "cardinality",
        "numbers",
        "timestamps",
    ],
    0,
)
_EXCLUDED_FIELDS = ("ver", "table_schema", *LIST_FIELDS, *QUARTILES)


class ColumnStatistics:
    """Per-column statistics, small enough to finalize on the driver with exact fractions.

    If ``subtotals`` is given for all parts of the summary, it supplies the totals and the initial quartile buckets.
    """

    def __init__(
        self,
        summary: DataFrame,
        columns: ColumnSet,
        options: ProfileOptions,
        unrounded: bool = False,
        subtotals: DataFrame | None = None,
    ) -> None:
        self._summary = summary
        self._options = options
        self._unrounded = unrounded
        self._subtotals = subtotals
        freq_groups = (
            _group_by_frequency(summary)
            if subtotals is None
            else subtotals.where("freq IS NOT NULL")
        )
        totals = {
            record["column_id"]: record
            for record in _merge_frequency_groups(freq_groups).toArrow().to_pylist()
        }
        self._records = [
            self._judged(column, totals.get(column.id, _EMPTY_COUNTS))
            for column in columns
        ]
        self._numeric = {
            record["column_id"]: record
            for record in self._records
            if record["is_numeric"]
        }
        if options.exact_statistics:
            self._add_exact_extremes(columns)
            self._add_exact_moments()
        else:
            self._add_floating_statistics()

    def table(self) -> DataFrame:
        """Return ``column_id`` and the profile fields, excluding run metadata, top-N lists and quartiles."""
        fields = get_profile_schema(self._options.exact_statistics)
        schema = StructType(
            [field for field in fields if field.name not in _EXCLUDED_FIELDS]
        ).add("column_id", "integer")
        rows = [list(map(record.get, schema.names)) for record in self._records]
        return create_local_table(self._summary.sparkSession, rows, schema).coalesce(1)

    def with_quartiles(self) -> DataFrame:
        """Return :meth:`table` with quartiles added, rescanning only the numeric columns."""
        numbers = self._numbers(list(self._numeric))
        rows = [
            (column_id, r["numbers"], r["size"], r["low"], r["high"])
            for column_id, r in self._numeric.items()
        ]
        schema = (
            "column_id int, value_count bigint, size bigint, low double, high double"
        )
        bounds = create_local_table(numbers.sparkSession, rows, schema)
        quartiles = compute_percentiles(
            numbers,
            QUARTILES,
            bounds,
            self._slices(),
            as_text=self._options.exact_statistics,
        )
        return self.table().join(
            broadcast(quartiles.drop("value_count")), "column_id", "left"
        )

    def _judged(self, column: SourceColumn, totals: dict) -> dict:
        checked_count = totals["fill_count" if self._options.lenient else "rec_count"]
        record = totals | {
            "column_id": column.id,
            "table_name": column.table,
            "field": column.name,
        }
        record["is_numeric"] = int(0 < checked_count == totals["numbers"])
        record["is_timestamp"] = int(0 < checked_count == totals["timestamps"])
        if record["is_timestamp"]:
            record |= zip(TIMESTAMP_FIELDS, (totals["earliest"], totals["latest"]))
        if totals["rec_count"]:
            record["fill_rate"] = self._as_double(
                Fraction(totals["fill_count"], totals["rec_count"])
            )
        if totals["present_count"]:
            record["ave_length"] = self._as_double(
                Fraction(totals["total_length"], totals["present_count"])
            )
        return record

    def _add_floating_statistics(self) -> None:
        """Add statistics as doubles. An exact sum keeps the mean independent of partitioning and number formatting."""
        high_precision_ids = [
            column_id
            for column_id, record in self._numeric.items()
            if record["short_sum"] is None
        ]
        sums = (
            compute_exact_sums(self._numbers(high_precision_ids), with_squares=False)
            if high_precision_ids
            else {}
        )
        for column_id, record in self._numeric.items():
            total = (
                sums[column_id].total
                if column_id in high_precision_ids
                else Fraction(record["short_sum"])
            )
            std_dev = record["deviation"]
            if math.isfinite(std_dev):
                std_dev = self._as_double(Fraction(repr(std_dev)))
            mean = self._as_double(total / record["numbers"])
            record |= zip(
                NUMERIC_FIELDS, (record["low"], record["high"], mean, std_dev)
            )

    def _add_exact_extremes(self, columns: ColumnSet) -> None:
        """Add the exact min and max, reusing the totals for short numbers and rescanning other columns."""
        # Widening a float does not always give the double nearest to its string representation.
        float_ids = columns.where(
            lambda column: isinstance(column.dtype, FloatType)
        ).ids
        rescan_ids = []
        for column_id, record in self._numeric.items():
            if record["max_length"] > _DOUBLE_DIGITS or column_id in float_ids:
                rescan_ids.append(column_id)
            else:
                low, high = (
                    format_decimal(Fraction(repr(record[bound])), _DOUBLE_DIGITS)
                    for bound in ("low", "high")
                )
                record |= {"numeric_min": low, "numeric_max": high}
        if not rescan_ids:
            return

        key = encode_numeric_sort_key(col("text"))
        length = F.length(normalize_number(col("text")))
        by_column = self._numbers(rescan_ids).groupBy("column_id")
        bounds = by_column.agg(
            decode_numeric_sort_key(F.min(key)),
            decode_numeric_sort_key(F.max(key)),
            F.max(length),
        )
        for column_id, low, high, max_length in bounds.collect():
            if max_length <= MAX_EXACT_NUMBER_LENGTH:
                self._numeric[column_id] |= {"numeric_min": low, "numeric_max": high}
            else:
                record = self._numeric.pop(column_id)
                log.warning(
                    "%(table_name)s.%(field)s has numbers too long for exact statistics",
                    record,
                )

    def _add_exact_moments(self) -> None:
        sums = compute_exact_sums(self._numbers(list(self._numeric)), with_squares=True)
        scale = self._options.precision
        for column_id, record in self._numeric.items():
            mean = sums[column_id].total / record["numbers"]
            variance = sums[column_id].squares / record["numbers"] - mean**2
            record["numeric_mean"] = format_decimal(round_half_up(mean, scale), scale)
            record["numeric_std_dev"] = format_decimal(
                round_sqrt(variance, scale), scale
            )

    def _numbers(self, column_ids: list[int]) -> DataFrame:
        return self._summary.where(
            col("column_id").isin(column_ids) & col("num").isNotNull()
        )

    def _slices(self) -> DataFrame | None:
        if self._subtotals is None:
            return None
        buckets = self._subtotals.where(
            col("column_id").isin(list(self._numeric)) & col("slice").isNotNull()
        )
        return buckets.selectExpr(
            "column_id", "slice", "size", "low", "high", "row_count AS freq"
        )

    def _as_double(self, number: Fraction) -> float:
        try:
            return float(
                number
                if self._unrounded
                else round_half_up(number, self._options.precision)
            )
        except OverflowError:
            return math.inf if number > 0 else -math.inf


def subtotals_of(part: DataFrame) -> DataFrame:
    """Aggregate part of a summary in one pass. Each column gets one row per ``freq`` and one per ``slice``."""
    values = part.withColumns(
        {"short": _parse_short_decimal(), "slice": magnitude_bucket()}
    )
    groups = values.groupingSets(
        [["column_id", "freq"], ["column_id", "slice"]], "column_id", "freq", "slice"
    )
    return groups.agg(*_build_frequency_aggregates(), *named(row_count="sum(freq)"))


def _group_by_frequency(summary: DataFrame) -> DataFrame:
    """Group each column's values by frequency, giving fewer than sqrt(2N) groups for N rows.

    Values within a group have equal weight, so Spark's numerically stable one-pass variance applies.
    """
    return (
        summary.withColumn("short", _parse_short_decimal())
        .groupBy("column_id", "freq")
        .agg(*_build_frequency_aggregates())
    )


def _parse_short_decimal() -> Column:
    fits_scale = f"instr(text, '.') = 0 OR octet_length(text) - instr(text, '.') <= {_SHORT_DECIMAL_SCALE}"
    return expr(
        f"if(num IS NOT NULL AND ({fits_scale}), try_cast(text AS {_SHORT_DECIMAL_TYPE}), NULL)"
    )


def _build_frequency_aggregates() -> list[Column]:
    return named(
        entries="count(1)",
        filled="count_if(byte_length > 0)",
        present="count(byte_length)",
        first_met="count_if(byte_length IS NOT NULL AND earlier = 0)",
        min_length="min(byte_length)",
        max_length="max(byte_length)",
        lengths="sum(byte_length)",
        size="count(num)",
        low="min(num)",
        high="max(num)",
        pool_mean="avg(num)",
        pool_variance="var_pop(num)",
        pool_sum="if(count(short) = count(num), try_multiply(try_sum(short), freq), NULL)",
        times="count(ts)",
        earliest="min(ts)",
        latest="max(ts)",
    )


def _merge_frequency_groups(freq_groups: DataFrame) -> DataFrame:
    """Merge frequency groups into one row of weighted aggregates for each column that has rows."""
    aggregates = named(
        rec_count="sum(entries * freq)",
        fill_count="sum(filled * freq)",
        present_count="sum(present * freq)",
        cardinality="sum(first_met)",
        min_length="min(min_length)",
        max_length="max(max_length)",
        total_length="sum(lengths * freq)",
        size="sum(size)",
        numbers="sum(size * freq)",
        low="min(low)",
        high="max(high)",
        short_sum="if(bool_and(size = 0 OR pool_sum IS NOT NULL), try_sum(pool_sum), NULL)",
        deviation="""if(min(low) = max(high), 0, sqrt(try_divide(
            sum(size * freq * (pool_variance + pow(pool_mean - mean, 2))), sum(size * freq))))""",
        timestamps="sum(times * freq)",
        earliest="min(earliest)",
        latest="max(latest)",
    )
    window_sql = "OVER (PARTITION BY column_id)"
    mean = expr(
        f"try_divide(sum(size * freq * pool_mean) {window_sql}, sum(size * freq) {window_sql})"
    )
    return freq_groups.withColumn("mean", mean).groupBy("column_id").agg(*aggregates)
