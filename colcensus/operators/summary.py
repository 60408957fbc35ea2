"""Build the value summary (one row per column and distinct value) and derive metrics from it.

Every exact profile metric can be computed from this table, and two summaries merge by summing
their frequencies. This allows a profile to be updated incrementally without rescanning old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collate

from colcensus.functions import clip_value, named
from colcensus.operators.columns import ColumnSet
from colcensus.options import ProfileOptions

COUNT_FIELDS = ["rec_count", "fill_count", "cardinality"]
SIZE_FIELDS = [*COUNT_FIELDS, "min_length", "max_length"]
TYPE_COUNT_AGGREGATES = {
    "numeric_count": "sum(if(num IS NULL, 0, freq))",
    "timestamp_count": "sum(if(ts IS NULL, 0, freq))",
}


def value_summary(
    columns: ColumnSet, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Compute ``(column_id, text, byte_length, num, ts, freq, earlier)`` in one scan and one shuffle.

    ``num`` and ``ts`` are set when the value is a number or a timestamp. Long strings are stored as
    a prefix plus a digest, unless a collation needs to compare them in full. ``earlier`` is 0 here;
    in an incremental summary it holds the value's row count from previous batches.
    """
    counts = (
        columns.counts()
        if options.collation
        else columns.compact_counts(options.max_char_length)
    )
    parsed_columns = [
        columns.number.alias("num"),
        columns.timestamp(options.lenient).alias("ts"),
    ]
    return counts.select(
        "column_id",
        "text",
        "byte_length",
        *parsed_columns,
        "freq",
        *named(earlier="0L"),
    )


def stored_summary(
    columns: ColumnSet, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Materialize :func:`value_summary` as a scratch table to avoid rereading the source."""
    return columns.materialize(value_summary(columns, options))


def compute_size_statistics(
    counts: DataFrame, keys: Sequence[str] = ("column_id",), **extra_aggregates: str
) -> DataFrame:
    """Aggregate value counts into count and length statistics per group, plus any SQL ``extra_aggregates``."""
    return counts.groupBy(*keys).agg(
        *named(
            rec_count="sum(freq)",
            fill_count="sum(if(byte_length > 0, freq, 0))",
            present_count="sum(if(byte_length IS NULL, 0, freq))",
            cardinality="count(byte_length)",
            min_length="min(byte_length)",
            max_length="max(byte_length)",
            total_length="sum(byte_length * freq)",
            **extra_aggregates,
        )
    )


def compute_clipped_frequencies(summary: DataFrame, max_length: int) -> DataFrame:
    """Return ``(column_id, text, freq)`` grouped by clipped text. Only values that need clipping are shuffled."""
    unclipped = summary.where(f"byte_length IS NULL OR byte_length <= {max_length}")
    clipped = (
        summary.where(f"byte_length > {max_length}")
        .groupBy("column_id", clip_value("text", max_length).alias("text"))
        .agg(*named(freq="sum(freq)"))
    )
    return unclipped.select("column_id", "text", "freq").unionByName(clipped)


def compute_collated_frequencies(counts: DataFrame, collation: str) -> DataFrame:
    """Group strings that are equal under ``collation``, representing each group by its bytewise minimum."""
    groups = counts.groupBy("column_id", collate("text", collation).alias("collated"))
    return groups.agg(
        *named(text="min(text)", spellings="count(text)", freq="sum(freq)")
    ).drop("collated")


def collate_string_values(
    summary: DataFrame, columns: ColumnSet, collation: str
) -> DataFrame:
    """Return ``(column_id, text, freq)``, comparing the values of string columns under ``collation``."""
    is_string = columns.strings().includes_row
    non_string_counts = (
        summary.where(~is_string)
        .groupBy("column_id", "text")
        .agg(*named(freq="sum(freq)"))
    )
    return (
        compute_collated_frequencies(summary.where(is_string), collation)
        .drop("spellings")
        .unionByName(non_string_counts)
    )
