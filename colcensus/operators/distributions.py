"""Cell-level data and full frequency distributions underlying a profile's top-N lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod

from colcensus.functions import (
    clip_value,
    first_column,
    named,
    pattern_mask,
    rounded_ratio,
)
from colcensus.operators.columns import PassthroughColumn, ColumnSet
from colcensus.operators.summary import (
    COUNT_FIELDS,
    compute_clipped_frequencies,
    compute_collated_frequencies,
    compute_size_statistics,
    stored_summary,
)
from colcensus.operators.toplists import concat_ranked_texts, rank_by_frequency
from colcensus.options import DEFAULT_CLIP_LENGTH, ProfileOptions


def stack_cells(
    columns: ColumnSet,
    row_id: PassthroughColumn = first_column,
    max_length: int = DEFAULT_CLIP_LENGTH,
) -> DataFrame:
    """Unpivot to one row per cell, with its full text, clipped text, pattern, and filled and numeric flags."""
    return columns.label(columns.cells(row_id=row_id)).select(
        "table_name",
        "row_id",
        "field",
        expr("text AS cell_text"),
        clip_value("text", max_length).alias("clipped"),
        pattern_mask("text", max_length).alias("pattern"),
        columns.filled.alias("is_filled"),
        columns.number.isNotNull().alias("looks_numeric"),
    )


def fill_and_cardinality(columns: ColumnSet, precision: int = 4) -> DataFrame:
    """Compute the exact fill rate and cardinality of each column without rendering values as text."""
    counts_df = columns.counts().withColumns(
        {"filled": columns.filled, "present": columns.present}
    )
    stats_df = counts_df.groupBy("column_id").agg(
        *named(
            rec_count="sum(freq)",
            fill_count="sum(if(filled, freq, 0))",
            cardinality="count_if(present)",
        )
    )
    fill_rate = rounded_ratio("fill_count", "rec_count", precision).alias("fill_rate")
    result_df = columns.complete(stats_df).fillna(0, COUNT_FIELDS)
    return result_df.select(
        "table_name", "field", "rec_count", "fill_count", fill_rate, "cardinality"
    )


def compute_value_frequencies(
    columns: ColumnSet, max_length: int = DEFAULT_CLIP_LENGTH
) -> DataFrame:
    """Count rows per column and clipped value, treating nulls as one group."""
    return columns.label(_count_clipped(columns, max_length)).selectExpr(
        "table_name", "field", "text AS clipped", "freq"
    )


def compute_pattern_frequencies(
    columns: ColumnSet, max_length: int = DEFAULT_CLIP_LENGTH
) -> DataFrame:
    """Return the row count, distinct count and minimum value per column and character pattern."""
    patterns_df = (
        columns.counts()
        .groupBy("column_id", pattern_mask("text", max_length).alias("pattern"))
        .agg(
            *named(freq="sum(freq)", distinct_values="count(text)", example="min(text)")
        )
    )
    return columns.label(patterns_df).select(
        "table_name", "field", "pattern", "freq", "distinct_values", "example"
    )


def compute_repeated_modes(
    columns: ColumnSet, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Compute modes among values that occur more than once, so a unique column has none."""
    repeated_df = _count_clipped(columns, options.max_char_length).where("freq > 1")
    totals_df = repeated_df.groupBy("column_id").agg(
        *named(repeated_values="count(1)", repeated_rows="sum(freq)")
    )
    modes_df = concat_ranked_texts(
        rank_by_frequency(repeated_df, options.max_modes), "modes"
    )
    return (
        columns.complete(totals_df, modes_df)
        .fillna(0, ["repeated_values", "repeated_rows"])
        .drop("column_id")
    )


def compute_cardinality_breakdown(
    columns: ColumnSet, max_cardinality: int = 64
) -> DataFrame:
    """Return each value's count and share, for columns with at most ``max_cardinality`` distinct values."""
    counts_df = columns.label(count_low_cardinality_values(columns, max_cardinality))
    return counts_df.selectExpr(
        "table_name", "field", "text AS value_text", "freq", "freq / rec_count AS share"
    )


def count_low_cardinality_values(columns: ColumnSet, max_cardinality: int) -> DataFrame:
    """Return ``(column_id, text, freq, rec_count)`` for columns with few distinct non-null values.

    A first scan counts the distinct hash buckets in each column. That count is a lower bound on
    cardinality, so columns where it exceeds ``max_cardinality`` can be safely pruned without
    shuffling their values.
    """
    bucket = pmod(columns.value_hash, 16 * (max_cardinality + 1)).alias("bucket")
    buckets_df = columns.cells().select("column_id", bucket).distinct()
    candidates_df = (
        buckets_df.groupBy("column_id")
        .agg(*named(used="count(bucket)"))
        .where(f"used <= {max_cardinality}")
    )
    candidate_ids = {row.column_id for row in candidates_df.collect()}

    counts_df = columns.where(lambda column: column.id in candidate_ids).counts()
    total_exprs = named(
        rec_count="sum(freq) OVER (PARTITION BY column_id)",
        cardinality="count(text) OVER (PARTITION BY column_id)",
    )
    return counts_df.select("column_id", "text", "freq", *total_exprs).where(
        f"cardinality <= {max_cardinality}"
    )


def compute_collated_modes(columns: ColumnSet, options: ProfileOptions) -> DataFrame:
    """Compute cardinality and modes under ``options.collation``, along with the bytewise cardinality.

    Values are counted bytewise first, so the expensive collation comparison runs once per distinct string.
    """
    if not options.collation:
        raise ValueError("the options name no collation")
    collated_df = columns.materialize(
        compute_collated_frequencies(columns.counts(), options.collation)
    )
    cardinality_df = collated_df.groupBy("column_id").agg(
        *named(cardinality="count(text)", binary_cardinality="sum(spellings)")
    )
    top_values_df = rank_by_frequency(collated_df, options.max_modes).withColumn(
        "text", clip_value("text", options.max_char_length)
    )
    result_df = columns.complete(
        cardinality_df, concat_ranked_texts(top_values_df, "modes")
    )
    return result_df.fillna(0, ["cardinality", "binary_cardinality"]).drop("column_id")


def profile_long_texts(
    columns: ColumnSet, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Profile long text columns on their full values, and report the rows and cardinality affected by clipping."""
    max_length = options.max_char_length
    summary_df = stored_summary(columns, options)
    stats_df = compute_size_statistics(
        summary_df,
        marked_count=f"sum(if(byte_length > {max_length}, freq, 0))",
        cut_count=f"sum(if(length(text) > {max_length}, freq, 0))",
    )
    clipped_df = compute_clipped_frequencies(summary_df, max_length)
    cardinality_df = clipped_df.groupBy("column_id").agg(
        *named(clipped_cardinality="count(text)")
    )
    modes_df = concat_ranked_texts(
        rank_by_frequency(clipped_df, options.max_modes), "modes"
    )

    count_cols = [
        "rec_count",
        "marked_count",
        "cut_count",
        "cardinality",
        "clipped_cardinality",
    ]
    ave_length = rounded_ratio(
        "total_length", "present_count", options.precision
    ).alias("ave_length")
    result_df = columns.complete(stats_df, cardinality_df, modes_df).fillna(
        0, count_cols
    )
    return result_df.select(
        "table_name",
        "field",
        *count_cols,
        "min_length",
        "max_length",
        ave_length,
        "modes",
    )


def _count_clipped(columns: ColumnSet, max_length: int) -> DataFrame:
    clipped_text = clip_value("text", max_length).alias("text")
    return (
        columns.cells().groupBy("column_id", clipped_text).agg(*named(freq="count(1)"))
    )
