"""Top-N lists for a profile: each column's most frequent values and its most and least frequent patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from colcensus.functions import clip_value, named, pattern_mask
from colcensus.operators.columns import ColumnSet
from colcensus.operators.frames import get_rows_per_task
from colcensus.operators.parallelism import estimated_bytes
from colcensus.operators.summary import collate_string_values
from colcensus.operators.toplists import (
    LIST_SEPARATOR,
    filter_top_candidates,
    rank_by_frequency,
    get_top_rows,
)
from colcensus.options import ProfileOptions
from colcensus.schema import LIST_FIELDS
from colcensus.workspace import materialize

_SAMPLING_DENOMINATOR = 100
_STORED_ENTRY_BYTES = 32


def build_top_lists(
    summary: DataFrame,
    columns: ColumnSet,
    options: ProfileOptions,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Build the top-N lists for each ``column_id`` in two passes over a materialized summary.

    For a layered summary, pass every layer's :func:`list_entries` as ``entries``. The summary is then
    read only if a collation is set.
    """
    if entries is None:
        regrouped, untruncated = _find_candidates(summary, options)
        entries = regrouped.unionByName(untruncated)
    else:
        # An untruncated value's frequency already includes earlier layers.
        total_freq = named(freq="if(kind = 'intact', max(freq), sum(freq))")
        entries = entries.groupBy("kind", "column_id", "text").agg(*total_freq)
    if options.collation:
        patterns = collate_string_values(
            entries.where("kind = 'pattern'").drop("kind"), columns, options.collation
        )
        top_values = rank_by_frequency(
            collate_string_values(summary, columns, options.collation),
            options.max_modes,
        )
        # Values are ranked before truncation, so the negated rank replaces the frequency to preserve their order.
        truncated_text = clip_value("text", options.max_char_length).alias("text")
        values = top_values.select(
            "column_id", truncated_text, *named(freq="-place", kind="'clipped'")
        )
        entries = patterns.withColumn("kind", lit("pattern")).unionByName(values)
    list_names = expr(
        "if(kind = 'pattern', array('popular_patterns', 'rare_patterns'), array('modes'))"
    )
    return _rank_and_concat_entries(
        entries.withColumn("list", explode(list_names)), options
    )


def list_entries(layer: DataFrame, options: ProfileOptions) -> DataFrame:
    """Return one summary layer's list candidates: patterns, truncated values and top untruncated values.

    An overall top value is also a top value in the last layer containing it, where its frequency is complete.
    """
    regrouped, untruncated = _find_candidates(layer, options)
    if options.collation:
        return regrouped
    return regrouped.unionByName(
        rank_by_frequency(untruncated, options.max_modes).drop("place")
    )


def _find_candidates(
    summary: DataFrame, options: ProfileOptions
) -> tuple[DataFrame, DataFrame]:
    """Return ``(kind, column_id, text, freq)`` for patterns and truncated values, and for untruncated candidates."""
    is_large = (
        estimated_bytes(summary)
        >= get_rows_per_task(summary.sparkSession) * _STORED_ENTRY_BYTES
    )
    max_length = options.max_char_length
    regrouped = materialize(
        _count_frequencies_by_kind(summary, max_length, with_sample=is_large)
    )
    untruncated = summary.where(f"(byte_length > {max_length}) IS NOT TRUE")
    untruncated = untruncated.selectExpr(
        "'intact' AS kind", "column_id", "text", "earlier + freq AS freq"
    )
    if is_large:
        untruncated = filter_top_candidates(
            untruncated, regrouped.where("kind = 'sample'"), options.max_modes
        )
    return regrouped.where("kind != 'sample'"), untruncated


def _rank_and_concat_entries(entries: DataFrame, options: ProfileOptions) -> DataFrame:
    """Build all three lists from one ranking, breaking ties by ascending text. Nulls take a rank but are omitted."""
    order_by = [expr("if(list = 'rare_patterns', freq, -freq)"), "text"]
    ranked = get_top_rows(
        entries,
        ["column_id", "list"],
        order_by,
        max(options.max_modes, options.max_patterns),
    )
    top_entries = ranked.where(
        f"place <= if(list = 'modes', {options.max_modes}, {options.max_patterns})"
    )
    list_aggregates = {
        name: f"listagg(if(list = '{name}', text, NULL), '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY place)"
        for name in LIST_FIELDS
    }
    return top_entries.groupBy("column_id").agg(*named(**list_aggregates))


def _count_frequencies_by_kind(
    summary: DataFrame, max_length: int, with_sample: bool
) -> DataFrame:
    """Count frequencies by ``kind``: all patterns, truncated values and an optional sample of the other values."""
    # Timestamps are numerous and long but share one pattern, so compute it once from a literal.
    is_timestamp = expr("ts IS NOT NULL AND byte_length = 19 AND contains(text, ' ')")
    timestamp_pattern = when(
        is_timestamp, pattern_mask(lit("1970-01-01 00:00:00"), max_length)
    )
    is_sampled = lit(with_sample) & (F.hash("text") % _SAMPLING_DENOMINATOR == 0)
    exprs = {
        "pattern": timestamp_pattern.otherwise(pattern_mask("text", max_length)),
        "use": when(col("byte_length") > max_length, "clipped").when(
            is_sampled, "sample"
        ),
    }
    return (
        summary.withColumns(exprs)
        .withColumn(
            "value", when(col("use").isNotNull(), clip_value("text", max_length))
        )
        .selectExpr(
            "column_id",
            "freq",
            "stack(2, 'pattern', pattern, use, value) AS (kind, text)",
        )
        .where("kind IS NOT NULL")
        .groupBy("kind", "column_id", "text")
        .agg(*named(freq="sum(freq)"))
    )
