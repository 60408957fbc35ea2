"""Column profiling: 25 metrics for every column of every table.

Profiling runs in two stages. The first computes counts, lengths, type flags, quartiles, modes and patterns.
The second adds statistics for the columns that the first flags as numeric or timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from colcensus.functions import named
from colcensus.operators.columns import ColumnSet, Tables
from colcensus.operators.figures import ColumnStatistics
from colcensus.operators.frames import conform_to_schema
from colcensus.operators.lists import build_top_lists
from colcensus.operators.summary import collate_string_values, stored_summary
from colcensus.options import ProfileOptions
from colcensus.schema import (
    NUMERIC_FIELDS,
    PROFILE_KEY,
    QUARTILES,
    TIMESTAMP_FIELDS,
    get_first_stage_schema,
    get_profile_schema,
)
from colcensus.session import alongside


def profile_tables(
    tables: Tables, table_schema: str, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Profile every column of the named DataFrames, scanning each once.

    Returns one row per column, even for empty tables, ordered by schema, table and field.
    """
    columns = ColumnSet.of(tables)
    summary = stored_summary(columns, options)
    return profile_from_summary(summary, columns, table_schema, options).orderBy(
        *PROFILE_KEY
    )


def profile_from_summary(
    summary: DataFrame,
    columns: ColumnSet,
    table_schema: str,
    options: ProfileOptions,
    list_entries: DataFrame | None = None,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Compute both stages from a materialized value summary, without reading the source tables.

    A layered summary requires the layers' ``list_entries``. Passing their ``subtotals`` avoids extra scans.
    """
    profile, _ = _describe_columns(summary, columns, options, list_entries, subtotals)
    metadata_cols = {"ver": lit(options.version), "table_schema": lit(table_schema)}
    return conform_to_schema(
        profile.withColumns(metadata_cols), get_profile_schema(options.exact_statistics)
    )


def profile_statistics(
    columns: ColumnSet, options: ProfileOptions = ProfileOptions()
) -> DataFrame:
    """Compute only counts, type flags, and numeric and timestamp statistics, avoiding the cost of top-N lists."""
    stats_df = ColumnStatistics(
        stored_summary(columns, options), columns, options
    ).with_quartiles()
    fields = [
        "rec_count",
        "fill_count",
        "is_numeric",
        "is_timestamp",
        *NUMERIC_FIELDS,
        *QUARTILES,
        *TIMESTAMP_FIELDS,
    ]
    return stats_df.select("table_name", "field", *fields)


def compute_first_stage(
    summary: DataFrame, columns: ColumnSet, table_schema: str, options: ProfileOptions
) -> tuple[DataFrame, ColumnStatistics]:
    """Return counts, lengths, type flags, quartiles, modes and patterns, plus the statistics for the second stage."""
    profile, column_stats = _describe_columns(summary, columns, options)
    first_stage = profile.withColumn("table_schema", lit(table_schema))
    return (
        conform_to_schema(
            first_stage, get_first_stage_schema(options.exact_statistics)
        ),
        column_stats,
    )


def compute_second_stage(
    first_stage: DataFrame, column_stats: ColumnStatistics, options: ProfileOptions
) -> DataFrame:
    """Add numeric and timestamp statistics to a first-stage profile."""
    stats_df = column_stats.table().select(
        "table_name", "field", *NUMERIC_FIELDS, *TIMESTAMP_FIELDS
    )
    profile = first_stage.join(broadcast(stats_df), ["table_name", "field"], "left")
    return conform_to_schema(
        profile.withColumn("ver", lit(options.version)),
        get_profile_schema(options.exact_statistics),
    )


def compute_second_stage_from_source(
    first_stage: DataFrame, tables: Tables, options: ProfileOptions
) -> DataFrame:
    """Complete a stored first stage by scanning only its numeric and timestamp columns, without shuffling values."""
    flagged_columns = first_stage.where("is_numeric = 1 OR is_timestamp = 1").select(
        "table_name", "field"
    )
    fields_by_table: dict[str, list[str]] = {}
    for table_name, field in flagged_columns.collect():
        fields_by_table.setdefault(table_name, []).append(field)
    columns = ColumnSet.of(tables, fields_by_table)
    derived_cols = {
        "byte_length": columns.byte_length,
        "num": columns.number,
        "ts": columns.timestamp(options.lenient),
    }
    cells = (
        columns.cells()
        .withColumns(derived_cols)
        .selectExpr("*", "1L AS freq", "0L AS earlier")
    )
    return compute_second_stage(
        first_stage, ColumnStatistics(cells, columns, options), options
    )


def build_table_overview(profile: DataFrame) -> DataFrame:
    """Aggregate a profile to one row per table, with its row count and column counts by category."""
    return profile.groupBy("table_schema", "table_name").agg(
        *named(
            rec_count="max(rec_count)",
            column_count="count(1)",
            numeric_columns="count_if(is_numeric = 1)",
            timestamp_columns="count_if(is_timestamp = 1)",
            incomplete_columns="count_if(fill_count < rec_count)",
            unfilled_columns="count_if(fill_count = 0 AND rec_count > 0)",
            constant_columns="count_if(cardinality = 1)",
            unique_columns="count_if(cardinality = rec_count AND rec_count > 0)",
        )
    )


def find_columns_without_statistics(profile: DataFrame) -> DataFrame:
    """Return the numeric columns of a profile whose values were too long for exact statistics."""
    return profile.where("is_numeric = 1 AND numeric_mean IS NULL").select(
        *PROFILE_KEY, "max_length"
    )


def _describe_columns(
    summary: DataFrame,
    columns: ColumnSet,
    options: ProfileOptions,
    list_entries: DataFrame | None = None,
    subtotals: DataFrame | None = None,
) -> tuple[DataFrame, ColumnStatistics]:
    with alongside(
        columns.spark, lambda: build_top_lists(summary, columns, options, list_entries)
    ) as top_lists_future:
        column_stats = ColumnStatistics(summary, columns, options, subtotals=subtotals)
        profile = column_stats.with_quartiles().join(
            broadcast(top_lists_future.result()), "column_id", "left"
        )
    if options.collation:
        by_column = collate_string_values(summary, columns, options.collation).groupBy(
            "column_id"
        )
        cardinalities = by_column.agg(*named(cardinality="count(text)"))
        profile = (
            profile.drop("cardinality")
            .join(cardinalities, "column_id", "left")
            .fillna(0, ["cardinality"])
        )
    return profile, column_stats
