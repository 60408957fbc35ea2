"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnull, lit

from colcensus.functions import column_named, first_column, named
from colcensus.functions.names import quoted
from colcensus.functions.text import is_text_comparable, plain_value
from colcensus.operators.columns import PassthroughColumn, ColumnSet, Tables
from colcensus.operators.frames import create_local_table, union_all
from colcensus.schema import PROFILE_KEY


class ForeignKey(NamedTuple):
    table_name: str
    field: str
    parent_table: str
    parent_field: str


def find_duplicate_values(columns: ColumnSet) -> DataFrame:
    """Check uniqueness: return every non-null value that occurs more than once in its column."""
    duplicates_df = columns.counts().where(columns.present).where("freq > 1")
    return columns.label(duplicates_df).selectExpr(
        "table_name", "field", "text AS value_text", "freq"
    )


def find_null_cells(
    columns: ColumnSet, row_id: PassthroughColumn = first_column
) -> DataFrame:
    """Check for nulls: return one row per null cell, with its source row id."""
    null_cells_df = (
        columns.in_rows_where_any(isnull).cells(row_id=row_id).where(~columns.present)
    )
    return columns.label(null_cells_df).select("table_name", "field", "row_id")


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return every composite key that occurs in more than one row, treating nulls as equal.

    ``versions`` is the number of distinct rows with that key; 1 means they are exact duplicates.
    """
    if not key_cols:
        raise ValueError("the key needs at least one column")
    grouped_by_key = count_row_occurrences(df).groupBy(*map(quoted, key_cols))
    return grouped_by_key.agg(*named(freq="sum(_copies)", versions="count(1)")).where(
        "freq > 1"
    )


def find_orphaned_values(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check referential integrity: return non-null values missing from the parent column, compared as text.

    Each table is scanned once for all keys. Values are aggregated before the join, so a hot key
    contributes only one row and does not cause skew.
    """
    fields_by_table: dict[str, list[str]] = {}
    for key in foreign_keys:
        fields_by_table.setdefault(key.table_name, []).append(key.field)
        fields_by_table.setdefault(key.parent_table, []).append(key.parent_field)
    columns = ColumnSet.of(tables, fields_by_table)
    counts_df = (
        columns.counts()
        .where(columns.present)
        .selectExpr("column_id", "text AS value_text", "freq")
    )
    values_df = columns.label(columns.materialize(counts_df))

    foreign_keys_df = create_local_table(
        columns.spark,
        foreign_keys,
        ", ".join(f"{name} string" for name in ForeignKey._fields),
    )
    parent_df = values_df.selectExpr(
        "table_name AS parent_table", "field AS parent_field", "value_text"
    )
    child_df = values_df.join(broadcast(foreign_keys_df), ["table_name", "field"])
    return child_df.join(parent_df, parent_df.columns, "left_anti").select(
        *ForeignKey._fields, "value_text", "freq"
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_copies``. Strings are compared bytewise."""
    fields_to_normalize = [
        field for field in df.schema if not is_text_comparable(field.dataType)
    ]
    normalized_df = df.withColumns(
        {
            field.name: plain_value(column_named(field.name), field.dataType)
            for field in fields_to_normalize
        }
    )
    return normalized_df.groupBy(*map(quoted, normalized_df.columns)).agg(
        *named(_copies="count(1)")
    )


def count_duplicate_rows(tables: Tables) -> DataFrame:
    """Summarize exact duplicate row counts for each table."""
    agg_exprs = named(
        rec_count="nvl(sum(_copies), 0)",
        distinct_rows="count(1)",
        repeated_groups="count_if(_copies > 1)",
        max_copies="nvl(max(_copies), 0)",
    )
    return union_all(
        count_row_occurrences(df).agg(lit(name).alias("table_name"), *agg_exprs)
        for name, df in tables.items()
    )


def find_invalid_profile_keys(profile_df: DataFrame) -> DataFrame:
    """Return the keys in a stored profile that are duplicated or contain a null."""
    has_null = " OR ".join(f"{name} IS NULL" for name in PROFILE_KEY)
    agg_exprs = named(
        copies="count(1)",
        min_rec_count="min(rec_count)",
        max_rec_count="max(rec_count)",
        min_cardinality="min(cardinality)",
        max_cardinality="max(cardinality)",
    )
    return (
        profile_df.groupBy(*PROFILE_KEY)
        .agg(*agg_exprs)
        .where(f"copies > 1 OR {has_null}")
    )
