"""Catalog sources: the Spark catalog, and a database server's column catalog exported as a table.

An exported catalog has the schema of ``information_schema.columns``; only ``table_schema``,
``table_name`` and ``column_name`` are required. Its entries may be stale.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, broadcast, col, explode, when

from colcensus.functions.names import quoted
from colcensus.operators.columns import ColumnSet, Tables
from colcensus.sources.selection import Selection, keep_columns


@dataclass(frozen=True)
class CatalogSource:
    """Source for the tables and views in a ``database`` or ``catalog.database``, excluding temporary views."""

    spark: SparkSession

    def table_names(self, table_schema: str) -> list[str]:
        database = _quote_schema_name(table_schema)
        if not self.spark.catalog.databaseExists(database):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {database}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, table_schema: str, table_name: str) -> DataFrame:
        return self.spark.table(
            f"{_quote_schema_name(table_schema)}.{quoted(table_name)}"
        )


def find_matching_entries(
    catalog: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Return the catalog entries matching each named selection, using a single filtered scan."""
    conditions = {
        name: _build_selection_filter(selection)
        for name, selection in selections.items()
    }
    matched_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    schemas = sorted({selection.table_schema for selection in selections.values()})
    return (
        catalog.where(col("table_schema").isin(schemas))
        .select(explode(matched_names).alias("request"), "*")
        .withColumnRenamed("column_name", "field")
    )


def find_current_entries(
    catalog: DataFrame, selection: Selection, tables: Tables
) -> DataFrame:
    """Return the selected catalog entries whose column exists in ``tables``."""
    return _join_table_columns(catalog, selection, tables, "left_semi")


def find_stale_entries(
    catalog: DataFrame, selection: Selection, tables: Tables
) -> DataFrame:
    """Return the selected catalog entries whose table or column is missing from ``tables``."""
    missing_kind = when(col("table_name").isin(list(tables)), "column").otherwise(
        "table"
    )
    stale_df = _join_table_columns(catalog, selection, tables, "left_anti")
    return stale_df.select(
        "table_schema", "table_name", "field", missing_kind.alias("missing")
    )


def select_catalog_columns(
    catalog: DataFrame, selection: Selection, tables: Tables
) -> dict[str, DataFrame]:
    """Project ``tables`` to the columns listed in the catalog."""
    columns_by_table: dict[str, list[str]] = {}
    # Collects at most one row per existing column, regardless of catalog size.
    for table, field in (
        find_current_entries(catalog, selection, tables)
        .select("table_name", "field")
        .distinct()
        .collect()
    ):
        columns_by_table.setdefault(table, []).append(field)
    return keep_columns(tables, columns_by_table)


def _quote_schema_name(table_schema: str) -> str:
    return ".".join(map(quoted, table_schema.split(".")))


def _join_table_columns(
    catalog: DataFrame, selection: Selection, tables: Tables, how: str
) -> DataFrame:
    entries_df = catalog.where(_build_selection_filter(selection)).withColumnRenamed(
        "column_name", "field"
    )
    return entries_df.join(
        broadcast(ColumnSet.of(tables).labels), ["table_name", "field"], how
    )


def _build_selection_filter(selection: Selection) -> Column:
    condition = col("table_schema") == selection.table_schema
    if selection.table_name:
        condition &= col("table_name") == selection.table_name
    if selection.column_names:
        condition &= col("column_name").isin(selection.column_names)
    return condition
