"""Input selection for a run: a schema, and optionally one table and a list of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from colcensus.functions.names import quoted
from colcensus.session import open_concurrently


class Source(Protocol):
    """Interface for listing and reading the tables in a schema."""

    def table_names(self, table_schema: str) -> list[str]: ...

    def read(self, table_schema: str, table_name: str) -> DataFrame: ...


@dataclass(frozen=True)
class FrameSource:
    """Source backed by existing DataFrames, such as filtered tables. The schema name is ignored."""

    tables: Mapping[str, DataFrame]

    def table_names(self, table_schema: str) -> list[str]:
        return list(self.tables)

    def read(self, table_schema: str, table_name: str) -> DataFrame:
        return self.tables[table_name]


@dataclass(frozen=True)
class Selection:
    """The columns to include in a run. Names must match exactly; wildcards are not supported.

    Attributes:
        table_schema: Schema name; required.
        table_name: Table name, or empty for all tables in the schema.
        table_columns: Column names, as a list or a comma-separated string; empty for all.
    """

    table_schema: str
    table_name: str = ""
    table_columns: Sequence[str] | str = ()

    def __post_init__(self) -> None:
        if not self.table_schema:
            raise ValueError("table_schema is required")

    @property
    def column_names(self) -> list[str]:
        """The requested column names. Names parsed from a string are stripped of whitespace and single quotes."""
        if not isinstance(self.table_columns, str):
            return list(self.table_columns)
        return [
            name.strip().strip("'")
            for name in self.table_columns.split(",")
            if name.strip()
        ]

    def open(self, source: Source) -> dict[str, DataFrame]:
        """Read the selected tables and columns, skipping tables with no matching columns."""
        names = source.table_names(self.table_schema)
        if self.table_name:
            if self.table_name not in names:
                raise LookupError(
                    f"schema {self.table_schema!r} has no table {self.table_name!r}"
                )
            names = [self.table_name]
        if not names:
            raise LookupError(f"schema {self.table_schema!r} has no tables")
        tables = open_concurrently(
            lambda name: source.read(self.table_schema, name), names
        )
        if not (requested_columns := self.column_names):
            return tables
        tables = keep_columns(tables, dict.fromkeys(tables, requested_columns))
        if not tables:
            raise LookupError(
                f"no selected table has any of the columns {requested_columns}"
            )
        return tables


def keep_columns(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Select the requested columns that exist in each table, omitting tables with no matching columns."""
    matched_columns = {
        name: [
            column for column in df.columns if column in columns_by_table.get(name, ())
        ]
        for name, df in tables.items()
    }
    return {
        name: tables[name].select(*map(quoted, columns))
        for name, columns in matched_columns.items()
        if columns
    }
