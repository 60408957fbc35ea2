"""Helpers for referencing columns and aliasing expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def first_column(table: DataFrame) -> Column:
    """Return the first column, which reports use as the row identifier."""
    return column_named(table.columns[0])


def named(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: ``agg(*named(rows="sum(freq)"))``."""
    return [expr(f"{sql} AS {alias}") for alias, sql in expressions.items()]
