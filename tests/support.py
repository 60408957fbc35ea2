"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from colcensus import ColumnSet, FolderStore
from colcensus.operators.frames import create_local_table
from colcensus.session import session_settings as settings

__all__ = [
    "StoreThatStops",
    "assert_matches_sql",
    "assert_same_rows",
    "by_field",
    "column_of",
    "plan_of",
    "rows_of",
    "settings",
    "table",
]


class StoreThatStops(FolderStore):
    """Store that simulates a crash after a write is committed but before the caller can record its completion."""

    def _publish(self, layers, metadata):
        super()._publish(layers, metadata)
        raise RuntimeError("stopped")


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_table(spark, rows, schema)


def column_of(spark: SparkSession, sql_type: str, **columns: Iterable) -> ColumnSet:
    """Build a ColumnSet with one table per column, named after it. Columns share a type but may differ in length."""
    return ColumnSet.of(
        {
            name: table(spark, f"{name} {sql_type}", zip(values))
            for name, values in columns.items()
        }
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def by_field(df: DataFrame, *column_names: str) -> dict[str, tuple]:
    return {
        field: tuple(values)
        for field, *values in rows_of(df.select("field", *column_names))
    }


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error due to summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: pa.Table, duck, sql: str) -> None:
    expected = duck.sql(sql)
    assert result.column_names == expected.columns
    assert_same_rows(rows_of(result), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
