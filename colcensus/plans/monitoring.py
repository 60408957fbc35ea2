"""Persist profile history for a growing table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc
from pyspark.sql.types import StructType

from colcensus.functions import column_named
from colcensus.functions.names import quoted
from colcensus.operators.columns import ColumnSet
from colcensus.operators.drift import profile_by_period
from colcensus.operators.frames import create_local_table
from colcensus.plans.running_profile import RUNNING_STATISTICS, RunningProfile
from colcensus.schema import PROFILE_SCHEMA
from colcensus.sinks import Store
from colcensus.workspace import scratch_scope

_BATCH_HISTORY_SCHEMA = StructType(
    [PROFILE_SCHEMA[name] for name in RUNNING_STATISTICS]
).add("batch", "string")


def truncate_to_month(event_time_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its calendar month."""
    return trunc(column_named(event_time_col).cast("date"), "month")


def refresh_monthly_profile(
    table_name: str,
    df: DataFrame,
    event_time_col: str,
    target: Store,
    month: date | None = None,
) -> DataFrame:
    """Write a profile for each calendar month of ``event_time_col`` and return all stored months.

    If ``month`` is given, only that month is read and overwritten; use this to pick up
    late-arriving data. Rows for other tables in ``target`` are always preserved.
    """
    replace_condition = col("table_name") == table_name
    if month is not None:
        df = _filter_month_range(df, event_time_col, month.year, month.month, months=1)
        replace_condition &= expr(
            f"month_start = make_date({month.year}, {month.month}, 1)"
        )
    with scratch_scope():
        profile_df = profile_by_period(
            ColumnSet.of({table_name: df}), truncate_to_month(event_time_col)
        )
        target.replace_where(
            profile_df.withColumnRenamed("period", "month_start"), replace_condition
        )
    return target.read()


def record_batch(
    running_profile: RunningProfile, batch_name: str, batch: ColumnSet, history: Store
) -> None:
    """Add a batch to a running profile and write the cumulative statistics to ``history``.

    Idempotent: resubmitting a batch never double-counts it, and completes an interrupted run.
    """
    running_profile.add(batch_name, batch)
    if running_profile.latest_batch() == batch_name:
        stats_df = running_profile.statistics(batch).withColumn(
            "batch", lit(batch_name)
        )
        history.replace_where(stats_df, col("batch") == batch_name)


def record_yearly_batches(
    table_name: str,
    df: DataFrame,
    arrival_time_col: str,
    running_profile: RunningProfile,
    history: Store,
) -> DataFrame:
    """Backfill a running profile with one batch per calendar year of arrival, and return its history."""
    years = [
        row[0]
        for row in df.select(F.year(column_named(arrival_time_col)))
        .distinct()
        .collect()
    ]
    if None in years:
        raise ValueError(f"rows without {arrival_time_col} belong to no batch")
    for year in sorted(years):
        batch = ColumnSet.of(
            {table_name: _filter_month_range(df, arrival_time_col, year, 1, months=12)}
        )
        record_batch(running_profile, str(year), batch, history)
    return (
        history.read()
        if history.exists()
        else create_local_table(df.sparkSession, [], _BATCH_HISTORY_SCHEMA)
    )


def _filter_month_range(
    df: DataFrame, time_col: str, year: int, month: int, months: int
) -> DataFrame:
    """Filter with a simple range predicate so pushdown can skip files and row groups of other months."""
    start = f"make_date({year}, {month}, 1)"
    return df.where(
        f"{quoted(time_col)} >= {start} AND {quoted(time_col)} < add_months({start}, {months})"
    )
