"""Nightly incremental refresh of a schema's stored profile, profiling only new and changed tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from colcensus.operators.frames import create_local_table, union_all
from colcensus.operators.profile import profile_tables
from colcensus.options import ProfileOptions
from colcensus.plans.profile_run import check_target
from colcensus.plans.verdicts import CheckReport, CheckResult, report_results
from colcensus.schema import get_profile_schema
from colcensus.session import open_concurrently
from colcensus.sinks import Store
from colcensus.sources import ParquetSource
from colcensus.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_LOG_SCHEMA = "run int, ver string, table_schema string, table_name string, outcome string, state string, error string"
_READ_ERRORS = (PySparkException, Py4JJavaError, LookupError)


class _LogEntry(NamedTuple):
    """Run log entry for one table. ``state`` fingerprints the files and options used for its stored profile."""

    outcome: str
    state: str | None = None
    error: str | None = None


def refresh_profile(
    source: ParquetSource,
    table_schema: str,
    target: Store,
    run_log: Store,
    *,
    options: ProfileOptions = ProfileOptions(),
) -> CheckReport:
    """Profile ``new`` and ``changed`` tables, and delete the rows of dropped (``gone``) tables and columns.

    Changes are detected from file listings, so ``unchanged`` tables are never scanned. Changing any
    option other than the version also counts as a change. An unreadable table is marked ``failed``:
    it keeps its stored rows, does not block other tables, and is retried on the next run. Outcomes
    are appended to ``run_log`` after the profile is written, so a run interrupted between the two
    writes is simply redone. The report contains this run's entries and fails if any table failed.
    """
    check_target(target, "incremental", options)
    names = source.table_names(table_schema)
    if not names:
        raise LookupError(f"schema {table_schema!r} has no tables")
    in_schema = col("table_schema") == table_schema
    profiled_tables = (
        _get_table_names(target.read().where(in_schema)) if target.exists() else set()
    )
    last_run, last_states = (
        _get_last_run(run_log.read().where(in_schema)) if run_log.exists() else (0, {})
    )

    def detect_change(name: str) -> _LogEntry:
        try:
            state = f"{source.fingerprint(table_schema, name)} {replace(options, version='')}"
        except _READ_ERRORS as error:
            return _make_failure_entry(name, error)
        if name not in profiled_tables:
            return _LogEntry("new", state)
        return _LogEntry(
            "unchanged" if state == last_states.get(name) else "changed", state
        )

    entries = dict.fromkeys(
        sorted(profiled_tables), _LogEntry("gone")
    ) | open_concurrently(detect_change, names)
    pending_tables = [
        name for name, entry in entries.items() if entry.outcome in ("new", "changed")
    ]
    with scratch_scope():
        profiles, failures = (
            _profile_readable(source, table_schema, pending_tables, options)
            if pending_tables
            else ([], {})
        )
        entries |= failures
        stale_tables = [
            name
            for name, entry in entries.items()
            if entry.outcome in ("new", "changed", "gone")
        ]
        if stale_tables or not target.exists():
            updates_df = union_all(
                [
                    create_local_table(
                        source.spark, [], get_profile_schema(options.exact_statistics)
                    ),
                    *profiles,
                ]
            )
            target.replace_where(
                updates_df, in_schema & col("table_name").isin(stale_tables)
            )

    log_rows = [
        (last_run + 1, options.version, table_schema, name, *entry)
        for name, entry in entries.items()
    ]
    run_log.append(create_local_table(source.spark, log_rows, _LOG_SCHEMA).coalesce(1))
    results = (
        CheckResult("readable", name, "*", int(entry.outcome == "failed"))
        for name, entry in entries.items()
    )
    return report_results(
        results, run_log.read().where(in_schema & (col("run") == last_run + 1))
    )


def _profile_readable(
    source: ParquetSource,
    table_schema: str,
    names: Sequence[str],
    options: ProfileOptions,
) -> tuple[list[DataFrame], dict[str, _LogEntry]]:
    """Profile the tables together. On a read error, recursively bisect the list to isolate unreadable tables."""
    try:
        tables = open_concurrently(lambda name: source.read(table_schema, name), names)
        return [materialize(profile_tables(tables, table_schema, options))], {}
    except _READ_ERRORS as error:
        if len(names) == 1:
            return [], {names[0]: _make_failure_entry(names[0], error)}
    halves = (names[: len(names) // 2], names[len(names) // 2 :])
    (left, left_failures), (right, right_failures) = (
        _profile_readable(source, table_schema, half, options) for half in halves
    )
    return left + right, left_failures | right_failures


def _make_failure_entry(table_name: str, error: Exception) -> _LogEntry:
    message = " ".join(
        line for line in str(error).splitlines() if not line.startswith("\t")
    )[:1000]
    log.error("table %s cannot be read: %s", table_name, message)
    return _LogEntry("failed", error=message)


def _get_table_names(profile_df: DataFrame) -> set[str]:
    return {
        row.table_name for row in profile_df.select("table_name").distinct().collect()
    }


def _get_last_run(log_df: DataFrame) -> tuple[int, dict[str, str | None]]:
    last_run = log_df.select(F.max("run")).first()[0] or 0
    return last_run, dict(
        log_df.where(col("run") == last_run).select("table_name", "state").collect()
    )
