"""Convert data quality violations into pass/fail results."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from colcensus.operators.frames import create_local_table
from colcensus.sinks import Store

log = logging.getLogger(__name__)

_collected_reports: ContextVar[list[CheckReport] | None] = ContextVar(
    "announced", default=None
)


class CheckFailed(Exception):
    """Raised when a data quality check does not pass."""


@dataclass(frozen=True)
class CheckResult:
    """The result of a single check. ``violations`` is ``None`` if the check could not run."""

    rule_name: str
    table_name: str
    field: str
    violations: int | None

    @property
    def passed(self) -> bool:
        return self.violations == 0

    def __str__(self) -> str:
        label = f"{self.rule_name} {self.table_name}({self.field})"
        if self.violations is None:
            return f"ERROR {label}: no such table or column"
        return (
            f"PASS {label}"
            if self.passed
            else f"FAIL {label}: {self.violations} violations"
        )


@dataclass(frozen=True)
class CheckReport:
    """One result per check, along with the stored rows the results are based on."""

    verdicts: Sequence[CheckResult]
    rows: DataFrame

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.verdicts)

    def verdict_table(self) -> DataFrame:
        schema = "rule_name string, table_name string, field string, violations bigint, passed boolean"
        rows = [(*astuple(result), result.passed) for result in self.verdicts]
        return create_local_table(self.rows.sparkSession, rows, schema).coalesce(1)

    def require_pass(self) -> None:
        if not self.passed:
            raise CheckFailed(
                "; ".join(str(result) for result in self.verdicts if not result.passed)
            )


def report_results(
    results: Iterable[CheckResult], details_df: DataFrame
) -> CheckReport:
    """Log each result, with failures as warnings, and return them as a report."""
    report = CheckReport(list(results), details_df)
    for result in report.verdicts:
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    if (reports := _collected_reports.get()) is not None:
        reports.append(report)
    return report


@contextmanager
def requiring_passes() -> Iterator[None]:
    """Raise ``CheckFailed`` on exit if any check reported in the block failed, so results are written first."""
    reports: list[CheckReport] = []
    token = _collected_reports.set(reports)
    try:
        yield
    finally:
        _collected_reports.reset(token)
    for report in reports:
        report.require_pass()


def evaluate_column_checks(
    rule_name: str,
    columns: Sequence[tuple[str, str]],
    violations_df: DataFrame,
    target: Store,
) -> CheckReport:
    """Write violations labelled by table and field, and report a result for each such pair in ``columns``."""
    target.replace(violations_df)
    stored_df = target.read()
    counts = {
        row[:2]: row["count"]
        for row in stored_df.groupBy("table_name", "field").count().collect()
    }
    return report_results(
        (CheckResult(rule_name, *column, counts.get(column, 0)) for column in columns),
        stored_df,
    )


def evaluate_table_check(
    rule_name: str,
    table_name: str,
    fields: Sequence[str],
    violations_df: DataFrame,
    target: Store,
) -> CheckReport:
    """Write the violations of a multi-column check on one table and report its result."""
    target.replace(violations_df)
    stored_df = target.read()
    return report_results(
        [CheckResult(rule_name, table_name, ",".join(fields), stored_df.count())],
        stored_df,
    )
