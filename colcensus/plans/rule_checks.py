"""Validate entire schemas against the constraints declared in their catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from colcensus.operators.frames import union_all
from colcensus.operators.rules import check_declared_rules
from colcensus.plans.verdicts import CheckReport, CheckResult, report_results
from colcensus.sinks import Store
from colcensus.sources import Selection, Source
from colcensus.sources.catalog import find_current_entries


def run_catalog_checks(
    source: Source, catalog_df: DataFrame, schemas: Sequence[str], target: Store
) -> CheckReport:
    """Check declared key, not-null and length constraints, and overwrite ``target`` with the results.

    Catalog entries for tables and columns that no longer exist are ignored.
    """
    result_dfs = []
    for table_schema in schemas:
        selection = Selection(table_schema)
        tables = selection.open(source)
        result_df = check_declared_rules(
            tables, find_current_entries(catalog_df, selection, tables)
        )
        result_dfs.append(
            result_df.select(lit(table_schema).alias("table_schema"), "*")
        )
    target.replace(union_all(result_dfs))

    stored_df = target.read()
    results = (
        CheckResult(
            row.rule_name,
            f"{row.table_schema}.{row.table_name}",
            row.field,
            row.violations,
        )
        for row in stored_df.collect()
    )
    return report_results(results, stored_df)
