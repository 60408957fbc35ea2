"""Run a suite of data tests declared in a JSON file, with no user code required.

    {"tests": [
        {"test": "unique", "schema": "shop", "table": "orders", "columns": ["order_id"]},
        {"test": "not_null", "schema": "shop", "table": "orders", "columns": ["order_id", "amount"]},
        {"test": "unique_combination", "schema": "shop", "table": "lines", "columns": ["order_id", "line_no"]}
    ]}

``unique`` and ``not_null`` test each listed column independently.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, inline, lit, struct, when

from colcensus.functions import column_named, named, render_text
from colcensus.functions.names import quoted
from colcensus.operators.frames import create_local_table, union_all
from colcensus.operators.parallelism import scale_shuffle_partitions
from colcensus.plans.verdicts import CheckReport, CheckResult, report_results
from colcensus.sinks import Store
from colcensus.sources import Source

TEST_NAMES = ("unique", "not_null", "unique_combination")

_ENTRY_KEYS = {"test", "schema", "table", "columns"}
_LABELS_SCHEMA = (
    "table_schema string, table_name string, field string, test_name string"
)


class DeclaredTest(NamedTuple):
    table_schema: str
    table_name: str
    columns: tuple[str, ...]
    test_name: str

    @property
    def labels(self) -> tuple[str, str, str, str]:
        return (
            self.table_schema,
            self.table_name,
            ",".join(self.columns),
            self.test_name,
        )


def parse_suite(suite_json: str) -> list[DeclaredTest]:
    """Parse a JSON suite into deduplicated tests, raising ``ValueError`` on malformed or unknown input."""
    suite = json.loads(suite_json)
    if (
        not isinstance(suite, dict)
        or suite.keys() != {"tests"}
        or not isinstance(suite["tests"], list)
    ):
        raise ValueError('a declaration is an object with one list, "tests"')
    return list(
        dict.fromkeys(test for entry in suite["tests"] for test in _parse_entry(entry))
    )


def run_declared_tests(
    spark: SparkSession,
    source: Source,
    tests: Sequence[DeclaredTest],
    report: Store,
    violations: Store,
) -> CheckReport:
    """Run the tests, overwriting ``violations`` with the failures and ``report`` with one row per test.

    A violation is either a duplicated key, stored as a JSON array of strings, or a row with a null,
    identified by its first column; ``freq`` is its row count. Values are compared bytewise, and
    composite keys use null-safe equality. A test on a missing table or column gets the status ``error``
    without blocking other tests. Each table is scanned at most twice and shuffled once, regardless
    of the number of tests.
    """
    tables = _open_tables(source, tests)
    runnable_tests = {
        test_no: test
        for test_no, test in enumerate(tests)
        if test[:2] in tables and set(test.columns) <= set(tables[test[:2]].columns)
    }
    violation_dfs = [
        create_local_table(spark, [], "test_no int, texts array<string>, freq bigint")
    ]
    for table_key, df in tables.items():
        violation_dfs += _find_violations(
            df,
            {
                test_no: test
                for test_no, test in runnable_tests.items()
                if test[:2] == table_key
            },
        )
    label_rows = [(test_no, *test.labels) for test_no, test in runnable_tests.items()]
    labels = create_local_table(spark, label_rows, f"test_no int, {_LABELS_SCHEMA}")
    labeled_violations = union_all(violation_dfs).join(broadcast(labels), "test_no")
    with scale_shuffle_partitions(spark, tables.values()):
        violations.replace(
            labeled_violations.selectExpr(
                *labels.columns, "to_json(texts) AS value_texts", "freq"
            )
        )

    violation_counts = (
        violations.read()
        .groupBy("test_no")
        .agg(*named(violations="count(1)", failing_rows="sum(freq)"))
    )
    results = dict.fromkeys(range(len(tests)), ("error", None, None)) | dict.fromkeys(
        runnable_tests, ("pass", 0, 0)
    )
    results |= {
        test_no: ("fail", *counts) for test_no, *counts in violation_counts.collect()
    }
    rows = [(*test.labels, *result) for test, result in zip(tests, results.values())]
    schema = f"{_LABELS_SCHEMA}, status string, violations bigint, failing_rows bigint"
    report.replace(create_local_table(spark, rows, schema).coalesce(1))
    return report_results(
        (
            CheckResult(name, table, field, count)
            for _, table, field, name, _, count, _ in rows
        ),
        report.read(),
    )


def _parse_entry(entry: object) -> list[DeclaredTest]:
    if not isinstance(entry, dict) or entry.keys() != _ENTRY_KEYS:
        raise ValueError(
            f"a test needs exactly the keys {sorted(_ENTRY_KEYS)}: {entry!r}"
        )
    if entry["test"] not in TEST_NAMES:
        raise ValueError(f"the test must be one of {TEST_NAMES}, not {entry['test']!r}")
    columns = entry["columns"] if isinstance(entry["columns"], list) else []
    if not columns or not all(
        name and isinstance(name, str)
        for name in (entry["schema"], entry["table"], *columns)
    ):
        raise ValueError(
            f"a test needs a schema, a table and a list of columns, all as text: {entry!r}"
        )
    column_groups = (
        [tuple(columns)] if entry["test"] == "unique_combination" else zip(columns)
    )
    return [
        DeclaredTest(entry["schema"], entry["table"], group, entry["test"])
        for group in column_groups
    ]


def _open_tables(
    source: Source, tests: Sequence[DeclaredTest]
) -> dict[tuple[str, str], DataFrame]:
    tables_by_schema = {
        table_schema: source.table_names(table_schema)
        for table_schema in {test.table_schema for test in tests}
    }
    table_keys = dict.fromkeys(
        test[:2]
        for test in tests
        if test.table_name in tables_by_schema[test.table_schema]
    )
    return {table_key: source.read(*table_key) for table_key in table_keys}


def _find_violations(
    df: DataFrame, tests: dict[int, DeclaredTest]
) -> Iterator[DataFrame]:
    def build_test_struct(
        test_no: int, reported_columns: Sequence[str], condition: str
    ) -> Column:
        texts = array(
            *(
                render_text(column_named(name), df.schema[name].dataType)
                for name in reported_columns
            )
        )
        return when(
            expr(condition), struct(lit(test_no).alias("test_no"), texts.alias("texts"))
        )

    def explode_structs(input_df: DataFrame, structs: list[Column]) -> DataFrame:
        return input_df.select(inline(array(*structs))).where("test_no IS NOT NULL")

    null_checks, unique_checks = {}, []
    for test_no, test in tests.items():
        is_null = f"{quoted(test.columns[0])} IS NULL"
        if test.test_name == "not_null":
            null_checks[is_null] = build_test_struct(test_no, df.columns[:1], is_null)
        else:
            unique_checks.append(
                build_test_struct(
                    test_no,
                    test.columns,
                    f"NOT {is_null}" if test.test_name == "unique" else "true",
                )
            )
    if null_checks:
        yield explode_structs(
            df.where(" OR ".join(null_checks)), list(null_checks.values())
        ).selectExpr("*", "1L AS freq")
    if unique_checks:
        yield explode_structs(df, unique_checks).groupBy("test_no", "texts").agg(
            *named(freq="count(1)")
        ).where("freq > 1")
