"""Data quality rules generated from baseline data or from catalog constraints."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit, when
from pyspark.sql.types import StringType

from colcensus.functions import column_named, named, pattern_mask
from colcensus.functions.names import quoted
from colcensus.operators.checks import count_row_occurrences
from colcensus.operators.columns import ColumnSet, Tables, per_number_type
from colcensus.operators.distributions import count_low_cardinality_values
from colcensus.operators.frames import create_local_table, union_all
from colcensus.workspace import materialize

_COLUMN_KEY = ["table_name", "field"]
_REPORT_SCHEMA = "table_name string, field string, rule_name string, violations bigint"


@per_number_type("low", "high")
def suggest_rules(
    baseline: ColumnSet, ranged: Collection[str] = (), max_values: int = 64
) -> DataFrame:
    """Infer rules that the baseline satisfies, as ``(table_name, field, rule_name, low, high, allowed)``.

    Columns without nulls get ``not_null``, and columns listed in ``ranged`` get ``range``. String
    columns get ``known_values`` if they have at most ``max_values`` distinct values and
    ``known_patterns`` otherwise, with one row per allowed entry. Columns with no values get no rules.
    """
    string_columns = baseline.strings()
    known_values = materialize(
        count_low_cardinality_values(string_columns, max_values)
        .where("text IS NOT NULL")
        .select("column_id", "text")
    )
    low_cardinality_ids = {
        row.column_id for row in known_values.select("column_id").distinct().collect()
    }
    needs_pattern_rule = string_columns.where(
        lambda column: column.id not in low_cardinality_ids
    ).includes_row
    needs_range_rule = baseline.where(lambda column: column.name in ranged).includes_row

    derived_columns = {
        "allowed": when(needs_pattern_rule, pattern_mask("text")),
        "num": when(needs_range_rule, baseline.numeric_value),
        "present": baseline.present,
    }
    pattern_stats = materialize(
        baseline.cells()
        .withColumns(derived_columns)
        .groupBy("column_id", "allowed")
        .agg(*named(complete="bool_and(present)", low="min(num)", high="max(num)"))
    )
    column_stats = pattern_stats.groupBy("column_id").agg(
        *named(complete="bool_and(complete)", low="min(low)", high="max(high)")
    )

    def build_rule(
        df: DataFrame,
        name: str,
        low: str = "NULL",
        high: str = "NULL",
        allowed: str = "NULL",
    ) -> DataFrame:
        return df.select(
            "column_id",
            *named(rule_name=f"'{name}'", low=low, high=high, allowed=allowed),
        )

    rules = [
        build_rule(column_stats.where("complete"), "not_null"),
        build_rule(
            column_stats.where("low IS NOT NULL"), "range", low="low", high="high"
        ),
        build_rule(known_values, "known_values", allowed="text"),
        build_rule(
            pattern_stats.where("allowed IS NOT NULL"),
            "known_patterns",
            allowed="allowed",
        ),
    ]
    return baseline.label(union_all(rules)).select(
        *_COLUMN_KEY, "rule_name", "low", "high", "allowed"
    )


@per_number_type()
def check_rules(columns: ColumnSet, rules: DataFrame) -> DataFrame:
    """Count the rows that violate each stored rule from :func:`suggest_rules`, in a single scan."""
    rules = rules.join(broadcast(columns.labels), _COLUMN_KEY)
    if dict(rules.dtypes)["low"] == "string":
        rules = rules.withColumns(
            {bound: col(bound).cast(columns.number_type) for bound in ("low", "high")}
        )
    column_rules = rules.groupBy("column_id").agg(
        *named(
            rule_names="collect_set(rule_name)",
            by_value="bool_or(rule_name = 'known_values')",
            by_pattern="bool_or(rule_name = 'known_patterns')",
            low="min(low)",
            high="max(high)",
        )
    )
    derived_columns = {
        "allowed": when(col("by_value"), col("text")).when(
            col("by_pattern"), pattern_mask("text")
        ),
        "num": when(expr("low IS NOT NULL"), columns.numeric_value),
        "present": columns.present,
    }
    # Pre-aggregate by value or pattern to avoid skew in the join with the allowed entries.
    observed_counts = (
        columns.cells()
        .join(broadcast(column_rules.drop("rule_names")), "column_id")
        .withColumns(derived_columns)
        .groupBy("column_id", "allowed")
        .agg(
            *named(
                cells="count(1)",
                nulls="count_if(NOT present)",
                outside="count_if(num < low OR num > high)",
            )
        )
    )
    allowed_entries = rules.where("allowed IS NOT NULL").selectExpr(
        "column_id", "allowed", "true AS known"
    )
    violation_counts = (
        observed_counts.join(allowed_entries, ["column_id", "allowed"], "left")
        .groupBy("column_id")
        .agg(
            *named(
                cells="sum(cells)",
                nulls="sum(nulls)",
                outside="sum(outside)",
                strangers="sum(if(allowed IS NOT NULL AND known IS NULL, cells, 0))",
            )
        )
    )
    exploded_rules = columns.label(column_rules).selectExpr(
        "column_id", *_COLUMN_KEY, "explode(rule_names) AS rule_name"
    )
    return exploded_rules.join(violation_counts, "column_id", "left").selectExpr(
        *_COLUMN_KEY,
        "rule_name",
        "nvl(cells, 0) AS checked_rows",
        "nvl(CASE rule_name WHEN 'not_null' THEN nulls WHEN 'range' THEN outside ELSE strangers END, 0) AS violations",
    )


def check_declared_rules(tables: Tables, entries: DataFrame) -> DataFrame:
    """Validate tables against the catalog ``entries`` for their columns, returning one row per rule.

    ``not_null`` and ``max_length`` count violating rows and share one scan per table. ``unique`` and
    ``primary_key`` count duplicated keys and read only the key columns.
    """
    entries_by_table: dict[str, list[Row]] = {}
    # Safe to collect: there is at most one entry per existing column.
    for entry in (
        entries.select(
            *_COLUMN_KEY, "is_nullable", "character_maximum_length", "column_key"
        )
        .distinct()
        .collect()
    ):
        entries_by_table.setdefault(entry.table_name, []).append(entry)

    results = [create_local_table(entries.sparkSession, [], _REPORT_SCHEMA)]
    for name, table_entries in entries_by_table.items():
        table_results = [
            *_check_row_rules(tables[name], table_entries),
            *_check_key_rules(tables[name], table_entries),
        ]
        results += [
            result.withColumn("table_name", lit(name)) for result in table_results
        ]
    return union_all(results).selectExpr("*", "violations = 0 AS passed")


def _check_row_rules(df: DataFrame, entries: Sequence[Row]) -> list[DataFrame]:
    violation_conditions = {}
    for entry in entries:
        if entry.is_nullable == "NO":
            violation_conditions[entry.field, "not_null"] = (
                f"{quoted(entry.field)} IS NULL"
            )
        if entry.character_maximum_length is not None and isinstance(
            df.schema[entry.field].dataType, StringType
        ):
            violation_conditions[entry.field, "max_length"] = (
                f"length({quoted(entry.field)}) > {entry.character_maximum_length}"
            )
    if not violation_conditions:
        return []
    fields, rule_names = (lit(list(labels)) for labels in zip(*violation_conditions))
    counts = expr(
        f"array({', '.join(f'count_if({condition})' for condition in violation_conditions.values())})"
    )
    violation_counts = df.agg(
        fields.alias("field"), rule_names.alias("rule_name"), counts.alias("violations")
    )
    return [
        violation_counts.selectExpr("inline(arrays_zip(field, rule_name, violations))")
    ]


def _check_key_rules(df: DataFrame, entries: Sequence[Row]) -> list[DataFrame]:
    def count_duplicate_keys(
        input_df: DataFrame, key: Sequence[str], rule_name: str
    ) -> DataFrame:
        duplicate_keys = count_row_occurrences(
            input_df.select(*map(quoted, key))
        ).where("_copies > 1")
        labels = {"field": lit(",".join(key)), "rule_name": lit(rule_name)}
        return duplicate_keys.selectExpr("count(1) AS violations").withColumns(labels)

    results = [
        count_duplicate_keys(
            df.where(column_named(entry.field).isNotNull()), [entry.field], "unique"
        )
        for entry in entries
        if entry.column_key == "UNI"
    ]
    if primary_key := sorted(
        entry.field for entry in entries if entry.column_key == "PRI"
    ):
        results.append(count_duplicate_keys(df, primary_key, "primary_key"))
    return results
