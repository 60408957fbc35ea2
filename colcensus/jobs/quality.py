"""Jobs that run data quality checks, validate loads and identify invalid rows."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from colcensus.functions import named
from colcensus.jobs.estate import (
    JobOutput,
    read_all_columns,
    before_cutoff,
    create_source,
    read_table,
    read_tables,
    read_selected_columns,
)
from colcensus.operators import checks, inference, rarity, rules
from colcensus.operators.columns import ColumnSet
from colcensus.plans import loads
from colcensus.plans.declared_tests import parse_suite, run_declared_tests
from colcensus.plans.rule_checks import run_catalog_checks
from colcensus.plans.verdicts import evaluate_column_checks, evaluate_table_check


def check_unique(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check payment IDs, rental IDs and emails for uniqueness; write the results and return the duplicates."""
    columns = read_selected_columns(
        spark,
        data_dir,
        payments=["payment_id"],
        rentals=["rental_id"],
        members=["email"],
    )
    return _publish(
        "unique",
        columns.names,
        checks.find_duplicate_values(columns),
        JobOutput(spark, output),
    )


def check_not_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check five required columns for nulls; write the results and return one row per null value."""
    columns = read_selected_columns(
        spark,
        data_dir,
        payments=["amount", "pay_method"],
        members=["first_name", "email"],
        salaries=["to_date"],
    )
    return _publish(
        "not_null",
        columns.names,
        checks.find_null_cells(columns),
        JobOutput(spark, output),
    )


def check_unique_combination(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test that an employee has one salary per period, telling plain repeats from conflicts."""
    out = JobOutput(spark, output)
    key_columns = ["emp_no", "from_date"]
    duplicates_df = checks.find_duplicate_keys(
        read_table(spark, data_dir, "salaries"), key_columns
    )
    report = evaluate_table_check(
        "unique_combination",
        "salaries",
        key_columns,
        duplicates_df,
        out.table("violations"),
    )
    out.table("verdicts").replace(report.verdict_table())
    return report.rows


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the referential integrity of rentals, payments, salaries and employees and return orphaned keys."""
    foreign_keys = [
        checks.ForeignKey("rentals", "member_id", "members", "member_id"),
        checks.ForeignKey("rentals", "film_id", "films", "film_id"),
        checks.ForeignKey("payments", "member_id", "members", "member_id"),
        checks.ForeignKey("payments", "rental_id", "rentals", "rental_id"),
        checks.ForeignKey("salaries", "emp_no", "employees", "emp_no"),
        checks.ForeignKey("employees", "manager_no", "employees", "emp_no"),
    ]
    tables = read_tables(
        spark,
        data_dir,
        "members",
        "films",
        "rentals",
        "payments",
        "employees",
        "salaries",
    )
    checked_columns = [(key.table_name, key.field) for key in foreign_keys]
    return _publish(
        "foreign_key",
        checked_columns,
        checks.find_orphaned_values(tables, foreign_keys),
        JobOutput(spark, output),
    )


def check_catalog_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the rental and HR schemas against the catalog's key, not-null and maximum length constraints."""
    catalog_df = read_table(spark, data_dir, "catalog_columns")
    report_table = JobOutput(spark, output).table("report")
    return run_catalog_checks(
        create_source(spark, data_dir), catalog_df, ["rental", "hr"], report_table
    ).rows


def check_declared_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the unique, not-null and composite key tests in ``estate_tests.json`` and write the violations."""
    out = JobOutput(spark, output)
    tests = parse_suite(
        resources.files(__package__)
        .joinpath("estate_tests.json")
        .read_text(encoding="utf-8")
    )
    report = run_declared_tests(
        spark,
        create_source(spark, data_dir),
        tests,
        out.table("report"),
        out.table("violations"),
    )
    return report.rows.drop("table_schema")


def suggest_and_check_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer rules from historical payments, store them and validate later payments against them."""
    payments_df = read_table(spark, data_dir, "payments")
    is_baseline = before_cutoff("last_update")
    baseline, current = (
        ColumnSet.of({"payments": payments_df.where(condition)})
        for condition in (is_baseline, ~is_baseline)
    )
    rules_table = JobOutput(spark, output).table("rules")
    rules_table.replace(
        rules.suggest_rules(baseline, ranged=["amount", "tax", "points"])
    )
    return rules.check_rules(current, rules_table.read()).drop("table_name")


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the four externally sourced tables."""
    return checks.count_duplicate_rows(
        read_tables(
            spark, data_dir, "payments", "salaries", "till_imports", "member_surveys"
        )
    )


def validated_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load payments with uniqueness and not-null checks, then reconcile the accepted and quarantine tables."""
    out = JobOutput(spark, output)
    accepted_table = out.table("accepted")
    quarantine_table = out.table("quarantine")
    payments_df = read_table(spark, data_dir, "payments")
    loads.run_validated_load(
        payments_df,
        accepted_table,
        quarantine_table,
        key=["payment_id"],
        required=["pay_method"],
    )

    accepted_df = accepted_table.read().selectExpr(
        "*", "'accepted' AS destination", "'' AS failed_checks"
    )
    quarantined_df = quarantine_table.read().selectExpr(
        "*", "'quarantine' AS destination"
    )
    agg_exprs = named(
        row_count="count(1)",
        distinct_ids="count(DISTINCT payment_id)",
        total_amount="CAST(sum(amount) AS decimal(38,2))",
    )
    return (
        accepted_df.unionByName(quarantined_df)
        .groupBy("destination", "failed_checks")
        .agg(*agg_exprs)
    )


def typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the till import to its inferred types, quarantining nonconforming rows."""
    out = JobOutput(spark, output)
    return loads.run_typed_load(
        read_table(spark, data_dir, "till_imports"),
        out.table("typed"),
        out.table("quarantine"),
    )


def type_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that prevent type inference for mostly numeric or mostly timestamp string columns."""
    return inference.find_nonconforming_values(
        read_all_columns(spark, data_dir, "till_imports", "members").strings()
    )


def rare_pattern_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with rare phone, postal code or voucher code patterns."""
    columns = read_selected_columns(
        spark, data_dir, members=["phone", "postal_code"], payments=["voucher_code"]
    )
    return rarity.find_rare_pattern_rows(columns)


def score_unusual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member row by the rarity of its string patterns, to prioritize review."""
    scores_df = rarity.unusual_row_scores(
        read_all_columns(spark, data_dir, "members").strings()
    )
    return scores_df.withColumnRenamed("row_id", "member_id")


def _publish(
    rule_name: str,
    checked_columns: list[tuple[str, str]],
    violations: DataFrame,
    out: JobOutput,
) -> DataFrame:
    report = evaluate_column_checks(
        rule_name, checked_columns, violations, out.table("violations")
    )
    out.table("verdicts").replace(report.verdict_table())
    return report.rows
