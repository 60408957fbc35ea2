"""Jobs that maintain and query a stored profile over several runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colcensus.jobs.estate import JobOutput, before_cutoff, create_source, read_table
from colcensus.operators.drift import diff_profile_versions
from colcensus.operators.profile import build_table_overview
from colcensus.operators.summary import SIZE_FIELDS
from colcensus.options import ProfileOptions
from colcensus.plans.profile_run import check_profile_keys, read_profile, run_profile
from colcensus.schema import PROFILE_KEY
from colcensus.sinks import Store
from colcensus.sources import FrameSource, Selection


def profile_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a profile incrementally: historical payments, branches, then a refresh of two columns.

    The last run is submitted twice to simulate a retry; the upsert is idempotent.
    """
    source = create_source(spark, data_dir)
    target = JobOutput(spark, output).table("profile")
    historical_payments = read_table(spark, data_dir, "payments").where(
        before_cutoff("last_update")
    )
    run_profile(
        FrameSource({"payments": historical_payments}), Selection("rental"), target
    )
    run_profile(source, Selection("rental", "branches"), target)
    refresh_selection = Selection("rental", "payments", ["amount", "pay_method"])
    run_profile(source, refresh_selection, target)
    return run_profile(source, refresh_selection, target).select(
        *PROFILE_KEY, *SIZE_FIELDS
    )


def profile_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the 2023 and 2024 versions of the rentals profile to a history table."""
    rentals = read_table(spark, data_dir, "rentals")
    history = _build_yearly_history(
        "rentals", rentals, "rented_at", JobOutput(spark, output).table("profile")
    )
    return history.select("ver", *PROFILE_KEY, *SIZE_FIELDS)


def profile_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite a stale profile of the HR schema with a current profile of the employees table only."""
    source = create_source(spark, data_dir)
    target = JobOutput(spark, output).table("profile")
    tables = Selection("hr").open(source)
    tables["employees"] = tables["employees"].where(before_cutoff("hire_date"))
    run_profile(FrameSource(tables), Selection("hr"), target)
    return run_profile(
        source, Selection("hr", "employees"), target, mode="table"
    ).select(*PROFILE_KEY, *SIZE_FIELDS)


def profile_key_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append three overlapping HR runs, then return the duplicate keys in the stored profile."""
    source = create_source(spark, data_dir)
    target = JobOutput(spark, output).table("profile")
    historical_salaries = read_table(spark, data_dir, "salaries").where(
        before_cutoff("from_date")
    )
    run_profile(source, Selection("hr", "employees"), target, mode="append")
    run_profile(
        FrameSource({"salaries": historical_salaries}),
        Selection("hr"),
        target,
        mode="append",
    )
    run_profile(
        source,
        Selection("hr", "salaries", ["emp_no", "salary", "bonus"]),
        target,
        mode="append",
    )
    return check_profile_keys(target).rows


def stored_profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the HR and landing profiles to one table, then summarize each source table without rescanning it."""
    source = create_source(spark, data_dir)
    target = JobOutput(spark, output).table("profile")
    for table_schema in ("hr", "landing"):
        run_profile(source, Selection(table_schema), target)
    return build_table_overview(read_profile(target)).drop("table_schema")


def compare_profile_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the 2023 and 2024 payments profiles, then report drift using only the stored versions."""
    payments = read_table(spark, data_dir, "payments")
    history = _build_yearly_history(
        "payments", payments, "last_update", JobOutput(spark, output).table("profile")
    )
    return diff_profile_versions(history, "2023", "2024")


def _build_yearly_history(
    table_name: str, table: DataFrame, time_column: str, target: Store
) -> DataFrame:
    for version, snapshot in {
        "2023": table.where(before_cutoff(time_column)),
        "2024": table,
    }.items():
        options = ProfileOptions(version=version)
        run_profile(
            FrameSource({table_name: snapshot}),
            Selection("rental"),
            target,
            mode="append",
            options=options,
        )
    return read_profile(target)
