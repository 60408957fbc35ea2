"""Jobs that compute column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colcensus.jobs.estate import (
    JobOutput,
    read_all_columns,
    create_source,
    read_table,
    read_tables,
    read_selected_columns,
)
from colcensus.operators.distributions import profile_long_texts
from colcensus.operators.inference import profile_column_kinds
from colcensus.operators.profile import (
    find_columns_without_statistics,
    profile_statistics,
)
from colcensus.options import ProfileOptions
from colcensus.plans.profile_run import (
    check_profile_keys,
    resume_profile,
    run_catalog_profile,
    run_first_stage,
    run_profile,
)
from colcensus.schema import NUMERIC_FIELDS, QUARTILES
from colcensus.sources import FrameSource, Selection
from colcensus.sources.catalog import find_matching_entries


def profile_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the whole rental schema, overwrite the stored profile and validate its key."""
    out = JobOutput(spark, output)
    target = out.table("profile")
    profile_df = run_profile(
        create_source(spark, data_dir),
        Selection("rental"),
        target,
        mode="table",
        stage=out.table("stage"),
    )
    check_profile_keys(target).require_pass()
    return profile_df


def profile_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the till import, whose numbers and timestamps are strings, and upsert into the stored profile."""
    selection = Selection("landing", "till_imports")
    return run_profile(
        create_source(spark, data_dir),
        selection,
        JobOutput(spark, output).table("profile"),
    )


def profile_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile four named columns in whichever rental tables have them."""
    selection = Selection(
        "rental", table_columns="member_id, city, amount, last_update"
    )
    return run_profile(
        create_source(spark, data_dir),
        selection,
        JobOutput(spark, output).table("profile"),
    )


def profile_from_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the HR columns listed in the database catalog and report stale catalog entries."""
    out = JobOutput(spark, output)
    catalog_df = read_table(spark, data_dir, "catalog_columns")
    return run_catalog_profile(
        create_source(spark, data_dir),
        catalog_df,
        Selection("hr"),
        out.table("profile"),
        out.table("stale_entries"),
    )


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog columns matched by three selections: a schema, a table and a list of columns."""
    selections = {
        "schema": Selection("rental"),
        "table": Selection("hr", "salaries"),
        "columns": Selection(
            "rental", table_columns=["member_id", "last_update", "no_such_column"]
        ),
    }
    matched_df = find_matching_entries(
        read_table(spark, data_dir, "catalog_columns"), selections
    )
    return matched_df.select(
        "request", "table_schema", "table_name", "field", "ordinal_position"
    )


def base_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the first profiling stage for members and rentals and write it to the staging table."""
    source = FrameSource(read_tables(spark, data_dir, "members", "rentals"))
    return run_first_stage(
        source, Selection("rental"), JobOutput(spark, output).table("stage")
    )


def profile_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile payments in two stages, skipping any stage already written by a previous attempt."""
    source = create_source(spark, data_dir)
    out = JobOutput(spark, output)
    staging_table = out.table("stage")
    if not staging_table.exists():
        run_first_stage(source, Selection("rental", "payments"), staging_table)
    return resume_profile(source, staging_table, out.table("profile"))


def profile_custom_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile members with 12-character truncation, three modes, eight patterns and two decimal places."""
    options = ProfileOptions(
        max_char_length=12, max_modes=3, max_patterns=8, precision=2, version="2.0"
    )
    target = JobOutput(spark, output).table("profile")
    return run_profile(
        create_source(spark, data_dir),
        Selection("rental", "members"),
        target,
        options=options,
    )


def profile_collated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile employees using a case- and accent-insensitive collation for cardinality, modes and patterns."""
    options = ProfileOptions(collation="UNICODE_CI_AI")
    target = JobOutput(spark, output).table("profile")
    return run_profile(
        create_source(spark, data_dir),
        Selection("hr", "employees"),
        target,
        options=options,
    )


def profile_exact_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write profiles of the till import and payments with full-precision numeric statistics."""
    out = JobOutput(spark, output)
    options = ProfileOptions(exact_statistics=True)
    target = out.table("profile")
    for selection in (
        Selection("landing", "till_imports"),
        Selection("rental", "payments"),
    ):
        profile_df = run_profile(
            create_source(spark, data_dir), selection, target, options=options
        )
    out.table("without_statistics").replace(find_columns_without_statistics(profile_df))
    return profile_df.select(
        "table_name", "field", "is_numeric", *NUMERIC_FIELDS, *QUARTILES
    )


def profile_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the hundreds of sparse survey columns in a single scan."""
    selection = Selection("landing", "member_surveys")
    return run_profile(
        create_source(spark, data_dir),
        selection,
        JobOutput(spark, output).table("profile"),
    )


def profile_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the star schema and event log, whose tables differ widely in size, in one run."""
    target = JobOutput(spark, output).table("profile")
    return run_profile(
        create_source(spark, data_dir), Selection("warehouse"), target, mode="table"
    )


def profile_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric and timestamp statistics, allowing missing values, date-only values and mixed timestamp formats."""
    columns = read_all_columns(spark, data_dir, "till_imports", "rentals")
    return profile_statistics(columns, ProfileOptions(inference="lenient"))


def profile_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four long text columns and measure the effect of truncation."""
    fields = {
        "documents": ["text"],
        "pages": ["html"],
        "conversations": ["text"],
        "films": ["synopsis"],
    }
    return profile_long_texts(read_selected_columns(spark, data_dir, **fields))


def profile_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the films table, treating each boolean, binary, array and struct value as a scalar."""
    return profile_column_kinds(read_all_columns(spark, data_dir, "films")).drop(
        "table_name"
    )
