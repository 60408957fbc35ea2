"""Approximate profiling jobs that use sketches and sampling to reduce cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from colcensus.jobs.estate import SCHEMAS, JobOutput, read_all_columns, read_table
from colcensus.operators import estimates
from colcensus.plans.monitoring import truncate_to_month


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rental schema with exact counts and lengths and approximate cardinality."""
    return estimates.approximate_profile(
        read_all_columns(spark, data_dir, *SCHEMAS["rental"])
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column in payments and salaries, within 0.1% rank error."""
    return estimates.approximate_quartiles(
        read_all_columns(spark, data_dir, "payments", "salaries").numbers()
    )


def approx_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in payments (1% of rows), such as hot keys, without counting every value."""
    return estimates.approximate_modes(
        read_all_columns(spark, data_dir, "payments")
    ).drop("table_name")


def approx_cardinality_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches of payments and roll them up into monthly, yearly and overall cardinality estimates."""
    out = JobOutput(spark, output)
    columns = read_all_columns(spark, data_dir, "payments")
    sketch_table = out.table("monthly_sketches")
    rollup_table = out.table("estimates")
    month, year = (expr(f"left(string(period), {length})") for length in (7, 4))
    with estimates.keep_sketches_in_memory(spark):
        sketch_table.replace(
            estimates.build_cardinality_sketches(columns, truncate_to_month("paid_at"))
        )
        rollup_table.replace(
            estimates.roll_up_cardinality(sketch_table.read(), month, year, lit("all"))
        )
    return rollup_table.read().drop("table_name")


def approx_column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value overlap between string columns, within and across four tables."""
    columns = read_all_columns(
        spark, data_dir, "members", "employees", "branches", "till_imports"
    )
    return estimates.approximate_similarity(columns.strings())


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a reproducible 10% random sample of payments."""
    return estimates.sampled_profile(
        read_table(spark, data_dir, "payments"), fraction=0.1, seed=42
    )
