"""Jobs that profile column contents: cells, value frequencies, patterns, inferred types and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colcensus.jobs.estate import read_all_columns, read_tables, read_selected_columns
from colcensus.operators import distributions, inference, missing, nested
from colcensus.options import ProfileOptions


def render_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every cell in films as the canonical string used for lengths, modes and patterns."""
    cells_df = distributions.stack_cells(read_all_columns(spark, data_dir, "films"))
    return cells_df.selectExpr("row_id AS film_id", "field", "cell_text")


def stack_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot members and employees to one row per cell, with truncated text, pattern and flags."""
    return distributions.stack_cells(
        read_all_columns(spark, data_dir, "members", "employees")
    ).drop("cell_text")


def fill_and_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate and cardinality of each column in the two largest warehouse tables."""
    return distributions.fill_and_cardinality(
        read_all_columns(spark, data_dir, "orders", "lineitem")
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for every payments column."""
    return distributions.compute_value_frequencies(
        read_all_columns(spark, data_dir, "payments")
    ).drop("table_name")


def pattern_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pattern frequencies for members and till_imports, with an example value per pattern."""
    return distributions.compute_pattern_frequencies(
        read_all_columns(spark, data_dir, "members", "till_imports")
    )


def cardinality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value's count and share for columns with at most 64 distinct values."""
    return distributions.compute_cardinality_breakdown(
        read_all_columns(spark, data_dir, "payments", "rentals", "employees")
    )


def repeated_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent values in members and rentals, excluding values that occur only once."""
    return distributions.compute_repeated_modes(
        read_all_columns(spark, data_dir, "members", "rentals")
    )


def collated_cardinality_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardinality and modes of name columns under a case- and accent-insensitive collation."""
    columns = read_selected_columns(
        spark,
        data_dir,
        members=["first_name", "last_name", "city"],
        till_imports=["cashier"],
    )
    return distributions.compute_collated_modes(
        columns, ProfileOptions(collation="UNICODE_CI_AI")
    )


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the landing columns as numeric, timestamp or other, using strict and lenient inference."""
    return inference.column_kinds(
        read_all_columns(spark, data_dir, "till_imports", "member_surveys")
    )


def recommend_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the narrowest lossless SQL type for each column of till_imports, members and salaries."""
    return inference.recommend_types(
        read_all_columns(spark, data_dir, "till_imports", "members", "salaries")
    )


def disguised_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank and placeholder values that inflate fill rates in members and till_imports."""
    return missing.count_disguised_missing(
        read_all_columns(spark, data_dir, "members", "till_imports").strings()
    )


def missing_value_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of columns with missing values in members and payments."""
    return missing.count_missing_combinations(
        read_tables(spark, data_dir, "members", "payments")
    )


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the two JSON string columns and count malformed documents."""
    return nested.profile_json_keys(
        read_selected_columns(spark, data_dir, films=["extras"], events=["props"])
    )


def nested_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the struct fields and array elements of films and embeddings as separate columns."""
    return nested.profile_nested_columns(
        read_tables(spark, data_dir, "films", "embeddings")
    )
