"""Jobs that compute exact statistics for numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from colcensus.jobs.estate import (
    read_all_columns,
    read_table,
    read_tables,
    read_selected_columns,
)
from colcensus.operators import association, correlation, measures, trimming

_MEASURES = {"payments": ["amount", "points"], "salaries": ["salary", "bonus"]}


def rank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cumulative distribution of every numeric column in payments."""
    distribution_df = measures.cumulative_distribution(
        read_all_columns(spark, data_dir, "payments").numbers()
    )
    return _cast_to_decimal(distribution_df.drop("table_name"), 2, "num")


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and tail percentiles of every numeric column in payments and salaries."""
    numeric_columns = read_all_columns(
        spark, data_dir, "payments", "salaries"
    ).numbers()
    return _cast_to_decimal(
        measures.percentile_table(numeric_columns, [1, 5, 25, 50, 75, 95, 99]), 2, "num"
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram over the range of each of six numeric columns."""
    fields = {
        "payments": ["amount", "tax", "points"],
        "salaries": ["salary", "bonus", "pay_periods"],
    }
    columns = read_selected_columns(spark, data_dir, **fields)
    return _cast_to_decimal(
        measures.histograms(columns, bins=20), 4, "bin_start", "bin_end"
    )


def numeric_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payment and salary outliers more than three interquartile ranges below Q1 or above Q3."""
    outliers_df = measures.outlier_rows(
        read_selected_columns(spark, data_dir, **_MEASURES)
    )
    return _cast_to_decimal(outliers_df, 2, "num", "lower_fence", "upper_fence")


def trimmed_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of four measures, trimmed to exclude sentinels and data entry errors."""
    return trimming.trimmed_statistics(
        read_selected_columns(spark, data_dir, **_MEASURES)
    )


def decimal_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decimal statistics for the till import, whose barcodes exceed floating-point precision."""
    fields = ["receipt_no", "barcode", "qty", "unit_price", "discount", "line_total"]
    return measures.compute_decimal_statistics(
        read_selected_columns(spark, data_dir, till_imports=fields)
    ).drop("table_name")


def profile_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payment amounts per member; the grouping key is heavily skewed by the walk-in account."""
    profile_df = measures.profile_by_group(
        read_table(spark, data_dir, "payments"), ["member_id"], "amount"
    )
    return profile_df.withColumnRenamed("top_value", "top_amount")


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns within salaries and within member surveys."""
    return correlation.compute_correlations(
        read_tables(spark, data_dir, "salaries", "member_surveys")
    )


def categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations between categorical columns within each of three tables."""
    return association.compute_categorical_associations(
        read_tables(spark, data_dir, "employees", "payments", "member_surveys")
    )


def _cast_to_decimal(rows: DataFrame, scale: int, *names: str) -> DataFrame:
    return rows.withColumns(
        {name: col(name).cast(f"decimal(38,{scale})") for name in names}
    )
