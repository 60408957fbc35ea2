"""Jobs that discover keys, functional dependencies and relationships between columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from colcensus.jobs.estate import SCHEMAS, read_all_columns, read_table
from colcensus.operators import dependencies, keys, overlap


def column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover join keys and likely foreign keys from value overlap among ID and string columns."""
    columns = read_all_columns(
        spark, data_dir, *SCHEMAS["rental"], "employees", "till_imports"
    )
    return overlap.compute_column_overlap(
        columns.where(lambda column: column.is_string or column.dtype == LongType())
    )


def related_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the integer and string columns of the rental, hr and landing schemas into value domains."""
    columns = read_all_columns(
        spark, data_dir, *SCHEMAS["rental"], *SCHEMAS["hr"], *SCHEMAS["landing"]
    )
    return overlap.find_value_domains(
        columns.where(lambda column: column.is_string or column.is_integer)
    )


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies within the employees and members tables."""
    return dependencies.find_functional_dependencies(
        read_all_columns(spark, data_dir, "employees", "members")
    )


def minimal_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal unique keys of the salaries table, which has no key constraints."""
    return keys.find_minimal_unique_keys(read_table(spark, data_dir, "salaries"))
