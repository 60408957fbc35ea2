"""Schemas, table readers and output locations shared by the film rental jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from colcensus.operators.columns import ColumnSet
from colcensus.session import open_concurrently
from colcensus.sinks import FolderStore
from colcensus.sources import ParquetSource
from colcensus.workspace import create_scratch_dir

SCHEMAS = {
    "rental": ("branches", "members", "rentals", "payments"),
    "hr": ("employees", "salaries"),
    "media": ("films",),
    "landing": ("till_imports", "member_surveys"),
    "warehouse": (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
        "events",
    ),
}

# Rows before this date form the historical baseline; prices and formats change from this date onward.
CUTOFF = "2024-01-01"


def create_source(spark: SparkSession, data_dir: str) -> ParquetSource:
    return ParquetSource(spark, data_dir, SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return open_concurrently(
        lambda name: read_table(spark, data_dir, name), table_names
    )


def read_all_columns(
    spark: SparkSession, data_dir: str, *table_names: str
) -> ColumnSet:
    return ColumnSet.of(read_tables(spark, data_dir, *table_names))


def read_selected_columns(
    spark: SparkSession, data_dir: str, **columns_by_table: Sequence[str]
) -> ColumnSet:
    return ColumnSet.of(
        read_tables(spark, data_dir, *columns_by_table), columns_by_table
    )


def before_cutoff(time_column: str) -> Column:
    return expr(f"{time_column} < DATE'{CUTOFF}'")


class JobOutput:
    """The output directory for a job's tables."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._spark = spark
        self._folder = folder or create_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str) -> FolderStore:
        return FolderStore(self._spark, self.path(name), keep=2)
