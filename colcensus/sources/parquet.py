"""Source for tables stored as Parquet files or directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from colcensus.filesystem import HadoopPath
from colcensus.operators.frames import create_local_table
from colcensus.session import open_concurrently

# A Parquet file ends with its footer, the footer's length and a magic number.
_TRAILER_BYTES = 8


@dataclass(frozen=True)
class ParquetSource:
    """Source for tables named ``<table>`` or ``<table>.parquet`` under ``<root>/<schema>/``.

    Attributes:
        schemas: Table names by schema, for a flat layout with all tables directly under ``root``.
            Tables missing from the directory are not listed.
        evolving: Merge the schemas of all of a table's files instead of inferring the schema from one.
        partition_columns: DDL schema, such as ``year int``, to use for a table that has no files yet.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, Sequence[str]] | None = None
    evolving: bool = False
    partition_columns: str | None = None

    def table_names(self, table_schema: str) -> list[str]:
        if self.schemas is not None:
            return [
                name
                for name in self.schemas.get(table_schema, ())
                if self._path(table_schema, name)
            ]
        entries = HadoopPath(self.spark, f"{self.root}/{table_schema}").children()
        names = {
            entry.removesuffix(".parquet")
            for entry in entries
            if not entry.startswith(("_", "."))
        }
        return [name for name in sorted(names) if self._path(table_schema, name)]

    def read(self, table_schema: str, table_name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(
                self._existing_path(table_schema, table_name), mergeSchema=self.evolving
            )
        except AnalysisException as error:
            if (
                self.partition_columns is None
                or error.getCondition() != "UNABLE_TO_INFER_SCHEMA"
            ):
                raise
            return create_local_table(self.spark, [], self.partition_columns)

    def fingerprint(self, table_schema: str, table_name: str) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten. No files are opened."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load(self._existing_path(table_schema, table_name))
        totals_df = files_df.selectExpr(
            "count(1)",
            "sum(length)",
            "bit_xor(xxhash64(path, length, modificationTime))",
        )
        return ":".join(map(str, totals_df.first()))

    def _existing_path(self, table_schema: str, table_name: str) -> str:
        path = self._path(table_schema, table_name)
        if path is None:
            raise LookupError(f"schema {table_schema!r} has no table {table_name!r}")
        return path

    def _path(self, table_schema: str, table_name: str) -> str | None:
        stem = (
            f"{self.root}/{table_schema}/{table_name}"
            if self.schemas is None
            else f"{self.root}/{table_name}"
        )
        if HadoopPath(self.spark, f"{stem}.parquet").exists():
            return f"{stem}.parquet"
        return stem if HadoopPath(self.spark, stem).is_folder() else None


def count_rows_missing_column(df: DataFrame) -> DataFrame:
    """For each column of a Parquet table, count the rows in files whose schema lacks that column.

    Spark reads these values as null, so the fill rate alone cannot distinguish an added or
    dropped column from a sparse one. Only the file footers are read, concurrently and
    through the session's Hadoop file system.
    """
    spark, fields = df.sparkSession, df.columns

    def inspect_file(url: str) -> tuple[int, set[str]]:
        footer = _read_footer(HadoopPath(spark, url, url_encoded=True))
        partition_columns = {
            part.partition("=")[0]
            for part in unquote(url).split("/")[:-1]
            if "=" in part
        }
        return footer.num_rows, set(fields) - partition_columns - set(
            footer.schema.to_arrow_schema().names
        )

    file_stats = open_concurrently(inspect_file, df.inputFiles()).values()
    counts = [
        (field, sum(num_rows for num_rows, missing in file_stats if field in missing))
        for field in fields
    ]
    return create_local_table(spark, counts, "field string, absent_count bigint")


def _read_footer(file: HadoopPath) -> parquet.FileMetaData:
    size = file.size()
    length = (
        int.from_bytes(file.read_bytes(size - _TRAILER_BYTES, 4), "little")
        + _TRAILER_BYTES
    )
    return parquet.read_metadata(
        pa.BufferReader(file.read_bytes(size - length, length))
    )
