"""Reader for directories of delimited text files.

The dialect is RFC 4180 with a header line. An empty field is null and ``""`` is the empty string.
Whitespace, backslashes and line breaks inside quotes are part of the value. A file's records must use
the same line ending as its header, either LF or CRLF.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from colcensus.filesystem import HadoopPath
from colcensus.operators.frames import union_all
from colcensus.session import open_concurrently
from colcensus.workspace import materialize

CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_RAW_RECORD_COL = "_raw_record"
_SOURCE_PATH_COL = "_source_path"
_URI_SCHEME_PATTERN = "^[^/]*/+"


class ParsedFolder(NamedTuple):
    rows: DataFrame
    malformed: DataFrame


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    splittable: bool = False,
    **dialect: str,
) -> ParsedFolder:
    """Parse a directory with ``schema`` into valid rows and malformed ``(file_path, raw_record)`` rows.

    ``dialect`` overrides Spark CSV options, such as ``sep`` or ``lineSep``. All columns are parsed
    once and materialized to a scratch table. Spark validates only the columns a query reads, so
    column pruning could otherwise make a record malformed in one query and valid in another.

    Multiline parsing requires each file to be read from the start by a single task.
    If no value contains a line break, set ``splittable`` to split large files across tasks.
    """
    options = {
        **CSV_DIALECT,
        "multiLine": not splittable,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _RAW_RECORD_COL,
        # With the default nullValue (the empty string), Spark would also read a quoted "" as null.
        "nullValue": uuid.uuid4().hex,
        **dialect,
    }
    read_schema = StructType([*schema, StructField(_RAW_RECORD_COL, StringType())])

    def read_csv(line_ending: str | None, files: list[str]) -> DataFrame:
        reader_options = {
            name: value
            for name, value in (options | {"lineSep": line_ending}).items()
            if value is not None
        }
        df = spark.read.schema(read_schema).options(**reader_options).csv(path)
        df = df.withColumn(
            _SOURCE_PATH_COL, df.metadataColumn("_metadata")["file_path"]
        )
        # Filtering on the file path prunes files before any are read.
        return (
            df.where(
                regexp_replace(_SOURCE_PATH_COL, _URI_SCHEME_PATTERN, "").isin(files)
            )
            if files
            else df
        )

    if splittable or "lineSep" in dialect:
        parsed_df = materialize(read_csv(dialect.get("lineSep"), []))
    else:
        files_by_line_ending = _group_files_by_line_ending(
            spark, spark.read.schema(schema).csv(path).inputFiles()
        )
        parsed_df = materialize(
            union_all(read_csv(*group) for group in files_by_line_ending.items())
        )
    malformed_df = parsed_df.where(f"{_RAW_RECORD_COL} IS NOT NULL")
    return ParsedFolder(
        rows=parsed_df.where(f"{_RAW_RECORD_COL} IS NULL").drop(
            _RAW_RECORD_COL, _SOURCE_PATH_COL
        ),
        malformed=malformed_df.selectExpr(
            f"{_SOURCE_PATH_COL} AS file_path", f"{_RAW_RECORD_COL} AS raw_record"
        ),
    )


def _group_files_by_line_ending(
    spark: SparkSession, files: list[str]
) -> dict[str, list[str]]:
    """Group paths (without URI scheme) by header line ending. If all files share one, its list is empty."""
    groups: dict[str, list[str]] = {}
    first_lines = open_concurrently(
        lambda file: HadoopPath(spark, file, url_encoded=True).first_line(), files
    )
    for file, line in first_lines.items():
        groups.setdefault("\r\n" if line.endswith(b"\r") else "\n", []).append(
            re.sub(_URI_SCHEME_PATTERN, "", file)
        )
    return groups if len(groups) > 1 else {next(iter(groups), "\n"): []}
