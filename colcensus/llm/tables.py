"""Shared DataFrame helpers for input columns, Arrow transformations and checkpointing."""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    substring,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from colcensus.functions.names import quoted
from colcensus.llm.arrays import iter_weighted_slices, to_numpy
from colcensus.llm.shipping import ship_library
from colcensus.session import session_settings
from colcensus.workspace import materialize, create_scratch_dir, scratch_scope

# Bytes of text a task processes at a time. A single text above this limit is processed whole.
_SLICE_BYTES = 2 << 20
_COMPUTED_SLICE_BYTES = 1 << 20
_ROW_BYTES = 16
_MAX_TASKS = 200_000

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _SLICE_BYTES),
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(quoted(name)).cast("string"), lit("")))


def cast_id_column(name: str) -> Column:
    return col(quoted(name)).cast("long")


def extract_excerpt(text: Column, length: int) -> Column:
    """Extract up to ``length`` characters at a deterministic offset derived from the text's hash."""
    num_offsets = greatest(F.length(text) - length + 1, lit(1))
    return substring(
        text, (pmod(F.hash(text), num_offsets) + 1).cast("int"), lit(length)
    )


def deduplicate_by_id(rows: DataFrame, id_col: str, content: Column) -> DataFrame:
    """Keep one row per id, choosing the greatest ``content``. All rows with a null id are retained."""
    key = cast_id_column(id_col)
    with_id_df = rows.where(key.isNotNull())
    if with_id_df.groupBy(key.alias("id")).count().where("count > 1").isEmpty():
        return rows
    deduplicated_df = with_id_df.groupBy(key.alias("id")).agg(
        max_by(struct("*"), struct(content)).alias("row")
    )
    return deduplicated_df.select("row.*").union(rows.where(key.isNull()))


def select_texts_with_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text`` for rows with a non-null id."""
    return docs.select(
        cast_id_column(id_col).alias("doc_id"),
        clean_text_column(text_col).alias("text"),
    ).where("doc_id IS NOT NULL")


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of a text or list column to keep intermediate arrays small."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for row_slice in iter_weighted_slices(
            to_numpy(sizes.fill_null(0)) + _ROW_BYTES, size
        ):
            yield batch[row_slice]
    _release_memory()


def _release_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks, so both pools would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence],
    weight: float = 1,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    ``compute`` receives one Arrow array per input, sliced by the size of the first, and returns one
    array per output column. Only the input columns leave the JVM. ``weight`` is the relative memory
    cost per input byte; the slice size is divided by it.
    """
    ship_library(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)
    slice_bytes = math.ceil(_COMPUTED_SLICE_BYTES / weight)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), 0, slice_bytes
        ):
            yield pa.record_batch(
                list(compute(*batch.columns)), schema=arrow_schema
            ).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input{position}") for position, column in enumerate(inputs))
    )
    temp_col = make_temp_column_name()
    computed_df = rows.select(
        "*", arrow_udf(compute_columns, result_type)(input_struct).alias(temp_col)
    )
    # The inline generator blocks filter pushdown on the new columns, which would evaluate the UDF twice.
    return (
        computed_df.drop(*result_type.names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def map_batches(
    rows: DataFrame, function: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Sequence],
    schema: str,
    tasks: float,
) -> DataFrame:
    """Apply ``function`` to groups of bounded size. It must return one array per column of ``schema``.

    The data is repartitioned for at least ``tasks`` tasks (up to ``_MAX_TASKS``), regardless of shuffle size.
    """
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(function(group)), schema=arrow_schema)
        if group.nbytes > _SLICE_BYTES:
            _release_memory()
        return result

    repartitioned_df = rows.repartition(get_task_count(rows.sparkSession, tasks), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def get_task_count(spark: SparkSession, requested_tasks: float) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        min(math.ceil(requested_tasks), _MAX_TASKS),
    )


def checkpoint_to_folder(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    with session_settings(rows.sparkSession, _WRITE_CONF):
        return materialize(rows, folder)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to checkpoint its result and clean up its intermediate tables."""

    @functools.wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_dir(rows.sparkSession)
        with scratch_scope():
            return checkpoint_to_folder(step(rows, *args, **kwargs), folder)

    return wrapper
