"""Partition tuning for inputs that are too small or too large for Spark's defaults."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from colcensus.functions.names import quoted
from colcensus.operators.frames import get_rows_per_task
from colcensus.session import session_settings

_REPARTITION_MIN_BYTES = 400 << 10
_REPARTITION_MAX_BYTES = 64 << 20
_REPARTITION_MAX_FILES = 4

# The target cell count per task is ``get_rows_per_task`` rows times this many columns.
_TYPICAL_COLUMN_COUNT = 10
# Repartitioning requires a shuffle, which is not worth the cost for a moderately oversized partition.
_MAX_SKEW_FACTOR = 3

_MAX_SUMMARIZING_TASKS = 20_000

# Value counts for this much Parquet use about 300 MB of task memory, and twice the Parquet size in a shuffle.
_SMALL_TASK_BYTES = 8 << 20
# More tasks than this would produce tiny shuffle blocks, so very large inputs use larger tasks instead.
_MAX_SMALL_TASKS = 10_000
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# This much Parquet holds a few million distinct values, which one task can aggregate in memory.
_INPUT_BYTES_PER_PARTITION = 32 << 20
_MAX_SHUFFLE_PARTITIONS = 200_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark reports sizes above this for sources without statistics, such as databases.
_UNKNOWN_BYTES = 1 << 52


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a flat DataFrame across all cores if it comes from a few files too small to split.

    Inputs large enough to be read in parallel, or small enough for a single core, are
    returned unchanged.
    """
    if not _REPARTITION_MIN_BYTES <= estimated_bytes(rows) <= _REPARTITION_MAX_BYTES:
        return rows
    if not 0 < len(rows.inputFiles()) <= _REPARTITION_MAX_FILES:
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism,
        *map(quoted, rows.columns[:4]),
    )


def spread_thinly(rows: DataFrame) -> DataFrame:
    """Like :func:`spread`, but also repartition inputs whose files cannot be split into small partitions.

    A row group is always read by a single task, regardless of its size or compression ratio. Rows
    are therefore counted per partition first, which reads only the columns used in filters.
    """
    if estimated_bytes(rows) < _REPARTITION_MIN_BYTES:
        return rows
    spark = rows.sparkSession
    target_rows = math.ceil(
        get_rows_per_task(spark) * _TYPICAL_COLUMN_COUNT / len(rows.columns)
    )
    max_rows, total_rows = (
        rows.groupBy(spark_partition_id())
        .count()
        .selectExpr("nvl(max(count), 0)", "sum(count)")
        .first()
    )
    if max_rows <= _MAX_SKEW_FACTOR * target_rows:
        return spread(rows)
    num_partitions = max(
        math.ceil(total_rows / target_rows), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *map(quoted, rows.columns))


def limit_task_count(rows: DataFrame) -> DataFrame:
    """Coalesce very large inputs to cap the task count, for work that produces a large summary per task."""
    return rows.coalesce(_MAX_SUMMARIZING_TASKS)


def scale_shuffle_partitions(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> AbstractContextManager[None]:
    """Return a context manager that scales map and reduce task counts to the size of ``tables``.

    Adaptive query execution coalesces small partitions but never splits large ones in an aggregation.
    Spark sizes coalesced partitions and file splits by compressed bytes, and value counts need many
    times that much memory, so both sizes are kept small. Small inputs leave the session
    configuration unchanged.
    """
    total_bytes = sum(map(estimated_bytes, tables))
    bytes_per_task = max(_SMALL_TASK_BYTES, total_bytes // _MAX_SMALL_TASKS)
    target_partitions = min(
        total_bytes // min(bytes_per_task, _INPUT_BYTES_PER_PARTITION),
        _MAX_SHUFFLE_PARTITIONS,
    )
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Use a multiple of the configured partition count to keep the last wave of tasks as full as the others.
    factor = math.ceil(target_partitions / current_partitions)
    settings = (
        {_INITIAL_PARTITIONS_KEY: str(current_partitions * factor)}
        if factor > 1
        else {}
    )
    if total_bytes > bytes_per_task:
        limits = {
            _MAX_PARTITION_BYTES_KEY: bytes_per_task,
            _ADVISORY_PARTITION_BYTES_KEY: 2 * bytes_per_task,
        }
        settings |= {
            key: str(limit)
            for key, limit in limits.items()
            if limit < _get_conf_bytes(spark, key)
        }
    return session_settings(spark, settings)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading any data, or 0 if the size is unknown."""
    size_bytes = (
        0
        if rows.isStreaming
        else int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    )
    return size_bytes if size_bytes < _UNKNOWN_BYTES else 0


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
