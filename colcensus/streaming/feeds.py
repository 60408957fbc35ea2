"""File stream sources, and backfilling a streaming job from a stored table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from colcensus.filesystem import HadoopPath

_DELIVERY = "backfill_delivery"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def backfill(
    df: DataFrame,
    base_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Backfill a streaming job with all rows of ``df``, split into at most ``deliveries`` batches.

    The job reads from ``<base_dir>/inbox`` and checkpoints to ``<base_dir>/checkpoint``; ``start_query``
    receives the stream and the checkpoint path. The query stops after each batch and is restarted
    for the next. Calling this again with the same directory resumes the backfill and also processes
    any files added to the inbox since the last run.
    """
    spark = df.sparkSession
    staging_dir = f"{base_dir}/waiting"
    input_dir = f"{base_dir}/inbox"
    if not HadoopPath(spark, staging_dir).exists():
        _write_batches(df, staging_dir, deliveries)
    HadoopPath(spark, input_dir).make_folder()

    def process_available_files() -> None:
        start_query(
            read_parquet_stream(spark, input_dir, df.schema), f"{base_dir}/checkpoint"
        ).awaitTermination()

    pending_batches = _list_batches(spark, staging_dir)
    for name in pending_batches:
        HadoopPath(spark, f"{staging_dir}/{name}").move_to(
            f"{input_dir}/{name.replace('=', '-')}"
        )
        process_available_files()
    if not pending_batches:
        process_available_files()


def _write_batches(df: DataFrame, staging_dir: str, deliveries: int) -> None:
    spark = df.sparkSession
    temp_dir = f"{staging_dir}-{uuid.uuid4().hex}"
    df.withColumn(_DELIVERY, floor(rand(seed=0) * deliveries)).write.partitionBy(
        _DELIVERY
    ).parquet(temp_dir)
    if not _list_batches(spark, temp_dir):
        # Write an empty file so the job still runs once and creates its output table.
        df.write.parquet(f"{temp_dir}/{_DELIVERY}=0")
    HadoopPath(spark, temp_dir).move_to(staging_dir)


def _list_batches(spark: SparkSession, directory: str) -> list[str]:
    return [
        name
        for name in HadoopPath(spark, directory).children()
        if name.startswith(f"{_DELIVERY}=")
    ]
