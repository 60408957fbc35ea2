"""Intermediate tables, materialized to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from colcensus.filesystem import OwnedDirectory

_scoped_dirs: ContextVar[list[OwnedDirectory] | None] = ContextVar(
    "scope_folders", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may lack one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="colcensus-"))
    return context.getCheckpointDir()


def create_application_dir(spark: SparkSession) -> OwnedDirectory:
    """Create a shared directory that is deleted when the application exits."""
    directory = OwnedDirectory(
        spark, f"{get_shared_dir(spark)}/colcensus-{uuid.uuid4().hex}"
    )
    directory.make_folder()
    directory.remove_on_exit()
    return directory


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the enclosing scratch scope or the application exits."""
    directory = create_application_dir(spark)
    tracked_dirs = _scoped_dirs.get()
    if tracked_dirs is not None:
        tracked_dirs.append(directory)
    return directory.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Write or collect results inside the block, since DataFrames built there may read from those directories.
    """
    tracked_dirs: list[OwnedDirectory] = []
    token = _scoped_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for directory in tracked_dirs:
            directory.remove()


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating its lineage.

    Downstream queries benefit from column pruning and accurate size statistics.
    For the result to outlive the current scratch scope, pass a ``scratch_dir`` created before entering it.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
