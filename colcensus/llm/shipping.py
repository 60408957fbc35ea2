"""Distribute code and memory-mapped tables to all executors, including those that start later.

Files are written to the shared directory and registered with the application. Spark then keeps one
copy on each executor's disk, and all Python workers on that executor share its memory pages.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

from colcensus.filesystem import HadoopPath
from colcensus.workspace import create_application_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors even if it is not installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("colcensus", resources.files("colcensus"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark.sparkContext.addPyFile(
        _distribute_file(
            spark, f"colcensus-{uuid.uuid4().hex}.zip", zip_buffer.getvalue()
        )
    )
    _shipped_contexts.add(spark.sparkContext)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch as an uncompressed Arrow IPC file, which allows zero-copy reads."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class MappedFile:
    """A handle to an Arrow file that each executor memory-maps. It is cheap to serialize with a task."""

    name: str

    @classmethod
    def publish(cls, spark: SparkSession, content: bytes) -> MappedFile:
        name = f"{uuid.uuid4().hex}.arrow"
        spark.sparkContext.addFile(_distribute_file(spark, name, content))
        return cls(name)

    def open(self) -> pa.RecordBatch:
        return _read_mapped_batch(SparkFiles.get(self.name))


@lru_cache(maxsize=512)
def _read_mapped_batch(path: str) -> pa.RecordBatch:
    with pa.memory_map(path) as source:
        return pa.ipc.open_file(source).get_batch(0)


def _distribute_file(spark: SparkSession, name: str, content: bytes) -> str:
    path = f"{create_application_dir(spark).location}/{name}"
    HadoopPath(spark, path).create_bytes(content)
    return path
