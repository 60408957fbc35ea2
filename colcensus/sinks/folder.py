"""A versioned result table backed by a Parquet folder."""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colcensus.filesystem import HadoopPath, OwnedDirectory
from colcensus.functions.names import quoted
from colcensus.operators.frames import null_safe_join
from colcensus.sinks.store import Store

_VERSION_PATTERN = re.compile(r"version-(\d{10})-[0-9a-f]{8}")
_COMMIT_MARKER = "_COMPLETE"
_LAYERS_PER_MERGE = 4
# Size differences this small reflect file overhead rather than data volume.
_SLACK_BYTES = 16 << 10


class _Layer(NamedTuple):
    """A data subfolder. If ``keys`` is set, its rows replace rows with matching keys in earlier layers."""

    name: str
    size: int
    schema: dict
    keys: list[str]


class FolderStore(Store):
    """A store where each write creates a numbered subfolder and readers see the latest committed version.

    Files are never overwritten, so an interrupted run leaves the table intact, even on object
    stores, and a write can read the data it replaces. Appends and upserts write only the incoming
    rows, as a new layer that is merged on read. Similarly sized layers are compacted once several
    accumulate, keeping both the layer count and write amplification low. An upsert into a table of
    at most ``rewrite_bytes`` rewrites the whole table.

    Obsolete subfolders, listed by :meth:`superseded`, remain until removed manually. If ``keep`` is
    set, this instance deletes the subfolders it wrote once the last ``keep`` versions no longer
    reference them, which bounds the disk usage of long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep: int | None = None,
        rewrite_bytes: int = 32 << 10,
    ) -> None:
        if keep is not None and keep < 1:
            raise ValueError("at least one version must be kept")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._keep = keep
        self._rewrite_bytes = rewrite_bytes
        self._written: dict[str, OwnedDirectory] = {}
        self._recent: deque[list[_Layer]] = deque(maxlen=keep or 1)

    @property
    def identity(self) -> str:
        return HadoopPath(self.spark, self.path).qualified()

    def exists(self) -> bool:
        return bool(self._current()[0])

    def paths(self) -> list[str]:
        """Return each layer's plain Parquet path, oldest first. ``replace(read())`` compacts them into one."""
        return [f"{self.path}/{layer.name}" for layer in self._current()[0]]

    def superseded(self) -> list[str]:
        """Return the subfolders that predate the current version and are not referenced by it."""
        active_paths = self.paths()
        all_paths = (f"{self.path}/{name}" for name in self._versions())
        return [
            path
            for path in all_paths
            if active_paths and path < active_paths[-1] and path not in active_paths
        ]

    def notes(self) -> dict:
        """Return the metadata committed atomically with the latest write."""
        return self._current()[1]

    def read(self) -> DataFrame:
        layers, _ = self._current()
        if not layers:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return self._rows_of(layers)

    def per_layer(
        self, cache_key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each layer separately and return the union of the results.

        Layers are immutable, so each result is computed once and cached under ``cache_key`` in the layer's
        subfolder, hidden from table reads. A given key must always be used with the same ``transform``.
        """
        layers, _ = self._current()
        if not layers:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        paths = []
        for layer in layers:
            layer_cache = FolderStore(
                self.spark, f"{self.path}/{layer.name}/_{cache_key}"
            )
            if not layer_cache.exists():
                layer_cache.replace(transform(self._rows_of([layer])))
            paths += layer_cache.paths()
        return self.spark.read.schema(layer_cache.read().schema).parquet(*paths)

    def replace(self, df: DataFrame) -> None:
        self._publish([self._write(df)], {})

    def append(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df``. If given, ``combine`` is applied during compaction to reduce the merged rows."""
        self._add_layer(df, [], metadata or {}, combine)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        if sum(layer.size for layer in self._current()[0]) <= self._rewrite_bytes:
            super().upsert(df, keys)
        else:
            self._add_layer(df, list(keys), {}, None)

    def _add_layer(
        self, df: DataFrame, keys: list[str], metadata: dict, combine: Callable | None
    ) -> None:
        layers, _ = self._current()
        if layers and sorted(df.columns) != sorted(
            StructType.fromJson(layers[0].schema).names
        ):
            raise ValueError(
                f"the rows do not have the columns that are stored at {self.path}"
            )
        layers.append(self._write(df, keys))

        start = len(layers) - 1
        while (
            start
            and layers[start - 1].size
            <= 2 * sum(layer.size for layer in layers[start:]) + _SLACK_BYTES
        ):
            start -= 1
        # Layers with different write modes or upsert keys can only be compacted together with all earlier layers.
        has_mixed_keys = any(layer.keys != keys for layer in layers[1:])
        if has_mixed_keys or len(layers) - start >= _LAYERS_PER_MERGE:
            start = 0 if has_mixed_keys else start
            merged_df = self._rows_of(layers[start:])
            layers[start:] = [
                self._write(combine(merged_df) if combine else merged_df, keys)
            ]
        self._publish(layers, metadata)

    def _rows_of(self, layers: Sequence[_Layer]) -> DataFrame:
        *earlier, latest = layers
        latest_df = self.spark.read.schema(StructType.fromJson(latest.schema)).parquet(
            f"{self.path}/{latest.name}"
        )
        if not earlier:
            return latest_df
        earlier_df = self._rows_of(earlier)
        if latest.keys:
            earlier_df = null_safe_join(
                earlier_df,
                latest_df.select(*map(quoted, latest.keys)),
                latest.keys,
                "left_anti",
            )
        return earlier_df.unionByName(latest_df)

    def _write(self, df: DataFrame, keys: Sequence[str] = ()) -> _Layer:
        next_version = (
            max(
                (int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._versions()),
                default=0,
            )
            + 1
        )
        name = f"version-{next_version:010d}-{uuid.uuid4().hex[:8]}"
        folder = OwnedDirectory(self.spark, f"{self.path}/{name}")
        if self._keep is not None:
            self._written[name] = folder
        df.write.parquet(folder.location)
        return _Layer(name, folder.size(), df.schema.jsonValue(), list(keys))

    def _publish(self, layers: list[_Layer], metadata: dict) -> None:
        marker = HadoopPath(
            self.spark, f"{self.path}/{layers[-1].name}/{_COMMIT_MARKER}"
        )
        marker.create_text(json.dumps({"layers": layers, "notes": metadata}))
        self._recent.append(layers)
        for name in self._written.keys() - {
            layer.name for version in self._recent for layer in version
        }:
            self._written.pop(name).remove()

    def _current(self) -> tuple[list[_Layer], dict]:
        for name in reversed(self._versions()):
            marker = HadoopPath(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")
            if marker.exists():
                manifest = json.loads(marker.read_text())
                # Legacy commit markers predate layers and describe only their own subfolder.
                layers = manifest.get("layers") or [(name, 0, manifest["schema"], [])]
                return [_Layer(*layer) for layer in layers], manifest.get("notes", {})
        return [], {}

    def _versions(self) -> list[str]:
        return [
            name
            for name in HadoopPath(self.spark, self.path).children()
            if _VERSION_PATTERN.fullmatch(name)
        ]
