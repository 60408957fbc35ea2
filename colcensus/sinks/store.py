"""Common interface for result tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from colcensus.functions.names import quoted
from colcensus.operators.frames import null_safe_join
from colcensus.workspace import materialize, scratch_scope

WRITE_MODES = ("incremental", "table", "append")


def check_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"the write mode must be one of {WRITE_MODES}, not {mode!r}")


class Store(ABC):
    """A single-writer result table. All write methods create the table if it does not exist."""

    @property
    @abstractmethod
    def identity(self) -> str:
        """A unique identifier for this table that is safe to persist."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``, preserving all existing rows."""
        self.replace(df.unionByName(self.read()) if self.exists() else df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows that match on ``keys`` and preserving the rest."""
        if not self.exists():
            self.replace(df)
            return
        with scratch_scope():
            updates_df = materialize(df)
            unmatched_df = null_safe_join(
                self.read(), updates_df.select(*map(quoted, keys)), keys, "left_anti"
            )
            self.replace(updates_df.unionByName(unmatched_df))

    def replace_where(self, df: DataFrame, condition: Column) -> None:
        """Replace the rows matching ``condition`` with ``df``, preserving rows where it is false or null."""
        self.replace(
            df.unionByName(self.read().where(~condition.eqNullSafe(True)))
            if self.exists()
            else df
        )

    def write(self, df: DataFrame, mode: str, keys: Sequence[str]) -> None:
        """Write ``df`` according to ``mode``: ``incremental`` (upsert on ``keys``), ``table`` (overwrite) or ``append``."""
        check_write_mode(mode)
        if mode == "incremental":
            self.upsert(df, keys)
        elif mode == "table":
            self.replace(df)
        else:
            self.append(df)
