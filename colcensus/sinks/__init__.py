"""Result sinks: Parquet folders, catalog tables and database tables."""

from colcensus.sinks.folder import FolderStore
from colcensus.sinks.store import WRITE_MODES, Store

__all__ = ["WRITE_MODES", "FolderStore", "Store"]
