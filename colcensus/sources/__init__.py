"""Data sources: Parquet folders, the Spark catalog, databases and delimited files."""

from colcensus.sources.catalog import CatalogSource
from colcensus.sources.parquet import ParquetSource
from colcensus.sources.selection import FrameSource, Selection, Source

__all__ = ["CatalogSource", "FrameSource", "ParquetSource", "Selection", "Source"]
