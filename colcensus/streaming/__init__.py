"""Incremental profiling and data quality checks with Structured Streaming."""
