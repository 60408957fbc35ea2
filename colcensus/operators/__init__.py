"""Profiling and data quality transformations. They take and return DataFrames without publishing results."""
