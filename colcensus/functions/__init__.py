"""Column expressions for profiling. They use only Spark built-ins, so they compose with your own expressions."""

from colcensus.functions.arithmetic import exact_ratio, rounded_ratio
from colcensus.functions.kinds import as_number, as_timestamp, is_filled, looks_numeric
from colcensus.functions.masks import clip_value, pattern_mask, shape_mask
from colcensus.functions.names import column_named, first_column, named
from colcensus.functions.text import render_text

__all__ = [
    "as_number",
    "as_timestamp",
    "clip_value",
    "column_named",
    "exact_ratio",
    "first_column",
    "is_filled",
    "looks_numeric",
    "named",
    "pattern_mask",
    "render_text",
    "rounded_ratio",
    "shape_mask",
]
