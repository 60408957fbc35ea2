"""Validation and conversion helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from colcensus.llm.arrays import RaggedArray


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null and non-zero, and that all its components are finite."""
    is_finite = forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda component: component != 0), lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        RaggedArray.of_lists(vectors)
        .values.astype(np.float64)
        .reshape(len(vectors), -1)
    )
