"""Exact near-duplicate detection for embeddings, using tiled comparison along their principal axes.

Unit vectors are rotated so that the highest-energy axes come first, and dot products are accumulated
a few axes at a time. The contribution of the remaining axes is bounded by the product of the two
residual norms (Cauchy-Schwarz), so a pair is pruned once its upper bound falls below the threshold.

Vectors are shuffled in panels of many tiles, and are replicated once per panel in their group. Panel
size grows with the square root of the row count, capped by task memory. Each task splits its two
panels into tiles along the first axis and skips tile pairs that are too far apart on that axis alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sha2, size, struct, unhex

from colcensus.functions.names import quoted
from colcensus.llm import graph
from colcensus.llm.arrays import to_numpy
from colcensus.llm.tables import (
    cast_id_column,
    keeps_only_result,
    map_batches,
    deduplicate_by_id,
    slice_batches,
    checkpoint_to_folder,
)
from colcensus.llm.vectors import is_valid_vector, to_matrix
from colcensus.operators.parallelism import limit_task_count

_NUM_STAGES = 4
# Below this fraction of remaining candidates, per-pair dot products are cheaper than multiplying whole tiles.
_SPARSE_FRACTION = 0.02
# Well above the rotation's rounding error. Pairs this close to the threshold are rechecked on the original vectors.
_TOLERANCE = 1e-9
_CELLS_PER_BATCH = 1 << 20
# Maximum number of vector components in a panel.
_PANEL_VALUES = 1 << 21
_PANEL_PAIRS_PER_TASK = 8


def find_embedding_components(
    rows: DataFrame,
    threshold: float = 0.93,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and,
    when ``group_col`` is set, their groups are equal and non-null. There are no false negatives.
    ``component_id`` is the smallest id in the connected component, and the vector with that id is
    marked as kept. ``tile_rows`` controls task size and does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths are never linked; identical valid vectors in a group always are.
    Rows are deduplicated by id, keeping the greatest vector. Rows with a null id and any other
    columns are ignored. Empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie in [-1, 1]")
    group = col(quoted(group_col)) if group_col else lit(0)
    vectors = rows.select(
        cast_id_column(id_col).alias("id"),
        col(quoted(vector_col)).alias("vector"),
        group.alias("label"),
    )
    vectors = deduplicate_by_id(
        vectors.where("id IS NOT NULL"), "id", struct("vector", "label")
    )
    labels = _label_components(
        vectors.where(is_valid_vector("vector") & col("label").isNotNull()),
        threshold,
        tile_rows,
    )
    return vectors.join(labels, "id", "left").selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, id) AS component_id",
        "nvl(component_id, id) = id AS kept",
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalized vectors, in descending order of eigenvalue.

    Uses all valid vectors of the most common length. They are not mean-centred, so rotating onto
    the axes preserves dot products.
    """
    most_common = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.empty((0, 0))
    dim = most_common["length"]

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in slice_batches(batches, "vector"):
            unit_vectors = _directions(_rescale_vectors(to_matrix(batch["vector"])))
            moments += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})

    same_dim_vectors = limit_task_count(
        vectors.where(size("vector") == dim).select("vector")
    )
    partial_sums = map_batches(
        same_dim_vectors, compute_second_moments, "cell long, moment double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    lower_triangle = np.zeros((dim, dim))
    lower_triangle.ravel()[to_numpy(sums["cell"])] = to_numpy(sums["moment"])
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


@keeps_only_result
def _label_components(
    vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    digest = unhex(sha2(col("vector").cast("string"), 256))
    duplicate_groups = graph.group_exact_duplicates(
        checkpoint_to_folder(vectors.select("id", "label", digest.alias("digest"))),
        ["label", "digest"],
    )
    nodes = checkpoint_to_folder(
        vectors.join(duplicate_groups.where("id = node"), "id").withColumn(
            "length", size("vector")
        )
    )
    panel_rows = max(math.isqrt(nodes.count() * tile_rows) // 2, tile_rows)
    load_expr = f"greatest(1D / {panel_rows}, length / {_PANEL_VALUES}) AS load"
    members = nodes.selectExpr(
        "struct(label, length) AS block", "node", load_expr, "true AS open"
    )
    find_links = partial(
        _find_edges, compute_principal_axes(nodes), threshold, tile_rows
    )
    contents = nodes.select("node", "copies", "vector")
    return graph.label_items(
        duplicate_groups, members, contents, find_links, _PANEL_PAIRS_PER_TASK
    )


def _find_edges(
    axes: np.ndarray,
    threshold: float,
    tile_rows: int,
    rows: pa.Table,
    first: np.ndarray,
    second: np.ndarray,
) -> Iterator[tuple]:
    vectors = _rescale_vectors(to_matrix(rows["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    min_similarity = threshold - _TOLERANCE
    # The bound holds in any orthonormal basis, so vectors of other lengths can stay unrotated.
    rotated = (
        _directions(vectors) @ axes
        if len(axes) == vectors.shape[1]
        else _directions(vectors)
    )
    stages = _build_pruning_stages(rotated)
    for left_tile, right_tile in iter_candidate_tile_pairs(
        rotated[:, 0], first, second, tile_rows, reach=math.sqrt(2 - 2 * min_similarity)
    ):
        left, right, cosines = _find_similar_pairs(
            stages, left_tile, right_tile, min_similarity
        )
        borderline = np.flatnonzero(cosines < threshold + _TOLERANCE)
        cosines[borderline] = _compute_dot_products(
            vectors, left[borderline], right[borderline]
        ) / (norms[left[borderline]] * norms[right[borderline]])
        yield left[cosines >= threshold], right[cosines >= threshold]


def iter_candidate_tile_pairs(
    projections: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    tile_rows: int,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split two panels into tiles by their ``projections`` onto an axis, and yield tile pairs at most ``reach`` apart."""
    left_tiles, right_tiles = (
        np.array_split(
            panel[np.argsort(projections[panel])], math.ceil(len(panel) / tile_rows)
        )
        for panel in (first, second)
    )
    for left_tile, right_tile in (
        combinations_with_replacement(left_tiles, 2)
        if first[0] == second[0]
        else product(left_tiles, right_tiles)
    ):
        if (
            max(
                projections[left_tile[0]] - projections[right_tile[-1]],
                projections[right_tile[0]] - projections[left_tile[-1]],
            )
            <= reach
        ):
            yield left_tile, right_tile


def _build_pruning_stages(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the coordinates into stages of a few axes, each paired with the residual norms over the later axes."""
    stages = np.array_split(rotated, min(_NUM_STAGES, rotated.shape[1]), axis=1)
    ends = np.cumsum([stage.shape[1] for stage in stages])
    return [
        (stage, np.linalg.norm(rotated[:, end:], axis=1))
        for stage, end in zip(stages, ends)
    ]


def _find_similar_pairs(
    stages: list[tuple], first: np.ndarray, second: np.ndarray, min_similarity: float
) -> tuple:
    """Return the indices and dot products of ``first`` and ``second`` row pairs scoring at least ``min_similarity``."""
    remaining_stages = list(stages)
    sums = np.zeros((len(first), len(second)))
    candidate_mask = (
        first[:, None] < second if first[0] == second[0] else np.ones(sums.shape, bool)
    )
    while (
        remaining_stages
        and np.count_nonzero(candidate_mask) > _SPARSE_FRACTION * candidate_mask.size
    ):
        stage, residual_norms = remaining_stages.pop(0)
        sums += stage[first] @ stage[second].T
        candidate_mask &= (
            sums + np.outer(residual_norms[first], residual_norms[second])
            >= min_similarity
        )

    first_indices, second_indices = np.nonzero(candidate_mask)
    left = first[first_indices]
    right = second[second_indices]
    sums = sums[candidate_mask]
    for stage, residual_norms in remaining_stages:
        sums += _compute_dot_products(stage, left, right)
        is_candidate = (
            sums + residual_norms[left] * residual_norms[right] >= min_similarity
        )
        left = left[is_candidate]
        right = right[is_candidate]
        sums = sums[is_candidate]
    return left, right, sums


def _compute_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    batch_size = _CELLS_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (vectors[left[batch]] * vectors[right[batch]]).sum(axis=1)
    return products


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
