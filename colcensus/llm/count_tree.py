"""An R-tree over count vectors for pruning candidates in set similarity search (Zhang et al., 2020).

Each set is represented as a count vector by hashing its elements into buckets. The sum of the
element-wise minimum of two vectors is an upper bound on the overlap of their sets. The same sum
against the upper corner of a bounding box bounds the overlap with every set inside it.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from colcensus.llm.arrays import RaggedArray, concat_ranges

_FANOUT = 8
_CELLS_PER_BATCH = 1 << 20


def build_count_vectors(sets: RaggedArray, num_buckets: int) -> np.ndarray:
    """Count the hashed elements per bucket for each set."""
    counts = np.bincount(
        sets.owners * num_buckets + sets.values % num_buckets,
        minlength=len(sets) * num_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
        -1, num_buckets
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each overlap gives a Jaccard similarity of at least ``threshold``, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


class _BoundingBoxes(NamedTuple):
    """The nodes of one tree level: their upper corners and the minimum and maximum set size in each subtree."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A packed R-tree: node ``i`` has up to ``_FANOUT`` children, starting at ``i * _FANOUT`` in the next level."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _compute_packing_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [
            _BoundingBoxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[0].corners) > _FANOUT:
            corners, min_sizes, max_sizes = self._levels[0]
            starts = np.arange(0, len(corners), _FANOUT)
            reduce_max = np.maximum.reduceat
            reduce_min = np.minimum.reduceat
            self._levels.insert(
                0,
                _BoundingBoxes(
                    reduce_max(corners, starts),
                    reduce_min(min_sizes, starts),
                    reduce_max(max_sizes, starts),
                ),
            )

    def search(
        self, points: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidate (query, indexed) point pairs that may meet the Jaccard ``threshold``."""
        sizes = points.sum(axis=1, dtype=np.int64)
        probes = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for boxes in self._levels:
            child_counts = np.minimum(_FANOUT, len(boxes.corners) - nodes * _FANOUT)
            probes = np.repeat(probes, child_counts)
            nodes = concat_ranges(nodes * _FANOUT, child_counts)
            max_overlap = np.minimum(
                _compute_overlap_bounds(points, probes, boxes.corners, nodes),
                boxes.largest[nodes],
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap,
                sizes[probes] + np.maximum(boxes.smallest[nodes], max_overlap),
                threshold,
            )
            probes = probes[is_candidate]
            nodes = nodes[is_candidate]
        return probes, self._order[nodes]


def _compute_packing_order(
    coordinates: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Sort row indices along the dimension with the largest range, then recursively sort each subtree."""
    if len(row_indices) <= _FANOUT:
        return row_indices
    split_dim = np.ptp(coordinates[row_indices], axis=0).argmax()
    row_indices = row_indices[
        np.argsort(coordinates[row_indices, split_dim], kind="stable")
    ]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(row_indices):
        subtree_size *= _FANOUT
    return np.concatenate(
        [
            _compute_packing_order(
                coordinates, row_indices[start : start + subtree_size]
            )
            for start in range(0, len(row_indices), subtree_size)
        ]
    )


def _compute_overlap_bounds(
    points: np.ndarray, probes: np.ndarray, corners: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    bounds = np.empty(len(probes), np.int64)
    batch_size = _CELLS_PER_BATCH // points.shape[1]
    for start in range(0, len(probes), batch_size):
        batch = slice(start, start + batch_size)
        bounds[batch] = np.minimum(points[probes[batch]], corners[nodes[batch]]).sum(
            axis=1, dtype=np.uint32
        )
    return bounds
