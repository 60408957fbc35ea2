"""Multi-probe locality-sensitive hashing (Lv et al., 2007) with p-stable projections (Datar et al., 2004)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from colcensus.llm.arrays import RaggedArray, find_run_starts

_MAX_SLOT = 2.0**62


@dataclass(frozen=True)
class LSHParams:
    """Parameters for ``tables`` hash tables, each keyed by ``projections`` Gaussian projections.

    Projections are quantized into slots of size ``width``. A query checks ``probes`` buckets per table.
    """

    width: float
    probes: int
    tables: int = 24
    projections: int = 16
    seed: int = 0


class HashFamily:
    """LSH functions for vectors of dimension ``length``, seeded so they are identical across tasks."""

    def __init__(self, hashing: LSHParams, length: int) -> None:
        rng = np.random.default_rng([hashing.seed, length])
        shape = (hashing.tables, hashing.projections)
        self._directions = rng.standard_normal((*shape, length)) / hashing.width
        self._shifts = rng.random(shape)
        # Bucket keys are linear in the slot indices, so moving to an adjacent slot adds or subtracts one factor.
        self._factors = rng.integers(-(1 << 63), 1 << 63, shape)
        self._bases = rng.integers(-(1 << 63), 1 << 63, hashing.tables)
        self._perturbations = perturbation_order(hashing.projections, hashing.probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        keys = [
            _slots(vectors @ directions.T + shifts) @ factors
            for directions, shifts, factors in zip(
                self._directions, self._shifts, self._factors
            )
        ]
        return np.column_stack(keys) + self._bases

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the keys to probe, one column per table: the query's bucket, then others by decreasing likelihood."""
        projected = self._directions @ query + self._shifts
        query_keys = (_slots(projected) * self._factors).sum(axis=1) + self._bases
        boundary_order = np.argsort(
            np.hstack([projected % 1, 1 - projected % 1]), axis=1
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self._factors, self._factors]), boundary_order, axis=1
        )
        return query_keys + self._perturbations @ key_deltas.T


class HashTables:
    """LSH index for one shard, with every vector indexed in every table."""

    def __init__(self, hashing: LSHParams, vectors: np.ndarray) -> None:
        self._family = HashFamily(hashing, vectors.shape[1])
        self._size = len(vectors)
        keys = self._family.buckets(vectors).ravel()
        order = np.argsort(keys)
        bucket_starts = find_run_starts(keys[order])
        self._keys = keys[order[bucket_starts]]
        self._members = RaggedArray(
            order // hashing.tables, np.append(bucket_starts, len(order))
        )

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the vectors in any probed bucket of any table."""
        probe_keys = self._family.probes(query).ravel()
        bucket_indices = np.searchsorted(self._keys, probe_keys) % len(self._keys)
        is_candidate = np.zeros(self._size, bool)
        is_candidate[
            self._members.take(
                bucket_indices[self._keys[bucket_indices] == probe_keys]
            ).values
        ] = True
        return np.flatnonzero(is_candidate)


@lru_cache(maxsize=8)
def perturbation_order(projections: int, count: int) -> np.ndarray:
    """Return the top ``count`` perturbation sets (slot boundaries to cross), most likely to reach a neighbour first.

    Column ``j`` represents the query's ``j``-th nearest boundary. A set's success probability
    decreases with the sum of the expected squared distances to its boundaries.
    """
    ranks = np.arange(1, projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (projections + 1) + near_costs)[::-1]]
    ).tolist()
    perturbation_sets, heap = [()], [(costs[0], (0,))]
    while heap and len(perturbation_sets) < count:
        cost, boundaries = heapq.heappop(heap)
        next_idx = boundaries[-1] + 1
        if next_idx < len(costs):
            heapq.heappush(
                heap,
                (
                    cost - costs[next_idx - 1] + costs[next_idx],
                    (*boundaries[:-1], next_idx),
                ),
            )
            heapq.heappush(heap, (cost + costs[next_idx], (*boundaries, next_idx)))
        # The j-th nearest and j-th farthest boundaries enclose the same slot, so a valid set cannot cross both.
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            perturbation_sets.append(boundaries)
    indicators = np.zeros((len(perturbation_sets), len(costs)), np.int64)
    for row, boundaries in zip(indicators, perturbation_sets):
        row[list(boundaries)] = 1
    return indicators


def _slots(projected: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(np.nan_to_num(projected), -_MAX_SLOT, _MAX_SLOT)).astype(
        np.int64
    )
