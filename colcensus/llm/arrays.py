"""NumPy views of Arrow data and array utilities shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Return a platform-independent 64-bit hash of each tuple of integers."""
    hashes = mix64(first)
    for other in others:
        hashes = mix64(hashes ^ np.asarray(other).astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in every column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def to_numpy(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def dictionary_encode(array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each element's index into it."""
    encoded = array.dictionary_encode()
    return encoded.dictionary, to_numpy(encoded.indices)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build one row of bytes per string; nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build one row per numeric list; nulls become empty rows."""
        return cls(
            to_numpy(pc.list_flatten(lists)),
            lengths_to_offsets(to_numpy(pc.list_value_length(lists).fill_null(0))),
        )

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def interleave(cls, *parts: tuple[np.ndarray, RaggedArray]) -> RaggedArray:
        """Combine ``(indices, rows)`` pairs, placing each row at its given index in the result."""
        target_indices = np.concatenate([indices for indices, _ in parts])
        order = np.empty_like(target_indices)
        order[target_indices] = np.arange(len(target_indices))
        values = np.concatenate([part.values for _, part in parts])
        return cls(
            values,
            lengths_to_offsets(np.concatenate([part.lengths for _, part in parts])),
        ).take(order)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def expand(self, row_indices: RaggedArray) -> RaggedArray:
        """Replace each index in ``row_indices`` with the values of that row."""
        gathered = self.take(row_indices.values)
        return RaggedArray(gathered.values, gathered.offsets[row_indices.offsets])

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def padded(self, width: int) -> np.ndarray:
        """Return the rows as a zero-padded matrix. No row may be longer than ``width``."""
        matrix = np.zeros((len(self), width), self.values.dtype)
        matrix[np.arange(width) < self.lengths[:, None]] = self.values
        return matrix

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())
