"""Recompression (Jeż, 2015): parse text so that equal passages get equal symbols, except at their ends.

Levels alternate between run compression, which replaces each run of a symbol with a single symbol,
and pair compression, which partitions the alphabet into left and right symbols and merges each
left-right pair. A new symbol's id is a hash of its parts, and its side is a hash of its id and the
level, so all tasks in a job build the same global grammar without exchanging a dictionary.

A window's interior is the part of its parse that is independent of the surrounding text. Each level
trims the end symbols that could merge with symbols outside it. The last non-empty interior is the
window's core: one or two high-level symbols shared by every occurrence of the window.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from colcensus.llm.arrays import hash_tuples


class _Level(NamedTuple):
    """One level's output symbols, and three masks over the boundaries between its input symbols."""

    symbols: np.ndarray
    kept: np.ndarray
    # Whether a window whose interior starts (or ends) at the boundary keeps it regardless of context.
    sure_start: np.ndarray
    sure_end: np.ndarray


def compute_window_cores(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the core hash of the ``window`` words beginning at each index in ``starts``.

    Equal windows get equal hashes regardless of position, and neighbouring windows usually share one.
    The hash includes the word on either side of the core to reduce false positives.
    """
    cores = np.empty(len(starts), np.uint64)
    symbols = word_hashes
    boundaries = np.arange(len(word_hashes) + 1)
    pending = np.arange(len(starts))
    low = starts
    high = starts + window
    for depth in count():
        if not len(pending):
            return cores
        level = (
            _compress_pairs(symbols, depth)
            if depth % 2
            else _compress_runs(symbols, boundaries, word_hashes, depth)
        )
        kept_cumsum = np.cumsum(level.kept)
        next_low = (kept_cumsum - level.sure_start)[low]
        next_high = (kept_cumsum - 1 - (level.kept & ~level.sure_end))[high]

        is_empty = next_low >= next_high
        done = pending[is_empty]
        core_starts = low[is_empty]
        core_ends = high[is_empty]
        prev_word_idx = np.maximum(boundaries[core_starts] - 1, starts[done])
        next_word_idx = np.minimum(boundaries[core_ends], starts[done] + window - 1)
        cores[done] = hash_tuples(
            word_hashes[prev_word_idx],
            symbols[core_starts],
            symbols[core_ends - 1],
            word_hashes[next_word_idx],
        )

        remaining = np.flatnonzero(~is_empty)
        pending = pending[remaining]
        low = next_low[remaining]
        high = next_high[remaining]
        symbols = level.symbols
        boundaries = boundaries[np.flatnonzero(level.kept)]


def _compress_runs(
    symbols: np.ndarray, boundaries: np.ndarray, word_hashes: np.ndarray, depth: int
) -> _Level:
    keep_mask = np.concatenate([[True], symbols[1:] != symbols[:-1], [True]])
    run_offsets = np.flatnonzero(keep_mask)
    run_lengths = np.diff(run_offsets)
    new_symbols = symbols[run_offsets[:-1]]
    runs = np.flatnonzero(run_lengths > 1)
    new_symbols[runs] = hash_tuples(new_symbols[runs], run_lengths[runs])

    sure_start, sure_end = np.zeros((2, len(keep_mask)), bool)
    if depth:
        # After the first level, a window includes a word beyond each end of its interior. The adjacent
        # outer symbol cannot extend a run if that word differs from the one the run would require.
        first_words = word_hashes[boundaries[:-1]]
        last_words = word_hashes[boundaries[1:] - 1]
        sure_start[1:-1] = last_words[1:] != last_words[:-1]
        sure_end[1:-1] = first_words[1:] != first_words[:-1]
    return _Level(new_symbols, keep_mask, sure_start, sure_end)


def _compress_pairs(symbols: np.ndarray, depth: int) -> _Level:
    is_left = hash_tuples(symbols + depth) >= 1 << 63
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    keep_mask = np.append(True, ~is_pair_start)
    new_symbols = symbols.copy()
    pair_starts = np.flatnonzero(is_pair_start)
    new_symbols[pair_starts] = hash_tuples(
        symbols[pair_starts], symbols[pair_starts + 1]
    )
    return _Level(
        new_symbols[np.flatnonzero(keep_mask[:-1])],
        keep_mask,
        np.append(is_left, False),
        np.append(False, ~is_left),
    )
