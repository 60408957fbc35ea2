"""Vectorized word splitting and hashing for batches of text, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from colcensus.llm.arrays import (
    RaggedArray,
    hash_tuples,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """Word boundaries for a batch of texts, where a word is a maximal run of ``word_bytes``.

    ``starts`` and ``ends`` index into ``text.values``. Text ``i`` contains the words from
    ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE
    ) -> None:
        self.text = RaggedArray.of_bytes(texts)
        is_word_byte = word_bytes.take(self.text.values)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text.offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        lengths = self.ends - self.starts
        return RaggedArray(
            self.text.values[concat_ranges(self.starts, lengths)],
            lengths_to_offsets(lengths),
        ).to_strings()

    def names(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) // 8
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining = np.repeat(self.ends, block_counts) - block_starts
        block_hashes = hash_tuples(
            remaining,
            uint64_windows[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length``-word n-gram at each start. Each seed gives an independent hash."""
    ngram_hashes = mix64(np.full(len(starts), seed))
    for offset in range(length):
        ngram_hashes = mix64(ngram_hashes ^ word_hashes[offset:].take(starts))
    return ngram_hashes
