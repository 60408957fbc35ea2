"""Shuffle-free token counting with a two-tier lookup.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens.
Misses fall back to BPE merging, with results stored in a bounded cache in each worker process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colcensus.llm.arrays import RaggedArray, hash_tuples
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.frequent_words import find_frequent_words
from colcensus.llm.tables import clean_text_column, with_computed_columns

_KEY_BYTES = 16


class TokenCountCache:
    """An open-addressing hash table mapping pre-tokens shorter than 16 bytes to their token counts.

    Each slot takes 17 bytes and stores the full word, so hash collisions cannot cause false matches.
    The table allocates two to four slots per word.
    """

    def __init__(self, words: pa.Array, lengths: np.ndarray) -> None:
        word_indices, keys = _encode_word_keys(words)
        capacity = 1 << (2 * len(word_indices)).bit_length()
        self._keys = np.zeros((capacity, 2), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        pending = np.arange(len(word_indices))
        slots = self._home_slots(keys)
        while len(pending):
            insertable = np.flatnonzero(self._lengths[slots] == 0)
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]] = keys[pending[inserted]]
            self._lengths[slots[inserted]] = lengths[word_indices[pending[inserted]]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % capacity

    def get(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word, or 0 on a cache miss."""
        token_counts = np.zeros(len(words), np.int64)
        pending, keys = _encode_word_keys(words)
        slots = self._home_slots(keys)
        while len(pending):
            is_match = (self._keys[slots] == keys).all(axis=1)
            token_counts[pending[is_match]] = self._lengths[slots[is_match]]
            is_collision = ~is_match & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            keys = keys[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return token_counts

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (hash_tuples(keys[:, 0], keys[:, 1]) % len(self._lengths)).astype(
            np.int64
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    table_words: int = 130_000,
) -> DataFrame:
    """Add or replace ``n_tokens``, the exact token count of each text.

    No special tokens, truncation or padding are applied; a special token already in the text counts
    as one token. The broadcast table holds at most ``table_words`` words (4.5 MB by default),
    regardless of corpus size. Null and empty texts have 0 tokens, and long texts are counted in full.
    All rows are preserved, including duplicates, and empty input produces empty output.
    """
    frequent_words = find_frequent_words(docs, vocabulary, table_words, text_col)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        TokenCountCache(frequent_words, vocabulary.merge(frequent_words).lengths)
    )

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        words, occurrences = vocabulary.split(texts)
        token_counts = broadcast_cache.value.get(words)
        is_miss = token_counts == 0
        token_counts[is_miss] = vocabulary.merge_cached(words.filter(is_miss)).lengths
        return [
            RaggedArray(token_counts[occurrences.values], occurrences.offsets).sums()
        ]

    return with_computed_columns(
        docs, [clean_text_column(text_col)], "n_tokens long", count_batch_tokens
    )


def _encode_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and keys of words short enough to encode as zero-padded bytes plus a final length byte."""
    word_bytes = RaggedArray.of_bytes(words)
    word_indices = np.flatnonzero(word_bytes.lengths < _KEY_BYTES)
    keys = word_bytes.take(word_indices).padded(_KEY_BYTES)
    keys[:, -1] = word_bytes.lengths[word_indices]
    return word_indices, keys.view(np.uint64)
