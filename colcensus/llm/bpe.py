"""Byte-pair encoding (BPE): encode pre-tokens as token IDs and decode IDs back to text."""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colcensus.llm.arrays import RaggedArray, lengths_to_offsets, to_numpy
from colcensus.llm.pretokens import (
    BYTE_SYMBOLS,
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    bytes_of_symbols,
)

# Maximum word length of each bucket for vectorized merging; longer words are merged individually.
_MATRIX_WIDTHS = (12, 24, 64)
MAX_COMMON_WORD_LENGTH = _MATRIX_WIDTHS[-1]
_WORD_CACHE_SIZE = 150_000
_TOMBSTONE = -1


class Vocabulary:
    """A BPE model from a ``tokenizers`` JSON file. The model and its cache are built once per worker process."""

    def __init__(self, source: str) -> None:
        config = json.loads(source)
        model = config["model"]
        decoder = config["decoder"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError("only plain byte-pair models are supported")
        self._source = source
        self._cache: dict[bytes, bytes] = {}
        self.split = PreTokenizer(config)

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.large_binary(),
        )
        self._special_ids = RaggedArray.of_rows(
            [[token_id] for token_id in special_tokens.values()]
        )
        self._byte_ids = np.array([vocab[symbol] for symbol in BYTE_SYMBOLS], np.int32)
        self._last_byte_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in BYTE_SYMBOLS], np.int32
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._no_merge = len(merges)
        self._rank_of = {
            (vocab[left] << 32) + vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        rank_table = np.array(
            [*sorted(self._rank_of.items()), (np.iinfo(np.int64).max, self._no_merge)]
        )
        self._pairs, self._pair_ranks = np.ascontiguousarray(rank_table.T)

        # Without a decoder, decoding joins the raw vocabulary tokens with spaces.
        token_to_bytes, self._separator = (
            (bytes_of_symbols, b"") if decoder else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
        )
        self._is_token = np.append(to_numpy(self._spellings.is_valid()), False)

    @staticmethod
    def load(file: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file. Relative paths resolve against ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return _load_vocabulary(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
                encoding="utf-8"
            )
        )

    def __reduce__(self) -> tuple:
        return _load_vocabulary, (self._source,)

    def merge(self, words: pa.Array) -> RaggedArray:
        """Encode each pre-token as IDs by merging its leftmost lowest-rank pair until no merge applies."""
        word_bytes = RaggedArray.of_bytes(words)
        symbols = RaggedArray(
            self._byte_ids.take(word_bytes.values), word_bytes.offsets
        )
        last_indices = word_bytes.offsets[1:] - 1
        symbols.values[last_indices] = self._last_byte_ids.take(
            word_bytes.values[last_indices]
        )

        special_indices = to_numpy(
            pc.index_in(words, self._special_words).fill_null(-1)
        )
        parts = [
            (
                np.flatnonzero(special_indices >= 0),
                self._special_ids.take(special_indices[special_indices >= 0]),
            )
        ]
        length_buckets = np.searchsorted(_MATRIX_WIDTHS, word_bytes.lengths)
        for bucket, width in enumerate([*_MATRIX_WIDTHS, None]):
            word_indices = np.flatnonzero(
                (length_buckets == bucket) & (special_indices < 0)
            )
            rows = symbols.take(word_indices)
            merged = (
                self._merge_short(rows, width)
                if width
                else RaggedArray.of_rows(list(map(self._merge_long, rows)))
            )
            parts.append((word_indices, merged))
        return RaggedArray.interleave(*parts)

    def merge_cached(self, words: pa.Array) -> RaggedArray:
        """Apply ``merge`` using a bounded cache that persists for the lifetime of the worker process."""
        if len(self._cache) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._cache = dict(islice(self._cache.items(), _WORD_CACHE_SIZE // 2))
        keys = to_numpy(words)
        cached = pa.array(list(map(self._cache.get, keys)), pa.large_binary())
        is_miss = to_numpy(cached.is_null())
        merged = self.merge(words.filter(is_miss))
        new_entries = zip(keys[is_miss], to_numpy(merged.to_binary()))
        self._cache.update(
            (word, ids)
            for word, ids in new_entries
            if len(word) <= MAX_COMMON_WORD_LENGTH
        )
        cached_bytes = RaggedArray.of_bytes(cached.drop_null())
        cached_ids = RaggedArray(
            cached_bytes.values.view(np.int32), cached_bytes.offsets // 4
        )
        return RaggedArray.interleave(
            (np.flatnonzero(~is_miss), cached_ids), (np.flatnonzero(is_miss), merged)
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of token IDs to text, including special tokens. Out-of-vocabulary IDs are skipped."""
        ids = ids.keep(self._is_token[np.clip(ids.values, -1, len(self._spellings))])
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) + right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_merge
        )

    def _merge_short(self, words: RaggedArray, width: int) -> RaggedArray:
        """Apply vectorized merges, one per word per iteration. Each word is a linked list with sentinels at both ends."""
        stride = width + 2
        positions = np.flatnonzero(
            (np.arange(stride) > 0) & (np.arange(stride) <= words.lengths[:, None])
        )
        symbols = np.full(len(words) * stride, _TOMBSTONE, np.int32)
        symbols[positions] = words.values
        ranks = np.full(len(symbols), self._no_merge, np.int32)
        ranks[positions] = self._ranks(words.values, symbols[positions + 1])
        prev_links = np.arange(-1, len(symbols) - 1)
        next_links = np.arange(1, len(symbols) + 1)

        active = np.arange(len(words))
        while len(active):
            left = active * stride + ranks.reshape(-1, stride).take(
                active, axis=0
            ).argmin(axis=1)
            is_mergeable = ranks[left] != self._no_merge
            active = active[is_mergeable]
            left = left[is_mergeable]
            right = next_links[left]
            predecessor = prev_links[left]
            merged = self._merged_ids[ranks[left]]
            successor = next_links[right]
            symbols[left], symbols[right], ranks[right] = (
                merged,
                _TOMBSTONE,
                self._no_merge,
            )
            next_links[left], prev_links[successor] = successor, left
            ranks[predecessor] = self._ranks(symbols[predecessor], merged)
            ranks[left] = self._ranks(merged, symbols[successor])
        return RaggedArray(
            symbols, lengths_to_offsets(np.full(len(words), stride))
        ).keep(symbols != _TOMBSTONE)

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to a single word in O(n log n) time using a min-heap."""
        symbols = [_TOMBSTONE, *word.tolist(), _TOMBSTONE]
        prev_links = list(range(-1, len(symbols) - 1))
        next_links = list(range(1, len(symbols) + 1))

        def get_pair_rank(left: int) -> int:
            return self._rank_of.get(
                (symbols[left] << 32) + symbols[next_links[left]], self._no_merge
            )

        heap = sorted((get_pair_rank(left), left) for left in range(len(word)))
        while heap[0][0] != self._no_merge:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_links[left]
                symbols[left], symbols[right] = int(self._merged_ids[rank]), _TOMBSTONE
                next_links[left], prev_links[next_links[right]] = (
                    next_links[right],
                    left,
                )
                for pair_start in (prev_links[left], left):
                    if (rank := get_pair_rank(pair_start)) != self._no_merge:
                        heapq.heappush(heap, (rank, pair_start))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


@lru_cache(maxsize=2)
def _load_vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)
