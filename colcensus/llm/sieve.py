"""Find the keys that occur in more than one document, in a corpus with about one key per word.

Shuffling one row per key would move several times as much data as the text itself. Instead, each
chunk of documents packs its keys into one row (a packet) per hash bucket, and each bucket is
searched in memory. The matches are then repacked by document.

Hot keys do not skew their bucket: within a chunk, only the first and last documents containing a
key are sent to it. The documents in between, and all those in the task's later chunks, are already
known to repeat the key and bypass the search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from colcensus.llm.arrays import (
    RaggedArray,
    dictionary_encode,
    mix64,
    find_run_starts,
    to_numpy,
)
from colcensus.llm.tables import map_batches, map_groups, slice_batches

# Maximum bytes of text whose keys go to one bucket. Searching a bucket takes about ten times as much memory.
BUCKET_TEXT_BYTES = "spark.colcensus.llm.bucketTextBytes"

_PACKET_SCHEMA = "bucket long, doc_ids array<long>, tags array<long>"
_MIN_BUCKET_TEXT_BYTES = 4 << 20
_PACKET_TEXT_BYTES = 256
_CACHE_SLICE_BYTES = 512 << 10
_BUCKETS_PER_TASK = 16
# A hash table uses several times the memory of its keys, so each bucket is searched one partition at a time.
_SEARCH_PARTITIONS = 8
_MAX_CACHED_KEYS = 50_000


class KeyBatch(NamedTuple):
    """Keys extracted from a batch of texts. Each has a text index, a row of 64-bit hashes and a caller-defined tag."""

    texts: np.ndarray
    hashes: np.ndarray
    tags: np.ndarray


class TagAggregation(NamedTuple):
    """An output column's name and type, and the function that computes it from each document's sorted tags."""

    column: str
    of_tags: Callable[[RaggedArray], np.ndarray | pa.Array]


KeyExtractor = Callable[[pa.RecordBatch], KeyBatch]


@dataclass(frozen=True)
class SharedKeyFinder:
    """Finds keys shared between documents in a DataFrame with ``doc_id`` and ``text`` columns.

    Each bucket holds the keys for about ``text_bytes`` of text.
    """

    buckets: int
    text_bytes: int

    @classmethod
    def sized_for(cls, docs: DataFrame) -> SharedKeyFinder:
        """Create a finder sized for ``docs``.

        Chunks and buckets scale with the square root of the corpus size, within fixed bounds,
        to avoid undersized packets.
        """
        total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
        max_bytes = int(docs.sparkSession.conf.get(BUCKET_TEXT_BYTES, str(64 << 20)))
        text_bytes = min(
            max(math.isqrt(total_bytes * _PACKET_TEXT_BYTES), _MIN_BUCKET_TEXT_BYTES),
            max_bytes,
        )
        return cls(total_bytes // text_bytes + 1, text_bytes)

    def possibly_shared(
        self, docs: DataFrame, extract_keys: KeyExtractor, summary: TagAggregation
    ) -> DataFrame:
        """Aggregate, per ``doc_id``, the tags of keys that also occur in another document.

        Documents with no matches are omitted. Only four bytes of each key are compared within a
        bucket, so up to a few in a thousand unshared keys are included as false positives.
        """
        return self._sift(
            docs, extract_keys, summary, compared_bytes=4, with_first=True
        )

    def seen_earlier(
        self, docs: DataFrame, extract_keys: KeyExtractor, summary: TagAggregation
    ) -> DataFrame:
        """Aggregate, per ``doc_id``, the tags of 128-bit keys that also occur in a document with a smaller id."""
        return self._sift(
            docs, extract_keys, summary, compared_bytes=16, with_first=False
        )

    def _sift(
        self,
        docs: DataFrame,
        extract_keys: KeyExtractor,
        summary: TagAggregation,
        compared_bytes: int,
        with_first: bool,
    ) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _pack_by_bucket(
                _iter_key_chunks(batches, extract_keys, self.text_bytes // 2),
                self.buckets,
                compared_bytes,
            )

        # Sort by id so that earlier chunks contain earlier documents and task retries are deterministic.
        packets = map_batches(
            docs.sortWithinPartitions("doc_id"),
            pack_partition,
            f"{_PACKET_SCHEMA}, keys binary",
        )
        search_bucket = partial(
            _find_shared_keys, self.buckets, compared_bytes, with_first
        )
        n_tasks = self.buckets / _BUCKETS_PER_TASK
        matches = map_groups(
            packets, ["bucket"], search_bucket, _PACKET_SCHEMA, n_tasks
        )
        return map_groups(
            matches,
            ["bucket"],
            partial(_aggregate_document_tags, summary),
            f"doc_id long, {summary.column}",
            n_tasks,
        )


def _iter_key_chunks(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, min_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Yield the keys' document ids, hashes and tags in chunks covering ``min_bytes`` of text or slightly more."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text", _CACHE_SLICE_BYTES):
        text_idx, hashes, tags = extract_keys(batch)
        buffer.append((to_numpy(batch["doc_id"])[text_idx], hashes, tags))
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= min_bytes:
            chunk, buffer, buffered_bytes = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield chunk
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _pack_by_bucket(
    chunks: Iterator[list[np.ndarray]], buckets: int, compared_bytes: int
) -> Iterator[pa.RecordBatch]:
    hot_keys = None
    for doc_ids, hashes, tags in chunks:
        if not len(doc_ids):
            continue
        key_bytes = hashes.view(np.uint8)
        distinct_keys, codes, min_doc_ids, max_doc_ids = _factorize_keys(
            key_bytes, doc_ids
        )
        is_known_duplicate = (min_doc_ids < doc_ids) & (doc_ids < max_doc_ids)
        new_hot_keys = distinct_keys.take(np.unique(codes[is_known_duplicate]))
        if hot_keys is not None:
            is_known_duplicate |= to_numpy(pc.is_in(distinct_keys, hot_keys))[codes]
            new_hot_keys = pa.concat_arrays([new_hot_keys, hot_keys]).unique()
        hot_keys = new_hot_keys[:_MAX_CACHED_KEYS]

        # Route known duplicates to negative bucket ids, partitioned by document.
        bucket_ids = (hashes[:, 0] % buckets).view(np.int64)
        bucket_ids[is_known_duplicate] = -1 - _get_document_buckets(
            doc_ids[is_known_duplicate], buckets
        )
        distinct_buckets, groups = _group_by_bucket(bucket_ids, buckets)
        key_suffixes = key_bytes.take(groups.values, axis=0)[
            :, -compared_bytes:
        ].ravel()
        keys = (
            RaggedArray(key_suffixes, groups.offsets * compared_bytes)
            .to_binary()
            .cast(pa.binary())
        )
        yield pa.record_batch(
            [distinct_buckets, *_to_list_arrays(groups, doc_ids, tags), keys],
            ["bucket", "doc_ids", "tags", "keys"],
        )


def _find_shared_keys(
    buckets: int, compared_bytes: int, with_first: bool, packets: pa.Table
) -> tuple:
    """Find the shared keys in one bucket and repack the matches by document."""
    doc_ids, tags = (
        RaggedArray.of_lists(packets[name]).values for name in ("doc_ids", "tags")
    )
    if packets["bucket"][0].as_py() >= 0:
        key_bytes = RaggedArray.of_bytes(
            packets["keys"].combine_chunks()
        ).values.reshape(-1, compared_bytes)
        is_match = np.zeros(len(doc_ids), bool)
        for partition in _group_by_bucket(
            key_bytes[:, -1] % _SEARCH_PARTITIONS, _SEARCH_PARTITIONS
        )[1]:
            _, _, min_doc_ids, max_doc_ids = _factorize_keys(
                key_bytes.take(partition, axis=0), doc_ids[partition]
            )
            is_match[partition] = min_doc_ids < (
                max_doc_ids if with_first else doc_ids[partition]
            )
        doc_ids, tags = doc_ids[is_match], tags[is_match]
    distinct_buckets, groups = _group_by_bucket(
        _get_document_buckets(doc_ids, buckets), buckets
    )
    return distinct_buckets, *_to_list_arrays(groups, doc_ids, tags)


def _aggregate_document_tags(summary: TagAggregation, replies: pa.Table) -> tuple:
    doc_ids, tags = (
        RaggedArray.of_lists(replies[name]).values for name in ("doc_ids", "tags")
    )
    order = np.lexsort((tags, doc_ids))
    run_starts = find_run_starts(doc_ids[order])
    return doc_ids[order[run_starts]], summary.of_tags(
        RaggedArray(tags[order], np.append(run_starts, len(order)))
    )


def _get_document_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(doc_ids) % buckets).view(np.int64)


def _group_by_bucket(
    bucket_ids: np.ndarray, buckets: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct bucket ids and the indices assigned to each."""
    # Downcast to the smallest dtype so that NumPy can use radix sort.
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(-buckets)), kind="stable")
    run_starts = find_run_starts(bucket_ids[order])
    return bucket_ids[order[run_starts]], RaggedArray(
        order, np.append(run_starts, len(order))
    )


def _to_list_arrays(groups: RaggedArray, *columns: np.ndarray) -> list[pa.Array]:
    return [
        RaggedArray(column[groups.values], groups.offsets).to_lists()
        for column in columns
    ]


def _factorize_keys(
    key_bytes: np.ndarray, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, plus each input key's dictionary code and its min and max document id."""
    n_keys, key_width = key_bytes.shape
    distinct_keys, codes = dictionary_encode(
        pa.Array.from_buffers(
            pa.binary(key_width), n_keys, [None, pa.py_buffer(key_bytes)]
        )
    )
    min_doc_ids = np.empty(len(distinct_keys), np.int64)
    min_doc_ids[codes] = doc_ids
    max_doc_ids = min_doc_ids.copy()
    np.minimum.at(min_doc_ids, codes, doc_ids)
    np.maximum.at(max_doc_ids, codes, doc_ids)
    return distinct_keys, codes, min_doc_ids[codes], max_doc_ids[codes]
