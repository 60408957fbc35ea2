"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

``split_into_chunks`` tokenizes, ``pack_chunks`` assigns each chunk a sequence and offset, and
``assemble_sequences`` concatenates the token ids. Packing tasks receive only lengths, not tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from colcensus.llm.arrays import RaggedArray, concat_ranges, to_numpy
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.tables import (
    cast_id_column,
    map_batches,
    map_groups,
    slice_batches,
    checkpoint_to_folder,
    clean_text_column,
    make_temp_column_name,
)
from colcensus.operators.frames import lookup_join

_SHARDS_PER_TASK = 16


class OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree counting the bins in each capacity range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._recount(remaining, 1)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._recount(remaining, -1)
        return self._bins[remaining].pop(), remaining

    def _recount(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node //= 2


def split_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``capacity`` into chunks of that size.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). A null or empty text yields one chunk with only
    ``end_id``. Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, occurrences = vocabulary.split(batch["text"])
            encoded = vocabulary.merge_cached(words).expand(occurrences)
            token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
                "<u4"
            )
            chunk_counts = encoded.lengths // capacity + 1
            row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            offsets = np.append(
                encoded.offsets[row_indices] + row_indices + chunk_indices * capacity,
                len(token_ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(offsets),
                    "ids": RaggedArray(token_ids, offsets)
                    .to_binary()
                    .cast(pa.binary()),
                }
            )

    texts_df = docs.select(
        cast_id_column(id_col).alias("doc_id"),
        clean_text_column(text_col).alias("text"),
    )
    return map_batches(
        texts_df,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    pieces: DataFrame, capacity: int, *, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk to a sequence, adding or replacing the ``sequence_id`` and ``offset`` columns.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns
    pass through. Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, each with the
    corpus's length distribution, and each shard is packed with best-fit decreasing. Length ties are
    broken by document id and chunk index. Sequences have no gaps. Duplicate rows and null ids are
    packed normally, and empty input yields an empty result.
    """
    row_id_col = make_temp_column_name()
    pieces = checkpoint_to_folder(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    total_count, valid_count = pieces.select(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(math.ceil(total_count / shard_pieces), 1)

    # Shard by chunk key so the result is independent of input partitioning. Duplicate keys fall back to the row id.
    lengths_df = pieces.selectExpr(
        f"{row_id_col} AS serial",
        "doc_id",
        "piece",
        "length",
        "xxhash64(doc_id, piece) AS key",
    )
    duplicate_keys_df = checkpoint_to_folder(
        lengths_df.groupBy("key").count().where("count > 1")
    )
    shard = expr(f"pmod(if(count IS NULL, key, xxhash64(serial)), {num_shards})")
    sharded_df = (
        lookup_join(lengths_df, duplicate_keys_df, ["key"])
        .withColumn("shard", shard)
        .drop("key", "count")
    )
    pack_fn = partial(_pack_shard, capacity, num_shards)
    schema = f"{row_id_col} long, sequence_id long, offset long"
    return pieces.join(
        map_groups(
            sharded_df, ["shard"], pack_fn, schema, num_shards / _SHARDS_PER_TASK
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Place each length, in input order, in the fullest bin that fits it and yield its bin id and offset."""
    open_bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        bin_id, remaining = open_bins.pop_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def _pack_shard(capacity: int, shards: int, pieces: pa.Table) -> tuple:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "serial")]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    bin_ids, offsets = np.array(
        list(pack_best_fit(to_numpy(pieces["length"]).tolist(), capacity))
    ).T
    return pieces["serial"], bin_ids * shards + to_numpy(pieces["shard"]), offsets
