"""Find the most frequent pre-tokens in a corpus without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colcensus.llm.arrays import dictionary_encode, to_numpy
from colcensus.llm.bpe import MAX_COMMON_WORD_LENGTH, Vocabulary
from colcensus.llm.tables import (
    map_batches,
    slice_batches,
    checkpoint_to_folder,
    clean_text_column,
)
from colcensus.operators.parallelism import limit_task_count
from colcensus.workspace import scratch_scope

_SCHEMA = "word binary, uses long"
_SUMMARIES_PER_TASK = 64
_MAX_BUFFERED_SUMMARIES = 5


def find_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int, text_col: str = "text"
) -> pa.Array:
    """Return the approximate top pre-tokens by frequency across all texts, at most ``limit`` of them.

    Each task emits a summary of at most ``limit`` counts, and the summaries are merged by tree
    aggregation. Words near the cutoff may be undercounted. The lookup tables built from the result
    are only an optimization, so this affects performance but not correctness.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _summary(
            limit,
            (
                _counted(vocabulary, batch.column(0))
                for batch in slice_batches(batches, 0)
            ),
        )

    with scratch_scope():
        summaries = checkpoint_to_folder(
            map_batches(
                limit_task_count(docs.select(clean_text_column(text_col))),
                summarize_partition,
                _SCHEMA,
            )
        )
        while (num_rows := summaries.count()) > limit:
            num_partitions = num_rows // (limit * _SUMMARIES_PER_TASK) + 1
            summaries = checkpoint_to_folder(
                map_batches(
                    summaries.coalesce(num_partitions),
                    partial(_summary, limit),
                    _SCHEMA,
                )
            )
        return summaries.toArrow()["word"].combine_chunks().cast(pa.large_binary())


def _counted(vocabulary: Vocabulary, texts: pa.Array) -> pa.RecordBatch:
    words, occurrences = vocabulary.split(texts)
    frequencies = np.bincount(occurrences.values, minlength=len(words))
    is_short = pc.less_equal(pc.binary_length(words), MAX_COMMON_WORD_LENGTH)
    return pa.record_batch(
        {"word": words.cast(pa.binary()), "uses": frequencies}
    ).filter(is_short)


def _summary(limit: int, counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > _MAX_BUFFERED_SUMMARIES * limit:
            buffer = [_merge_top_words(buffer, 2 * limit)]
    if buffer:
        yield _merge_top_words(buffer, limit)


def _merge_top_words(batches: list[pa.RecordBatch], limit: int) -> pa.RecordBatch:
    counts = pa.concat_batches(batches)
    words, codes = dictionary_encode(counts["word"])
    frequencies = np.zeros(len(words), np.int64)
    np.add.at(frequencies, codes, to_numpy(counts["uses"]))
    top_indices = np.argsort(-frequencies)[:limit]
    return pa.record_batch(
        {"word": words.take(top_indices), "uses": frequencies[top_indices]}
    )
