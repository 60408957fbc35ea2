"""Substring deduplication: remove passages that already occur in an earlier document."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from colcensus.functions import column_named
from colcensus.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from colcensus.llm.recompression import compute_window_cores
from colcensus.llm.sieve import KeyBatch, SharedKeyFinder, TagAggregation
from colcensus.llm.tables import (
    cast_id_column,
    select_texts_with_id,
    keeps_only_result,
    deduplicate_by_id,
    checkpoint_to_folder,
    clean_text_column,
    make_temp_column_name,
    with_computed_columns,
)
from colcensus.llm.words import Words, hash_ngrams
from colcensus.operators.frames import broadcast_if_small

_POSITION_MULTIPLIER = 1 << 32


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, not the text left after removal. Recompression assigns each window a
    core symbol; only windows whose core occurs in at least two documents are compared, using 128-bit
    fingerprints of their words.

    Returns the rows with deduplicated text, plus ``n_words`` (before removal) and ``n_removed``,
    which overwrite existing columns with those names. Each word is removed along with its trailing
    whitespace; everything else is preserved. Null texts stay null, texts shorter than a window are
    unchanged, and very long texts are processed in full. Repeats within a single document are kept.
    Rows with the same id are deduplicated, keeping the one with the greatest text. Rows with a null
    id are excluded from matching. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    text = clean_text_column(text_col)
    docs = deduplicate_by_id(docs, id_col, text)
    join_key = make_temp_column_name()
    spans_col = make_temp_column_name()
    deduped_col = make_temp_column_name()
    duplicates_df = repeated_windows(
        select_texts_with_id(docs, id_col, text_col), window
    ).toDF(join_key, spans_col)
    joined_df = docs.join(
        broadcast_if_small(duplicates_df),
        cast_id_column(id_col) == col(join_key),
        "left",
    )
    schema = f"{deduped_col} string, n_words long, n_removed long"
    deduped_df = with_computed_columns(
        joined_df, [text, col(spans_col)], schema, partial(_remove_spans, window)
    )
    deduped_text = when(column_named(text_col).isNotNull(), col(deduped_col))
    return deduped_df.withColumn(text_col, deduped_text).drop(
        join_key, spans_col, deduped_col
    )


@keeps_only_result
def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id`` and ``stretches``, the spans of consecutive windows that occur in an earlier document.

    Each span is packed into one integer: its first word's position times 2^32, plus its window count.
    """
    finder = SharedKeyFinder.sized_for(texts)
    span_agg = TagAggregation("stretches array<long>", _merge_adjacent_spans)
    candidates = checkpoint_to_folder(
        finder.possibly_shared(texts, partial(_extract_core_keys, window), span_agg)
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id")
    return finder.seen_earlier(
        candidate_texts, partial(_extract_window_keys, window), span_agg
    )


def _merge_adjacent_spans(stretches: RaggedArray) -> pa.Array:
    """Merge contiguous spans within each document. The spans must be sorted."""
    (span_starts, lengths), text_idx = (
        np.divmod(stretches.values, _POSITION_MULTIPLIER),
        stretches.owners,
    )
    run_starts = find_run_starts(
        text_idx, span_starts - lengths_to_offsets(lengths)[:-1]
    )
    merged_spans = span_starts[run_starts] * _POSITION_MULTIPLIER + np.add.reduceat(
        lengths, run_starts
    )
    return RaggedArray(
        merged_spans, np.searchsorted(run_starts, stretches.offsets)
    ).to_lists()


def _extract_core_keys(window: int, batch: pa.RecordBatch) -> KeyBatch:
    """Extract one key for each span of consecutive windows with the same core."""
    words = Words(batch["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    positions = concat_ranges(0, window_counts)
    cores = compute_window_cores(
        words.names(), words.offsets[text_idx] + positions, window
    )
    run_starts = find_run_starts(text_idx, cores)
    return KeyBatch(
        text_idx[run_starts],
        cores[run_starts, None],
        positions[run_starts] * _POSITION_MULTIPLIER
        + np.diff(run_starts, append=len(cores)),
    )


def _extract_window_keys(window: int, batch: pa.RecordBatch) -> KeyBatch:
    """Extract one 128-bit key for each window in the candidate spans."""
    words = Words(batch["text"])
    spans = RaggedArray.of_lists(batch["stretches"])
    span_starts, lengths = np.divmod(spans.values, _POSITION_MULTIPLIER)
    text_idx = np.repeat(spans.owners, lengths)
    positions = concat_ranges(span_starts, lengths)
    word_hashes = words.names()
    window_starts = words.offsets[text_idx] + positions
    fingerprints = np.column_stack(
        [hash_ngrams(word_hashes, window_starts, window, seed) for seed in (1, 2)]
    )
    return KeyBatch(text_idx, fingerprints, positions * _POSITION_MULTIPLIER + 1)


def _remove_spans(window: int, texts: pa.Array, stretches: pa.Array) -> tuple:
    words = Words(texts)
    spans = RaggedArray.of_lists(stretches)
    positions, window_counts = np.divmod(spans.values, _POSITION_MULTIPLIER)
    span_starts = words.offsets[spans.owners] + positions
    span_ends = np.zeros(len(words.starts), np.int64)
    span_ends[span_starts] = span_starts + window_counts + window - 1
    removed_idx = np.flatnonzero(
        np.maximum.accumulate(span_ends) > np.arange(len(span_ends))
    )

    text_idx = np.searchsorted(words.offsets, removed_idx, side="right") - 1
    next_starts = np.append(words.starts, len(words.text.values))[removed_idx + 1]
    byte_lengths = (
        np.minimum(next_starts, words.text.offsets[text_idx + 1])
        - words.starts[removed_idx]
    )
    keep_mask = np.ones(len(words.text.values), bool)
    keep_mask[concat_ranges(words.starts[removed_idx], byte_lengths)] = False
    return (
        words.text.keep(keep_mask).to_strings(),
        words.counts,
        np.bincount(text_idx, minlength=len(texts)),
    )
