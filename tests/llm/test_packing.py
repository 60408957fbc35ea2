import math
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from colcensus.llm import jobs
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_chunks,
    pack_chunks,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, reference_token_ids
from tests.support import assert_same_rows, rows_of, table


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(jobs.WORD_TOKENIZER, text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that it has no gaps or overlaps and fits within `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_selects_fullest_bin_with_capacity(case):
    capacity, lengths = case
    bin_loads = defaultdict(int)
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length


def test_packing_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 15),
        (21, "a " * 16),
        (22, "b " * 20_000),
        (None, "no id"),
    ]
    rows += [(30, "one row many times")] * 600
    docs_df = table(
        spark,
        "doc_id long, text string, length int, offset int",
        [(*row, 0, 0) for row in rows],
    )
    packed_df = pack_chunks(
        split_into_chunks(docs_df, Vocabulary.load(jobs.WORD_TOKENIZER), 16, 1),
        16,
        shard_pieces=500,
    )
    get_validated_sequence_lengths(packed_df, 16)
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    actual = [
        (
            doc_id,
            chunk_index,
            start,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, chunk_index, start, length, _, sequence_id, offset in rows_of(
            packed_df
        )
    ]
    assert_same_rows(actual, expected_chunks(rows, 16))


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = table(
        spark,
        "doc_id long, piece int, length long, offset int",
        [(n, 0, n % 7 + 1, 9) for n in range(300)],
    )
    expected, actual = (
        sorted(rows_of(pack_chunks(chunks_df.repartition(n), 10, shard_pieces=100)))
        for n in (1, 5)
    )
    assert expected == actual


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    chunks_df = split_into_chunks(
        create_documents_df(spark, []), Vocabulary.load(jobs.WORD_TOKENIZER), 16, 1
    )
    assert pack_chunks(chunks_df, 16).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            table(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 17), (2, 0, None), (3, 0, 16)],
            ),
            16,
        )


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, duck, data_dir):
    packed_df = jobs.packing_plan(spark, data_dir)
    chunks = expected_chunks(
        duck.sql("SELECT doc_id, text FROM documents").fetchall(), 4096
    )
    assert_same_rows(
        [row[:5] for row in rows_of(packed_df)],
        [(*row[:4], zlib.crc32(row[4])) for row in chunks],
    )
    lengths = get_validated_sequence_lengths(packed_df, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
