"""Candidate key discovery: find a table's minimal unique column combinations.

A column set is a key if every pair of rows differs in at least one of its columns. The search first
collects difference sets cheaply from adjacent rows, then validates only their minimal hitting sets
against the full table, adding a difference set for each failure. This is the hybrid approach of
Papenbrock and Naumann (BTW 2017). Column sets are bitmasks over column positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, FloatType

from colcensus.functions import column_named, named, render_text
from colcensus.functions.text import plain_value
from colcensus.operators.frames import create_local_table
from colcensus.workspace import materialize, scratch_scope

# Hints (the initial difference sets) only speed up the search. Full-table validation finds any they miss.
_MAX_HINTS = 10_000
_SETS_PER_JOB = 64


def find_minimal_unique_keys(df: DataFrame) -> DataFrame:
    """Find every minimal column set that is unique across distinct rows, treating nulls as equal."""
    column_names = df.columns
    full_mask = (1 << len(column_names)) - 1
    normalized_df = _normalize_for_comparison(df)
    with scratch_scope():
        distinct_df = materialize(normalized_df.distinct())
        difference_sets = {full_mask, *_find_difference_sets(normalized_df)}
        unique_sets = {full_mask}
        first_attempt = True
        while (
            candidates := (keys := _find_minimal_hitting_sets(difference_sets))
            - unique_sets
        ):
            if not first_attempt:
                # The hints were incomplete, so also search top-down: test the maximal sets containing no known key.
                candidates |= {
                    full_mask ^ mask
                    for mask in _find_minimal_hitting_sets(unique_sets)
                    - difference_sets
                }
            non_unique_sets = _find_non_unique_sets(distinct_df, sorted(candidates))
            difference_sets |= {full_mask ^ mask for mask in non_unique_sets}
            unique_sets |= candidates - non_unique_sets
            first_attempt = False

        key_positions = [_get_set_bit_positions(key) for key in sorted(keys)]
        null_aggs = (
            f"count_if({' OR '.join(f'c{position} IS NULL' for position in key)})"
            for key in key_positions
        )
        distinct_count, *null_counts = distinct_df.selectExpr(
            "count(1)", *null_aggs
        ).first()
    return create_local_table(
        df.sparkSession,
        [
            (
                ",".join(sorted(column_names[position] for position in key)),
                len(key),
                distinct_count,
                null_count,
            )
            for key, null_count in zip(key_positions, null_counts)
        ],
        "key_fields string, key_size int, distinct_rows bigint, rows_with_null bigint",
    )


def _normalize_for_comparison(df: DataFrame) -> DataFrame:
    """Rename columns by position and normalize values so that Spark and Arrow agree on equality."""
    exprs = []
    for field in df.schema:
        convert = (
            render_text
            if isinstance(field.dataType, (FloatType, DoubleType))
            else plain_value
        )
        exprs.append(convert(column_named(field.name), field.dataType))
    return df.select(*exprs).toDF(*(f"c{position}" for position in range(len(exprs))))


def _find_difference_sets(df: DataFrame) -> list[int]:
    """Find the column sets in which adjacent rows differ, sorting each Arrow batch in several column orders."""

    def compare_adjacent_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            codes = np.array(
                [
                    column.dictionary_encode("encode").indices.to_numpy()
                    for column in batch.columns
                ]
            )
            for shift in range(len(codes)):
                sorted_codes = codes[:, np.lexsort(np.roll(codes, shift, axis=0))]
                packed = np.packbits(
                    sorted_codes[:, 1:] != sorted_codes[:, :-1],
                    axis=0,
                    bitorder="little",
                )
                masks = np.ascontiguousarray(packed.T).view(f"S{len(packed)}")
                seen.update(np.unique(masks).tolist())
        masks = sorted(seen - {b""})
        bit_counts = [int.from_bytes(mask, "little").bit_count() for mask in masks]
        yield pa.record_batch(
            {
                "mask": pa.array(masks, pa.binary()),
                "width": pa.array(bit_counts, pa.int32()),
            }
        )

    hints = (
        df.mapInArrow(compare_adjacent_rows, "mask binary, width int")
        .distinct()
        .orderBy("width")
        .take(_MAX_HINTS)
    )
    return [int.from_bytes(hint.mask, "little") for hint in hints]


def _find_non_unique_sets(df: DataFrame, masks: Sequence[int]) -> set[int]:
    """Return the column sets that have duplicates, testing each batch of sets in one scan and shuffle."""
    non_unique_sets = set()
    for start in range(0, len(masks), _SETS_PER_JOB):
        batch = masks[start : start + _SETS_PER_JOB]
        masked_cols = []
        for position, name in enumerate(df.columns):
            probe_ids = [
                probe_id
                for probe_id, mask in enumerate(batch)
                if position in _get_set_bit_positions(mask)
            ]
            masked_cols.append(when(col("probe").isin(probe_ids), col(name)))
        exploded_df = df.select(
            "*", *named(probe=f"explode(sequence(0, {len(batch) - 1}))")
        )
        failed_probes = (
            exploded_df.groupBy("probe", *masked_cols)
            .count()
            .where("count > 1")
            .select("probe")
            .distinct()
        )
        non_unique_sets |= {batch[row.probe] for row in failed_probes.collect()}
    return non_unique_sets


def _find_minimal_hitting_sets(masks: Iterable[int]) -> set[int]:
    """Return all minimal column sets that intersect every mask in ``masks``."""
    hitting_sets = {0}
    for mask in sorted(masks, key=int.bit_count):
        valid = {cols for cols in hitting_sets if cols & mask}
        extended = {
            cols | 1 << position
            for cols in hitting_sets - valid
            for position in _get_set_bit_positions(mask)
        }
        hitting_sets = valid | {
            superset
            for superset in extended
            if not any(superset & cols == cols for cols in valid)
        }
    return hitting_sets


def _get_set_bit_positions(mask: int) -> list[int]:
    return [position for position in range(mask.bit_length()) if mask >> position & 1]
