"""Pairwise association between a table's categorical columns, measured with Cramér's V."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array

from colcensus.functions import column_named, render_text
from colcensus.operators.columns import ColumnSet, Tables
from colcensus.operators.distributions import count_low_cardinality_values
from colcensus.operators.frames import create_local_table, union_all
from colcensus.operators.parallelism import limit_task_count

_RESULT_SCHEMA = "field_a string, field_b string, pair_count bigint, values_a bigint, values_b bigint, cramers_v double"
# Counter limit per task. Tables that need more counters are processed in multiple scans.
_COUNTERS_PER_SCAN = 16_000_000


def compute_categorical_associations(
    tables: Tables, max_values: int = 64, digits: int = 6
) -> DataFrame:
    """Compute Cramér's V for each pair of a table's columns with 2 to ``max_values`` distinct values.

    Only rows where both columns are non-null are used; the result is null if either column has fewer
    than two distinct values in those rows. Wide tables have thousands of pairs, so exploding every
    source row into one row per pair is too expensive. Instead, tasks accumulate the contingency tables
    in arrays, and Spark sums one array per task and column.
    """
    columns = ColumnSet.of(tables)
    # At most max_values rows per column.
    value_counts_df = columns.label(
        count_low_cardinality_values(columns, max_values)
    ).where("text IS NOT NULL")
    categories_df = value_counts_df.groupBy("table_name", "field").agg(
        sort_array(collect_list("text")).alias("values")
    )
    categories = sorted(categories_df.where("size(values) > 1").collect())

    results = [
        create_local_table(columns.spark, [], f"table_name string, {_RESULT_SCHEMA}")
    ]
    for name, df in tables.items():
        values_by_field = {
            field: values
            for table_name, field, values in categories
            if table_name == name
        }
        if len(values_by_field) > 1:
            results.append(
                _compute_table_associations(df, values_by_field, digits).withColumn(
                    "table_name", lit(name)
                )
            )
    return union_all(results)


def _compute_table_associations(
    df: DataFrame, values_by_field: dict[str, list[str]], digits: int
) -> DataFrame:
    fields = list(values_by_field)
    cardinalities = np.array([len(values) for values in values_by_field.values()])
    text_df = df.select(
        *(
            render_text(column_named(field), df.schema[field].dataType)
            for field in fields
        )
    )
    text_df = limit_task_count(
        text_df.toDF(*(f"c{position}" for position in range(len(fields))))
    )
    scan_ids = (
        np.cumsum(cardinalities * (cardinalities.sum() - np.cumsum(cardinalities)))[:-1]
        // _COUNTERS_PER_SCAN
    )
    counts_df = union_all(
        text_df.mapInArrow(
            _make_contingency_task(
                list(values_by_field.values()), np.flatnonzero(scan_ids == scan_id)
            ),
            "a long, counts binary",
        )
        for scan_id in np.unique(scan_ids)
    )
    associations_df = counts_df.groupBy("a").applyInArrow(
        _make_cramers_v_task(fields, cardinalities), _RESULT_SCHEMA
    )
    return associations_df.withColumn("cramers_v", F.round("cramers_v", digits))


def _make_contingency_task(
    categories: Sequence[list[str]], column_indices: np.ndarray
) -> Callable:
    """Build a task that cross-tabulates each column in ``column_indices`` against all later columns.

    Each column has one extra category code for null. The tasks are nested functions so that
    executors do not need this package installed.
    """
    offsets = np.cumsum([0, *(len(values) + 1 for values in categories)])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            a: np.zeros(
                (len(categories[a]) + 1) * (offsets[-1] - offsets[a + 1]), np.int64
            )
            for a in column_indices
        }
        for batch in batches:
            encoded_columns = (
                pc.index_in(column, pa.array(values)).fill_null(len(values))
                for column, values in zip(batch, categories)
            )
            codes = np.array([column.to_numpy() for column in encoded_columns])
            global_codes = codes + offsets[:-1, None]
            for a, total in totals.items():
                row_starts = codes[a] * (offsets[-1] - offsets[a + 1]) - offsets[a + 1]
                total += np.bincount(
                    (global_codes[a + 1 :] + row_starts).ravel(), minlength=len(total)
                )
        for a, total in totals.items():
            yield pa.record_batch({"a": [a], "counts": [total.tobytes()]})

    return count_pairs


def _make_cramers_v_task(fields: list[str], cardinalities: np.ndarray) -> Callable:
    def cramers_v(observed: np.ndarray) -> float | None:
        if min(observed.shape) < 2:
            return None
        proportions = observed / observed.sum()
        expected = np.outer(proportions.sum(axis=1), proportions.sum(axis=0))
        return min(
            1.0,
            np.sqrt(
                ((proportions - expected) ** 2 / expected).sum()
                / (min(observed.shape) - 1)
            ),
        )

    def compute_associations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            a = batch["a"][0].as_py()
            total += sum(
                np.frombuffer(counts.as_buffer(), np.int64)
                for counts in batch["counts"]
            )
        with_nulls = np.split(
            total.reshape(cardinalities[a] + 1, -1),
            np.cumsum(cardinalities[a + 1 : -1] + 1),
            axis=1,
        )
        without_nulls = [table[:-1, :-1] for table in with_nulls]
        observed = [
            table[table.any(axis=1)][:, table.any(axis=0)] for table in without_nulls
        ]
        yield pa.record_batch(
            {
                "field_a": [fields[a]] * len(observed),
                "field_b": fields[a + 1 :],
                "pair_count": [table.sum() for table in observed],
                "values_a": [table.shape[0] for table in observed],
                "values_b": [table.shape[1] for table in observed],
                "cramers_v": pa.array(map(cramers_v, observed), pa.float64()),
            }
        )

    return compute_associations
