"""Pairwise Pearson correlation of numeric columns, for tables of any width."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from colcensus.functions import named
from colcensus.functions.names import quoted
from colcensus.operators.columns import Tables
from colcensus.operators.frames import create_local_table, union_all
from colcensus.operators.parallelism import limit_task_count

_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, ss_a double, ss_b double, ss_ab double"


def compute_correlations(tables: Tables, precision: int = 6) -> DataFrame:
    """Compute the row count and correlation of each numeric column pair, over rows where both are finite.

    A table with hundreds of columns has tens of thousands of pairs, too many for one aggregate
    expression each. Instead, each task computes the moments of all pairs with a few matrix
    products per Arrow batch, and Spark merges the partial results, one row per task and pair.
    """
    return union_all(
        _compute_table_correlations(name, df, precision) for name, df in tables.items()
    )


def _compute_table_correlations(
    table_name: str, df: DataFrame, precision: int
) -> DataFrame:
    fields = sorted(
        (f for f in df.schema if isinstance(f.dataType, NumericType)),
        key=lambda f: f.name,
    )
    name_rows = [(table_name, [field.name for field in fields])]
    pairs_df = (
        create_local_table(
            df.sparkSession, name_rows, "table_name string, names array<string>"
        )
        .selectExpr("*", "posexplode(names) AS (a, field_a)")
        .selectExpr("table_name", "a", "field_a", "posexplode(names) AS (b, field_b)")
        .where("a < b")
    )
    partials_df = limit_task_count(_shift_by_minimum(df, fields)).mapInArrow(
        _make_pair_moments_task(len(fields)), _MOMENTS_SCHEMA
    )
    pair_window = "OVER (PARTITION BY a, b)"
    mean_offsets = named(
        off_a=f"mean_a - sum(n * mean_a) {pair_window} / sum(n) {pair_window}",
        off_b=f"mean_b - sum(n * mean_b) {pair_window} / sum(n) {pair_window}",
    )
    moments_df = (
        partials_df.select("*", *mean_offsets)
        .groupBy("a", "b")
        .agg(
            *named(
                pair_count="sum(bigint(n))",
                varies_a="max(ss_a) > 0 OR min(mean_a) < max(mean_a)",
                varies_b="max(ss_b) > 0 OR min(mean_b) < max(mean_b)",
                ss_a="sum(ss_a + n * off_a * off_a)",
                ss_b="sum(ss_b + n * off_b * off_b)",
                ss_ab="sum(ss_ab + n * off_a * off_b)",
            )
        )
    )
    clamped_r_sql = "greatest(-1, least(1, try_divide(ss_ab, sqrt(ss_a) * sqrt(ss_b))))"
    return pairs_df.join(moments_df, ["a", "b"], "left").selectExpr(
        "table_name",
        "field_a",
        "field_b",
        "nvl(pair_count, 0) AS pair_count",
        f"if(varies_a AND varies_b, round({clamped_r_sql}, {precision}), NULL) AS pearson_r",
    )


def _shift_by_minimum(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast columns to double, first subtracting the minimum from longs and decimals to preserve precision."""
    if not fields:
        return df.selectExpr("0D AS c0").limit(0)
    names = [f"c{position}" for position in range(len(fields))]
    numeric_df = df.select(*(quoted(field.name) for field in fields)).toDF(*names)
    exact_cols = [
        name
        for name, field in zip(names, fields)
        if isinstance(field.dataType, (LongType, DecimalType))
    ]
    minimums = (
        numeric_df.selectExpr(
            *(f"string(min({name})) AS {name}" for name in exact_cols)
        )
        .first()
        .asDict()
        if exact_cols
        else {}
    )
    shifted_exprs = (
        (
            f"double({name} - ({minimums[name]}BD))"
            if minimums.get(name)
            else f"double({name})"
        )
        for name in names
    )
    return numeric_df.selectExpr(*shifted_exprs).toDF(*names)


def _make_pair_moments_task(
    num_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that reduces numeric batches to one row of moments per column pair.

    Matrix entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also finite.
    The helpers are nested so that executors do not need this package installed.
    """

    def compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
        is_finite = np.isfinite(values)
        weights = is_finite.astype(float)
        column_means = (
            np.where(is_finite, values, 0).sum(axis=1)
            / np.maximum(weights.sum(axis=1), 1)
        )[:, None]
        centred = np.where(is_finite, values - column_means, 0)
        n = weights @ weights.T
        sums = centred @ weights.T
        raw_sum_squares = centred**2 @ weights.T

        mean_offset = sums / np.maximum(n, 1)
        mean = column_means + mean_offset
        sum_squares = raw_sum_squares - sums * mean_offset
        sum_products = centred @ centred.T - sums * mean_offset.T
        # The subtraction suffers catastrophic cancellation when variance is near zero, so recompute those pairs.
        for a, b in zip(
            *np.nonzero(
                (n > 0) & (raw_sum_squares > 0) & (sum_squares < 1e-6 * raw_sum_squares)
            )
        ):
            x, y = (values[column, is_finite[a] & is_finite[b]] for column in (a, b))
            dx, dy = x - x[0], y - y[0]
            mean[a, b] = x[0] + dx.mean()
            dx -= dx.mean()
            sum_squares[a, b] = dx @ dx
            sum_products[a, b] = sum_products[b, a] = dx @ (dy - dy.mean())
        return n, mean, sum_squares, sum_products

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, mean, sum_squares, sum_products = np.zeros((4, num_columns, num_columns))
        for batch in batches:
            batch_n, batch_mean, batch_sum_squares, batch_sum_products = (
                compute_batch_moments(
                    np.array(
                        [
                            column.to_numpy(zero_copy_only=False)
                            for column in batch.columns
                        ]
                    )
                )
            )
            delta = batch_mean - mean
            batch_weight = batch_n / np.maximum(n + batch_n, 1)
            sum_squares += batch_sum_squares + delta * delta * n * batch_weight
            sum_products += batch_sum_products + delta * delta.T * n * batch_weight
            mean += delta * batch_weight
            n += batch_n
        a, b = np.nonzero(np.triu(n, 1))
        yield pa.record_batch(
            {
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": n[a, b],
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "ss_a": sum_squares[a, b],
                "ss_b": sum_squares[b, a],
                "ss_ab": sum_products[a, b],
            }
        )

    return compute_partition_moments
