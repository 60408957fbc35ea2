"""Find the most and least frequent entries in each column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, row_number, spark_partition_id

LIST_SEPARATOR = ", "


def get_top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Each partition keeps only its local top rows before the shuffle, so no task receives a whole
    group. Spark applies this optimization automatically for small limits; larger limits need an
    explicit per-partition step.
    """
    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_share", spark_partition_id())
        df = _rank_and_limit(
            with_partition_id, [*keys, "_share"], order_by, limit
        ).drop("_share", "place")
    return _rank_and_limit(df, keys, order_by, limit)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(f"place <= {limit}")


def rank_by_frequency(
    frequencies: DataFrame, limit: int, rarest: bool = False
) -> DataFrame:
    """Return the most or least frequent ``(column_id, text, freq)`` rows, breaking ties by ascending text, nulls first."""
    return get_top_rows(
        frequencies, ["column_id"], ["freq" if rarest else desc("freq"), "text"], limit
    )


def filter_top_candidates(
    frequencies: DataFrame, subset: DataFrame, limit: int
) -> DataFrame:
    """Filter ``frequencies`` to entries that could be among a column's ``limit`` most frequent.

    The entry at rank ``limit`` in any ``subset`` of ``frequencies`` is a lower bound for the overall
    top entries. Even a small subset prunes nearly all entries before the sort, without changing the result.
    """
    cutoff_rows = rank_by_frequency(subset, limit).where(f"place = {limit}")
    thresholds = cutoff_rows.selectExpr(
        "column_id", "freq AS bar_freq", "text AS bar_text"
    )
    below_threshold = "freq < bar_freq OR (freq = bar_freq AND text > bar_text)"
    with_thresholds = frequencies.join(broadcast(thresholds), "column_id", "left")
    return with_thresholds.where(f"({below_threshold}) IS NOT TRUE").drop(
        "bar_freq", "bar_text"
    )


def concat_ranked_texts(ranked_df: DataFrame, output_column: str) -> DataFrame:
    """Concatenate each column's values in rank order. A null occupies a rank but is omitted from the output."""
    concatenated = expr(
        f"listagg(text, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY place) AS {output_column}"
    )
    return ranked_df.groupBy("column_id").agg(concatenated)
