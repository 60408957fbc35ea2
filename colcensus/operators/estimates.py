"""Approximate profiling with sketches and samples. Sketches shuffle a bounded summary per task and column."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    shiftrightunsigned,
    xxhash64,
)

from colcensus.functions import named, rounded_ratio
from colcensus.operators.columns import PassthroughColumn, ColumnSet, per_number_type
from colcensus.operators.measures import count_numeric_values
from colcensus.operators.parallelism import limit_task_count
from colcensus.operators.ranks import compute_percentiles
from colcensus.schema import QUARTILES
from colcensus.session import session_settings
from colcensus.workspace import materialize

_SKETCH_AGGREGATES = {
    "rec_count": "count(1)",
    "present_count": "count({value})",
    # 2^14 registers: at most 8 KB, with a relative standard error of 0.8%.
    "sketch": "hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), 14)",
}
# Clamp the estimate so it is 0 only when there are no non-null values and never exceeds their count.
_CARDINALITY_ESTIMATE_SQL = (
    "least(greatest(hll_sketch_estimate(sketch), 1), present_count)"
)


def keep_sketches_in_memory(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task hold sketches for 1,024 groups before falling back to sort-based aggregation."""
    return session_settings(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"}
    )


def approximate_profile(columns: ColumnSet, precision: int = 4) -> DataFrame:
    """Compute exact counts and lengths plus approximate cardinality in a single scan."""
    length_aggregates = {
        "fill_count": "count_if({byte_length} > 0)",
        "min_length": "min({byte_length})",
        "max_length": "max({byte_length})",
        "total_length": "sum({byte_length})",
    }
    sketches = columns.aggregated(_SKETCH_AGGREGATES | length_aggregates)
    profile = columns.complete(
        sketches.withColumn("approx_cardinality", expr(_CARDINALITY_ESTIMATE_SQL))
    )
    return profile.fillna(0, ["rec_count", "fill_count", "approx_cardinality"]).select(
        "table_name",
        "field",
        "rec_count",
        "fill_count",
        "min_length",
        "max_length",
        rounded_ratio("total_length", "present_count", precision).alias("ave_length"),
        "approx_cardinality",
    )


def approximate_quartiles(columns: ColumnSet, rank_error: float = 0.001) -> DataFrame:
    """Compute each column's exact min and max, and quartiles with a relative rank error of at most ``rank_error``."""
    # Request a quarter of the allowed error to leave headroom for merging sketches.
    quartiles_sql = (
        f"percentile_approx(num, array(0.25, 0.5, 0.75), {round(4 / rank_error)})"
    )
    stats = (
        limit_task_count(columns.cells().withColumn("num", columns.number))
        .groupBy("column_id")
        .agg(
            *named(
                value_count="count(num)",
                numeric_min="min(num)",
                numeric_max="max(num)",
                quartiles=quartiles_sql,
            )
        )
    )
    return columns.complete(stats).selectExpr(
        "table_name",
        "field",
        "nvl(value_count, 0) AS value_count",
        "numeric_min",
        "numeric_max",
        *(
            f"quartiles[{position}] AS {name}"
            for position, name in enumerate(QUARTILES)
        ),
    )


def approximate_modes(columns: ColumnSet, min_share: float = 0.01) -> DataFrame:
    """Return every value found in at least ``min_share`` of its table's rows, and none below half that share.

    The frequent-items sketch uses ``20 / min_share`` counters, keeping the error under 14% of ``min_share``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    top_k = f"approx_top_k(text, {round(2 / min_share) + 1}, {round(20 / min_share)})"
    sketches = (
        limit_task_count(columns.cells())
        .groupBy("column_id")
        .agg(*named(rec_count="count(1)", leaders=top_k))
    )
    return (
        columns.label(sketches)
        .selectExpr(
            "table_name",
            "field",
            "rec_count",
            "inline(leaders) AS (value_text, approx_freq)",
        )
        .where(
            f"value_text IS NOT NULL AND approx_freq >= {0.75 * min_share} * rec_count"
        )
        .select("table_name", "field", "value_text", "rec_count", "approx_freq")
    )


def build_cardinality_sketches(
    columns: ColumnSet, period: PassthroughColumn
) -> DataFrame:
    """Build a mergeable HLL sketch per ``period`` and column for :func:`roll_up_cardinality`."""
    sketches = columns.aggregated(_SKETCH_AGGREGATES, period=period)
    return columns.label(sketches).select(
        "period", "table_name", "field", "rec_count", "present_count", "sketch"
    )


def roll_up_cardinality(sketches: DataFrame, *spans: Column) -> DataFrame:
    """Estimate cardinality by merging stored sketches. Each of ``spans`` maps a ``period`` to a label."""
    return (
        sketches.withColumn("time_span", explode(array(*spans)))
        .groupBy("time_span", "table_name", "field")
        .agg(
            *named(
                rec_count="sum(rec_count)",
                present_count="sum(present_count)",
                sketch="hll_union_agg(sketch)",
            )
        )
        .selectExpr(
            "time_span",
            "table_name",
            "field",
            "rec_count",
            f"{_CARDINALITY_ESTIMATE_SQL} AS approx_cardinality",
        )
    )


def approximate_similarity(columns: ColumnSet) -> DataFrame:
    """Estimate the Jaccard index of the non-empty values of each column pair, skipping empty columns.

    Each column is reduced to a theta sketch of its 4,096 smallest value hashes, so the result is exact
    for small sets and has a standard error under 0.01 for large ones.
    """
    sketch = "theta_sketch_agg(xxhash64(text))"
    per_column = (
        limit_task_count(columns.cells().where(columns.filled))
        .groupBy("column_id")
        .agg(*named(sketch=sketch))
    )
    sketches = materialize(
        columns.label(per_column).selectExpr(
            "column_id", "concat(table_name, '.', field) AS name", "sketch"
        )
    )
    higher_ids = F.filter(
        lit(columns.ids).cast("array<int>"),
        lambda other_id: other_id > col("column_id"),
    )
    other_sketches = sketches.toDF("other_id", "other_name", "other_sketch")
    pairs = sketches.withColumn("other_id", explode(higher_ids)).join(
        other_sketches, "other_id"
    )
    # Estimate the intersection on the union's sample so the ratio never exceeds 1 and is exactly 1 for equal sets.
    intersection_sql = (
        "theta_intersection(either, theta_intersection(sketch, other_sketch))"
    )
    return pairs.selectExpr(
        "*", "theta_union(sketch, other_sketch) AS either"
    ).selectExpr(
        "least(name, other_name) AS column_a",
        "greatest(name, other_name) AS column_b",
        f"theta_sketch_estimate({intersection_sql}) / theta_sketch_estimate(either) AS approx_jaccard",
    )


def repeatable_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return a Bernoulli sample that includes each row with probability ``fraction``.

    Parquet rows are sampled by file path and row index, so the result is independent of cluster
    size and file splits. For other sources it is reproducible only with the same partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    try:
        metadata = df.metadataColumn("_metadata")
        relative_path = regexp_extract(
            metadata["file_path"], "((?:/[^/]*=[^/]*)*/[^/]*)$", 1
        )
        row_hash = shiftrightunsigned(
            xxhash64(lit(seed), relative_path, metadata["row_index"]), 11
        )
        return df.where(row_hash < int(fraction * 2**53))
    except AnalysisException:
        return df.sample(fraction=float(fraction), seed=seed)


def sampled_profile(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Estimate fill rates and medians from a single sample, and report the exact row count."""
    columns = ColumnSet.of(
        {"sample": materialize(repeatable_sample(df, fraction, seed))}
    )
    fill_counts = (
        columns.cells()
        .withColumn("filled", columns.filled)
        .groupBy("column_id")
        .agg(*named(sample_rows="count(1)", sample_filled="count_if(filled)"))
    )
    return columns.complete(
        fill_counts, _compute_medians(columns.numbers())
    ).selectExpr(
        "field",
        f"{df.count()}L AS rec_count",
        "nvl(sample_rows, 0) AS sample_rows",
        "nvl(sample_filled, 0) AS sample_filled",
        "sample_filled / sample_rows AS fill_rate",
        "numeric_median",
    )


@per_number_type()
def _compute_medians(columns: ColumnSet) -> DataFrame:
    medians = compute_percentiles(count_numeric_values(columns), {"median": 50})
    return medians.selectExpr("column_id", "double(median) AS numeric_median")
