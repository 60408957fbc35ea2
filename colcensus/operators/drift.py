"""Measure data drift in columns over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from colcensus.functions import named, pattern_mask
from colcensus.operators.columns import PassthroughColumn, ColumnSet, per_number_type
from colcensus.operators.inference import add_column_kind
from colcensus.operators.ranks import add_running_totals
from colcensus.operators.summary import SIZE_FIELDS, compute_size_statistics
from colcensus.schema import PROFILE_KEY

_CHANGE_CONDITIONS = {
    "added": "old IS NULL",
    "removed": "new IS NULL",
    "kind": "new.kind != old.kind",
    "fewer_rows": "new.rec_count < old.rec_count",
    "fill_rate": "round(abs(new.fill_rate - old.fill_rate), 12) > tolerance",
    "no_longer_unique": "old.cardinality = old.rec_count AND new.cardinality < new.rec_count",
    "longer": "new.max_length > old.max_length",
    "wider_range": "new.numeric_min < old.numeric_min OR new.numeric_max > old.numeric_max",
    "patterns": "new.popular_patterns != old.popular_patterns",
}


def profile_by_period(columns: ColumnSet, period: PassthroughColumn) -> DataFrame:
    """Compute counts, lengths and the most frequent value of each column for each non-empty ``period``."""
    mode_sql = "min(if(text IS NULL, NULL, struct(-freq AS rank, text)))"
    stats_df = columns.reduce_counts(
        lambda counts_df: compute_size_statistics(
            counts_df, ["period", "column_id"], top=mode_sql
        ),
        period=period,
    )
    return columns.label(stats_df).selectExpr(
        "period",
        "table_name",
        "field",
        *SIZE_FIELDS,
        "top.text AS top_value",
        "nvl(-top.rank, 0) AS top_freq",
    )


@per_number_type()
def value_drift(columns: ColumnSet, is_old: Column) -> DataFrame:
    """Compare each column's distribution between the rows where ``is_old`` is true and all other rows.

    Returns both fill rates, the counts of new, lost and kept values, the total variation distance
    and, for numeric types, the Kolmogorov-Smirnov distance. Both periods are read in a single scan.
    """
    is_old = coalesce(is_old, lit(False))
    value_exprs = [
        columns.filled.alias("filled"),
        columns.present.alias("present"),
        columns.numeric_value.alias("num"),
    ]
    period_counts_df = columns.conditional_counts(old=is_old, new=~is_old)
    counts_df = columns.materialize(
        period_counts_df.select("column_id", "old", "new", *value_exprs)
    )

    totals_df = counts_df.groupBy("column_id").agg(
        *named(old_rows="nullif(sum(old), 0)", new_rows="nullif(sum(new), 0)")
    )
    drift_df = (
        counts_df.join(broadcast(totals_df), "column_id")
        .groupBy("column_id")
        .agg(
            *named(
                old_fill_rate="sum(if(filled, old, 0)) / max(old_rows)",
                new_fill_rate="sum(if(filled, new, 0)) / max(new_rows)",
                new_values="count_if(present AND old = 0)",
                lost_values="count_if(present AND new = 0)",
                kept_values="count_if(present AND old > 0 AND new > 0)",
                variation_distance="""
                    sum(abs(double(old) * new_rows - double(new) * old_rows))
                    / (2 * double(max(old_rows)) * max(new_rows))""",
            )
        )
    )
    ks_distance_df = (
        add_running_totals(
            counts_df.where("num IS NOT NULL"), ["column_id"], ["old", "new"]
        )
        .groupBy("column_id")
        .agg(
            *named(
                ks_distance="max(abs(try_divide(cum_old, total_old) - try_divide(cum_new, total_new)))"
            )
        )
    )
    return (
        columns.complete(drift_df, ks_distance_df)
        .fillna(0, ["new_values", "lost_values", "kept_values"])
        .drop("column_id")
    )


def compute_pattern_drift(columns: ColumnSet, is_old: Column) -> DataFrame:
    """Return each pattern's count and share of non-null values per period, with its status (new, gone or kept)."""
    patterns_df = (
        columns.cells(is_old=coalesce(is_old, lit(False)))
        .where(columns.present)
        .groupBy("column_id", pattern_mask("text").alias("pattern"))
        .agg(*named(old_freq="count_if(is_old)", new_freq="count_if(NOT is_old)"))
    )
    totals_df = patterns_df.groupBy("column_id").agg(
        *named(old_rows="sum(old_freq)", new_rows="sum(new_freq)")
    )
    return patterns_df.join(
        broadcast(columns.label(totals_df)), "column_id"
    ).selectExpr(
        "table_name",
        "field",
        "pattern",
        "CASE 0 WHEN old_freq THEN 'new' WHEN new_freq THEN 'gone' ELSE 'kept' END AS status",
        "old_freq",
        "new_freq",
        "try_divide(old_freq, old_rows) AS old_share",
        "try_divide(new_freq, new_rows) AS new_share",
    )


def diff_profile_versions(
    history_df: DataFrame,
    old_version: str,
    new_version: str,
    fill_tolerance: float = 0.01,
) -> DataFrame:
    """Report per-column changes between two versions of a stored profile, without reading the source tables."""

    def select_version(version: str, alias: str) -> DataFrame:
        profile_df = add_column_kind(history_df.where(col("ver") == version))
        return profile_df.selectExpr(*PROFILE_KEY, f"struct(*) AS {alias}")

    joined_df = select_version(old_version, "old").join(
        select_version(new_version, "new"), list(PROFILE_KEY), "full"
    )
    changes_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _CHANGE_CONDITIONS.items()
    )
    return joined_df.withColumn("tolerance", lit(fill_tolerance)).selectExpr(
        *PROFILE_KEY,
        f"concat_ws(',', {changes_sql}) AS changes",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("kind", "rec_count", "fill_rate")
            for side in ("old", "new")
        ),
    )
