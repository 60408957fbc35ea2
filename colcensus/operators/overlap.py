"""Value overlap between columns: candidate join keys and shared value domains."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from colcensus.functions import named
from colcensus.operators.columns import ColumnSet
from colcensus.workspace import materialize


def count_shared_values(columns: ColumnSet) -> DataFrame:
    """Return ``(column_id, other_id, shared_values, cardinality, other_cardinality)`` over non-empty values.

    Avoids a self-join on values. One aggregation builds a bitmask of the columns containing each
    distinct value, a second counts the values per bitmask, and only those few bitmasks are
    exploded into column pairs.
    """
    column_ids = [column.id for column in columns]
    mask_exprs = {
        f"word_{word_index}": f"bit_or(if(column_id div 64 = {word_index}, shiftleft(1L, column_id % 64), 0L))"
        for word_index in range(max(column_ids, default=0) // 64 + 1)
    }
    decode_mask_sql = (
        f"filter(CAST(array({', '.join(map(str, column_ids))}) AS array<int>), "
        f"id -> bit_get(array({', '.join(mask_exprs)})[int(id div 64)], id % 64) = 1) AS holders"
    )
    mask_counts = (
        columns.cells()
        .where(columns.filled)
        .groupBy("text")
        .agg(*named(**mask_exprs))
        .groupBy(*mask_exprs)
        .count()
    )
    # With a plain explode, Spark would infer a non-empty array filter and push it down to every distinct value.
    pair_counts = columns.materialize(
        mask_counts.selectExpr("count", decode_mask_sql)
        .selectExpr("count", "holders", "explode_outer(holders) AS column_id")
        .selectExpr("count", "column_id", "explode_outer(holders) AS other_id")
        .groupBy("column_id", "other_id")
        .agg(*named(shared_values="sum(count)"))
    )
    self_pairs = pair_counts.where("column_id = other_id")
    return (
        pair_counts.where("column_id != other_id")
        .join(
            broadcast(
                self_pairs.selectExpr("column_id", "shared_values AS cardinality")
            ),
            "column_id",
        )
        .join(
            broadcast(
                self_pairs.selectExpr("other_id", "shared_values AS other_cardinality")
            ),
            "other_id",
        )
    )


def compute_column_overlap(columns: ColumnSet) -> DataFrame:
    """Return overlap metrics for each ordered pair of columns from different tables that share a value.

    A ``containment`` near 1 indicates a likely foreign key when the other column is unique.
    """
    other_columns = columns.labels.join(columns.row_counts(), "table_name").selectExpr(
        "column_id AS other_id",
        "table_name AS other_table",
        "field AS other_field",
        "rec_count AS other_rows",
    )
    pairs = columns.label(count_shared_values(columns)).join(
        broadcast(other_columns), "other_id"
    )
    return pairs.where("table_name != other_table").selectExpr(
        "table_name",
        "field",
        "other_table",
        "other_field",
        "cardinality",
        "other_cardinality",
        "shared_values",
        "shared_values / cardinality AS containment",
        "other_cardinality = other_rows AS other_is_unique",
    )


def find_value_domains(columns: ColumnSet, min_jaccard: float = 0.5) -> DataFrame:
    """Group columns into connected components, linking pairs with a Jaccard index of at least ``min_jaccard``."""
    union_size_sql = "(cardinality + other_cardinality - shared_values)"
    edges = count_shared_values(columns).where(
        f"shared_values >= {Decimal(str(min_jaccard)):f} * {union_size_sql}"
    )
    edges = materialize(edges.select("column_id", "other_id"))
    degrees = edges.groupBy("column_id").agg(*named(link_count="count(1)"))
    window_sql = "OVER (PARTITION BY nvl(component, column_id))"
    return (
        columns.complete(_find_connected_components(edges), degrees)
        .selectExpr("*", "concat(table_name, '.', field) AS column_ref")
        .selectExpr(
            "column_ref",
            f"min(column_ref) {window_sql} AS group_name",
            f"count(1) {window_sql} AS group_size",
            "nvl(link_count, 0) AS link_count",
        )
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked column with the smallest reachable id. ``edges`` must include both directions.

    Each iteration propagates a neighbor's smaller label to the column and to its parent (the column
    its label refers to), then applies one step of pointer jumping so that long chains converge quickly.
    """
    labels = materialize(
        edges.groupBy("column_id").agg(
            *named(component="least(column_id, min(other_id))")
        )
    )
    while True:
        label_lookup = broadcast(labels.toDF("other_id", "offer"))
        updates = (
            edges.join(broadcast(labels), "column_id")
            .join(label_lookup, "other_id")
            .where("offer < component")
        )
        if updates.isEmpty():
            return labels
        candidate_labels = updates.selectExpr(
            "explode(array(column_id, component))", "offer"
        ).union(labels)
        parent_labels = candidate_labels.toDF("column_id", "other_id").join(
            label_lookup, "other_id"
        )
        labels = materialize(
            parent_labels.groupBy("column_id").agg(*named(component="min(offer)"))
        )
