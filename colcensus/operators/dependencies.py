"""Detect exact and approximate functional dependencies between the columns of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from colcensus.functions import named
from colcensus.operators.columns import ColumnSet
from colcensus.operators.frames import lookup_join
from colcensus.workspace import materialize


def find_functional_dependencies(columns: ColumnSet) -> DataFrame:
    """Measure how well the first column determines the second, for each ordered column pair in a table.

    ``violating_rows`` is the minimum number of rows to delete for the dependency to hold. Null
    is treated as a regular value.

    The count starts from the worst case, where each determinant value keeps only one row, and
    subtracts the rows retained because they agree on both columns. A unique value cannot match
    another row, so only repeated values are paired, encoded as integers. This makes key and
    free-text columns very cheap to process.
    """
    encoded_df = columns.counts().selectExpr(
        "column_id", "text", "freq", "monotonically_increasing_id() AS code"
    )
    counts_df = columns.materialize(encoded_df)
    group_stats_df = counts_df.groupBy("column_id").agg(
        *named(
            group_count="count(1)",
            repeated_groups="count_if(freq > 1)",
            surplus_rows="sum(freq - 1)",
        )
    )
    determinants_df = columns.complete(group_stats_df).withColumnRenamed(
        "field", "determinant"
    )
    dependents_df = columns.labels.selectExpr(
        "table_name", "column_id AS dependent_id", "field AS dependent"
    )
    pairs_df = determinants_df.join(broadcast(dependents_df), "table_name").where(
        "column_id != dependent_id"
    )
    return (
        pairs_df.join(
            _compute_pair_agreement(columns, counts_df.where("freq > 1")),
            ["column_id", "dependent_id"],
            "left",
        )
        .fillna(0)
        .selectExpr(
            "table_name",
            "determinant",
            "dependent",
            "group_count",
            "repeated_groups - unanimous_groups AS conflicting_groups",
            "surplus_rows - agreeing_rows AS violating_rows",
            "surplus_rows = agreeing_rows AS holds",
        )
    )


def _compute_pair_agreement(
    columns: ColumnSet, repeated_values_df: DataFrame
) -> DataFrame:
    """Count consistent groups and rows for each ordered column pair.

    ``unanimous_groups`` counts repeated determinant values that map to a single dependent value.
    ``agreeing_rows`` counts the rows, beyond the first, with their group's most frequent dependent value.
    """
    # Materialize the row ids: a retried task may read its rows in a different order and assign different ids.
    indexed_df = columns.cells(row_id=monotonically_increasing_id()).select(
        "row_id", "column_id", "text"
    )
    cells_df = columns.label(materialize(indexed_df))
    encoded_rows_df = (
        lookup_join(cells_df, repeated_values_df, ["column_id", "text"], "inner")
        .groupBy("table_name", "row_id")
        .agg(*named(cells="collect_list(struct(column_id, code, freq))"))
    )
    cooccurrences_df = (
        encoded_rows_df.selectExpr("cells", "inline(cells) AS (a, a_code, a_freq)")
        .selectExpr("a", "a_code", "a_freq", "inline(cells) AS (b, b_code, b_freq)")
        .where("a < b")
        .groupBy("a", "a_code", "a_freq", "b", "b_code", "b_freq")
        .count()
        .where("count > 1")
    )
    both_directions_sql = "stack(2, a, b, a_code, a_freq, b, a, b_code, b_freq) AS (column_id, dependent_id, code, freq)"
    return (
        cooccurrences_df.selectExpr("count", both_directions_sql)
        .groupBy("column_id", "dependent_id", "code", "freq")
        .agg(*named(majority="max(count)"))
        .groupBy("column_id", "dependent_id")
        .agg(
            *named(
                unanimous_groups="count_if(majority = freq)",
                agreeing_rows="sum(majority - 1)",
            )
        )
    )
