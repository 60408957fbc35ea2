"""Detect rows whose values have an unusual format."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from colcensus.functions import first_column, named, pattern_mask
from colcensus.operators.columns import PassthroughColumn, ColumnSet
from colcensus.operators.frames import create_local_table, lookup_join
from colcensus.workspace import materialize

_PATTERN_KEY = ["column_id", "pattern"]


def find_rare_pattern_rows(
    columns: ColumnSet,
    row_id: PassthroughColumn = first_column,
    max_share: float = 0.02,
) -> DataFrame:
    """Return non-empty cells whose pattern covers less than ``max_share`` of their column's non-empty cells."""
    cells = _with_patterns(columns, row_id).where(columns.filled)
    rare_patterns = _count_patterns(cells).where(
        f"pattern_freq < {Decimal(str(max_share)):f} * cell_count"
    )
    flagged_cells = lookup_join(
        cells, materialize(rare_patterns.drop("cell_count")), _PATTERN_KEY, "inner"
    )
    return columns.label(flagged_cells).selectExpr(
        "table_name", "field", "row_id", "text AS value_text", "pattern", "pattern_freq"
    )


def unusual_row_scores(
    columns: ColumnSet, row_id: PassthroughColumn = first_column
) -> DataFrame:
    """Score each row of a single table by pattern rarity and report the field with the rarest pattern.

    Each cell contributes the negative natural log of its pattern's relative frequency in the column.
    ``row_id`` must be unique. A row's cells stay in the same partition, so partial aggregation
    reduces them to one record before the shuffle.
    """
    if len({column.table for column in columns}) > 1:
        raise ValueError("rows are scored within one table")
    sorted_columns = sorted(columns, key=lambda column: column.name)
    num_columns = max(len(sorted_columns), 1)
    positions = create_local_table(
        columns.spark,
        [(c.id, i) for i, c in enumerate(sorted_columns)],
        "column_id int, place int",
    )

    cells = _with_patterns(columns, row_id)
    # Pack the frequency and column name order into one integer so that min() finds the rarest field.
    pattern_scores = (
        _count_patterns(cells)
        .join(broadcast(positions), "column_id")
        .withColumn("rarity", expr(f"pattern_freq * {num_columns} + place"))
        .selectExpr(
            *_PATTERN_KEY, "rarity", "ln(cell_count / pattern_freq) AS surprise"
        )
    )
    cells_by_row = lookup_join(
        cells, materialize(pattern_scores), _PATTERN_KEY, "inner"
    ).groupBy("row_id")
    column_names = lit([column.name for column in sorted_columns]).cast("array<string>")
    return cells_by_row.agg(*named(score="sum(surprise)", rarity="min(rarity)")).select(
        "row_id",
        "score",
        column_names[expr(f"int(rarity % {num_columns})")].alias("rarest_field"),
        expr(f"rarity div {num_columns} AS rarest_freq"),
    )


def _with_patterns(columns: ColumnSet, row_id: PassthroughColumn) -> DataFrame:
    return columns.cells(row_id=row_id).withColumn("pattern", pattern_mask("text"))


def _count_patterns(cells: DataFrame) -> DataFrame:
    pattern_counts = cells.groupBy(*_PATTERN_KEY).agg(*named(pattern_freq="count(1)"))
    column_totals = pattern_counts.groupBy("column_id").agg(
        *named(cell_count="sum(pattern_freq)")
    )
    return pattern_counts.join(broadcast(column_totals), "column_id")
