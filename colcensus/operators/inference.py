"""Type inference: classify columns as numeric, timestamp or other based on their values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, when

from colcensus.functions import (
    as_timestamp,
    column_named,
    first_column,
    is_filled,
    looks_numeric,
    named,
)
from colcensus.functions.numbers import normalize_number
from colcensus.operators.columns import PassthroughColumn, ColumnSet
from colcensus.operators.summary import (
    COUNT_FIELDS,
    TYPE_COUNT_AGGREGATES,
    SIZE_FIELDS,
    compute_size_statistics,
    value_summary,
)

_CELL_COUNT_AGGREGATES = {
    "rec_count": "count(1)",
    "fill_count": "count_if(filled)",
    "numeric_count": "count(num)",
    "timestamp_count": "count(ts)",
    "loose_timestamp_count": "count(loose_ts)",
}
_INTEGER_PART_SQL = "substring_index(text, '.', 1)"
_DIGIT_COUNT_AGGREGATES = {
    "whole_digits": f"max(if(num IS NULL, 0, octet_length(trim(LEADING '+-0' FROM {_INTEGER_PART_SQL}))))",
    "decimals": f"max(if(num IS NULL, 0, greatest(octet_length(text) - octet_length({_INTEGER_PART_SQL}) - 1, 0)))",
}


def add_column_kind(profile: DataFrame) -> DataFrame:
    """Add each column's ``kind`` to a profile: ``numeric``, ``timestamp`` or ``other``."""
    return profile.withColumn("kind", _infer_kind("1", "is_numeric", "is_timestamp"))


def profile_column_kinds(columns: ColumnSet) -> DataFrame:
    """Compute the single-pass part of a profile: each column's kind, counts and lengths."""
    stats = compute_size_statistics(value_summary(columns), **TYPE_COUNT_AGGREGATES)
    kind = _infer_kind("rec_count", "numeric_count", "timestamp_count").alias("kind")
    return (
        columns.complete(stats)
        .fillna(0, COUNT_FIELDS)
        .select("table_name", "field", kind, *SIZE_FIELDS)
    )


def column_kinds(columns: ColumnSet) -> DataFrame:
    """Return each column's strict and lenient kind with the supporting counts, without shuffling values."""
    kind_exprs = {
        "strict_kind": _infer_kind("rec_count", "numeric_count", "timestamp_count"),
        "lenient_kind": _infer_kind(
            "fill_count", "numeric_count", "loose_timestamp_count"
        ),
    }
    counts = columns.complete(_count_value_formats(columns)).fillna(
        0, list(_CELL_COUNT_AGGREGATES)
    )
    return counts.withColumns(kind_exprs).drop("column_id")


def recommend_types(columns: ColumnSet) -> DataFrame:
    """Recommend the narrowest SQL type that fits each column's non-empty values, for use in table DDL.

    Numbers with leading zeros are treated as codes and stay text. Columns with no values get a null
    type. ``is_required`` means that no row is null or empty. Values are not shuffled.
    """
    stats = _count_value_formats(
        columns,
        **_DIGIT_COUNT_AGGREGATES,
        padded="bool_or(num IS NOT NULL AND text RLIKE '^[-+]?0[0-9]')",
        reach="max(greatest(num, -num - 1))",
        has_clock="bool_or(loose_ts != CAST(date(loose_ts) AS timestamp_ntz))",
        shortest="min(nullif(length(text), 0))",
        longest="max(length(text))",
    )
    is_number = (
        "numeric_count = fill_count AND NOT padded AND whole_digits + decimals <= 38"
    )
    sql_type = f"""CASE
        WHEN fill_count = 0 THEN NULL
        WHEN {is_number} THEN CASE
            WHEN decimals > 0 OR whole_digits > 18 THEN printf('decimal(%d,%d)', whole_digits + decimals, decimals)
            WHEN reach < {2**7} THEN 'tinyint' WHEN reach < {2**15} THEN 'smallint' WHEN reach < {2**31} THEN 'int'
            ELSE 'bigint' END
        WHEN loose_timestamp_count = fill_count THEN if(has_clock, 'timestamp', 'date')
        ELSE printf('%s(%d)', if(shortest = longest, 'char', 'varchar'), longest) END"""
    profile = columns.complete(stats).fillna(0, ["rec_count", "fill_count"])
    recommendations = named(
        sql_type=sql_type, is_required="fill_count = rec_count AND rec_count > 0"
    )
    return profile.select("table_name", "field", "fill_count", *recommendations)


def find_nonconforming_values(
    columns: ColumnSet, row_id: PassthroughColumn = first_column
) -> DataFrame:
    """Find the values that fail to parse in columns where most rows are numbers or timestamps."""
    majority_flags = _count_value_formats(columns).selectExpr(
        "column_id",
        "numeric_count * 2 > rec_count AS numeric",
        "timestamp_count * 2 > rec_count AS timestamp",
    )
    candidate_rows = majority_flags.where("numeric OR timestamp").collect()
    numeric_ids = [row.column_id for row in candidate_rows if row.numeric]
    candidate_ids = {row.column_id for row in candidate_rows}

    candidates = columns.where(lambda column: column.id in candidate_ids)
    expects_number = col("column_id").isin(numeric_ids)
    is_invalid = when(expects_number, candidates.number.isNull()).otherwise(
        candidates.timestamp().isNull()
    )
    invalid_df = (
        candidates.cells(row_id=row_id)
        .where(is_invalid)
        .groupBy("column_id", expr("text AS value_text"))
        .agg(*named(freq="count(1)", first_id="min(row_id)"))
    )
    likely_kind = (
        when(expects_number, "numeric").otherwise("timestamp").alias("likely_kind")
    )
    return candidates.label(invalid_df).select(
        "table_name", "field", likely_kind, "value_text", "freq", "first_id"
    )


@dataclass(frozen=True)
class InferredType:
    """The kind of a string column and the narrowest SQL type that fits all its well-formed values.

    Numbers that exceed the maximum decimal precision stay ``string``, normalized to a canonical form.
    """

    kind: str
    sql_type: str

    def misfit(self, text: Column) -> Column:
        """Return whether a value is non-empty but does not match this kind's format."""
        if self.kind == "other":
            return lit(False)
        return is_filled(text) & (
            ~looks_numeric(text)
            if self.kind == "numeric"
            else as_timestamp(text).isNull()
        )

    def convert(self, text: Column) -> Column:
        """Convert a conforming value to this type. Empty strings become null."""
        if self.sql_type == "string":
            return when(is_filled(text), normalize_number(text))
        return text.try_cast(self.sql_type)


def infer_types(df: DataFrame, min_share: float = 0.95) -> dict[str, InferredType]:
    """Infer each string column's type from the format matched by at least ``min_share`` of its non-empty values."""
    if not 0.5 < min_share <= 1:
        raise ValueError("min_share must be above 0.5 and at most 1")
    columns = ColumnSet.of({"table": df}).strings()
    counts = _count_value_formats(columns, **_DIGIT_COUNT_AGGREGATES).drop(
        "loose_timestamp_count"
    )
    counts_by_id = {
        row.column_id: row for row in counts.where("fill_count > 0").collect()
    }

    types = {}
    for column in columns:
        types[column.name] = InferredType("other", "string")
        if row := counts_by_id.get(column.id):
            min_count = Fraction(str(min_share)) * row.fill_count
            if row.numeric_count >= min_count:
                types[column.name] = InferredType(
                    "numeric", _choose_numeric_type(row.whole_digits, row.decimals)
                )
            elif row.timestamp_count >= min_count:
                types[column.name] = InferredType("timestamp", "timestamp_ntz")
    return types


def get_mismatched_columns(types: Mapping[str, InferredType]) -> Column:
    """Return a per-row array of the column names whose values do not match the inferred type."""
    names = [
        when(inferred.misfit(column_named(name)), name)
        for name, inferred in types.items()
    ]
    return array_compact(array(*names).cast("array<string>"))


def convert_columns(df: DataFrame, types: Mapping[str, InferredType]) -> DataFrame:
    """Cast the numeric and timestamp columns of conforming rows. Empty strings become null."""
    target_types = {
        name: inferred for name, inferred in types.items() if inferred.kind != "other"
    }
    return df.withColumns(
        {name: target_types[name].convert(column_named(name)) for name in target_types}
    )


def _choose_numeric_type(integer_digits: int, scale: int) -> str:
    if scale == 0 and integer_digits <= 18:
        return "bigint"
    return (
        f"decimal({integer_digits + scale},{scale})"
        if integer_digits + scale <= 38
        else "string"
    )


def _count_value_formats(columns: ColumnSet, **extra_aggs: str) -> DataFrame:
    exprs = {
        "filled": columns.filled,
        "num": columns.number,
        "ts": columns.timestamp(),
        "loose_ts": columns.timestamp(lenient=True),
    }
    return (
        columns.cells()
        .withColumns(exprs)
        .groupBy("column_id")
        .agg(*named(**_CELL_COUNT_AGGREGATES, **extra_aggs))
    )


def _infer_kind(total_sql: str, numeric_sql: str, timestamp_sql: str) -> Column:
    return expr(
        f"CASE {total_sql} WHEN 0 THEN 'other' WHEN {numeric_sql} THEN 'numeric' "
        f"WHEN {timestamp_sql} THEN 'timestamp' ELSE 'other' END"
    )
