"""Profiling of nested data: struct fields, array elements and JSON keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from colcensus.functions import column_named, is_filled, named
from colcensus.operators.columns import ColumnSet, Tables, per_number_type

_CONTAINER_TYPES = (StructType, ArrayType, MapType)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPE_SQL = """
    CASE WHEN key IS NULL THEN value WHEN value IS NULL THEN 'null' ELSE
        CASE left(value, 1) WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END
    END
"""


def extract_leaf_columns(tables: Tables) -> ColumnSet:
    """Extract the leaf fields of all nested columns as separate columns, based on the table schemas.

    Leaves are named by path, e.g. ``specs.audio.codec``, ``features[]`` and ``prices[].value``. A struct
    leaf has one value per row, and an array or map leaf has one per element.
    """
    leaf_tables = []
    for table_name, df in tables.items():
        nested_cols = [
            column_named(field.name)
            for field in df.schema
            if isinstance(field.dataType, _CONTAINER_TYPES)
        ]
        leaf_tables += [
            (table_name, flat_df) for flat_df in _flatten(df.select(*nested_cols))
        ]
    return ColumnSet.of(leaf_tables)


def _flatten(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a flat DataFrame of the leaves at this level, then recursively explode each array or map."""
    fields = []
    for field in df.schema:
        fields += _members(column_named(field.name), field.name, field.dataType)
    yield df.select(
        *(
            column.alias(path)
            for column, path, dtype in fields
            if not isinstance(dtype, _CONTAINER_TYPES)
        )
    )
    for column, path, dtype in fields:
        if isinstance(dtype, _CONTAINER_TYPES):
            elements = map_entries(column) if isinstance(dtype, MapType) else column
            yield from _flatten(df.select(explode(elements).alias(f"{path}[]")))


def _members(
    column: Column, path: str, dtype: DataType
) -> Iterator[tuple[Column, str, DataType]]:
    if not isinstance(dtype, StructType):
        yield column, path, dtype
        return
    for field in dtype:
        yield from _members(
            column.getField(field.name), f"{path}.{field.name}", field.dataType
        )


def profile_nested_columns(tables: Tables) -> DataFrame:
    """Compute counts, cardinality and the finite numeric range for each leaf of every nested column."""
    return _profile_leaves(extract_leaf_columns(tables))


@per_number_type()
def _profile_leaves(leaves: ColumnSet) -> DataFrame:
    derived_cols = {
        "filled": leaves.filled,
        "present": leaves.present,
        "num": leaves.numeric_value.cast("double"),
    }
    agg_exprs = named(
        value_count="sum(freq)",
        fill_count="sum(if(filled, freq, 0))",
        cardinality="count_if(present)",
        numeric_min="min(num)",
        numeric_max="max(num)",
    )
    leaf_stats = (
        leaves.counts().withColumns(derived_cols).groupBy("column_id").agg(*agg_exprs)
    )
    return (
        leaves.complete(leaf_stats)
        .fillna(0, ["value_count", "fill_count", "cardinality"])
        .drop("column_id")
    )


def profile_json_keys(columns: ColumnSet) -> DataFrame:
    """Count the occurrences of each top-level key and value type in JSON string columns.

    String values also get a cardinality and a maximum length. Inputs that are not JSON objects are
    counted under a null key, as ``missing`` (null or empty) or ``invalid``. Duplicate keys keep
    their last value. Each distinct input is parsed once.
    """
    error_type = when(is_filled("text"), "invalid").otherwise("missing")
    fallback_members = array(
        struct(lit(None).cast("string").alias("key"), error_type.alias("value"))
    )
    members = (
        columns.counts()
        .select(
            "column_id",
            "freq",
            coalesce(_parse_json_members("text"), fallback_members).alias("members"),
        )
        .selectExpr("*", "reverse(members.key) AS keys_from_last")
        .selectExpr(
            "column_id",
            "freq",
            """inline(if(
                size(array_distinct(keys_from_last)) = size(members),
                members,
                filter(members, (m, i) -> array_position(keys_from_last, m.key) = size(members) - i)
            ))""",
        )
    )
    value_counts = members.groupBy(
        "column_id",
        *named(
            json_key="substring(key, 2)",
            json_type=_JSON_TYPE_SQL,
            string_value="if(left(value, 1) = 's', substring(value, 2), NULL)",
        ),
    ).agg(*named(freq="sum(freq)"))
    key_stats = value_counts.groupBy("column_id", "json_key", "json_type").agg(
        *named(
            freq="sum(freq)",
            cardinality="nullif(count(string_value), 0)",
            max_length="bigint(max(octet_length(string_value)))",
        )
    )
    return columns.label(key_stats).select(
        "table_name", "field", *key_stats.columns[1:]
    )


def _parse_json_members(json_col: str) -> Column:
    """Parse a JSON object into ordered ``(key, value)`` pairs, keeping duplicates; null for any other input.

    Spark's parser returns every value as a string, so JSON strings are first prefixed with ``s``
    to distinguish ``"1"`` from ``1``. It also ignores trailing content after the first document, so
    the input is wrapped in an array whose only other element must be a sentinel object.
    """
    sentinel = uuid.uuid4().hex
    prefixed = regexp_replace(json_col, _JSON_STRING_PATTERN, '"s$1')
    wrapped = concat(lit("["), prefixed, lit(f',{{"{sentinel}":0}}]'))

    def extract_members_if_valid(objects: Column) -> Column:
        is_valid = (size(objects) == 2) & map_contains_key(get(objects, 1), sentinel)
        return when(is_valid, map_entries(get(objects, 0)))

    # Transform a single-element array so the JSON is parsed once rather than on every reference.
    return transform(
        array(from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)),
        extract_members_if_valid,
    )[0]
