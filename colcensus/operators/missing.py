"""Missing value analysis: disguised missing values and combinations of missing columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    isnull,
    lit,
    octet_length,
    shiftright,
    trim,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from colcensus.functions import named
from colcensus.functions.kinds import fully_matches
from colcensus.functions.names import quoted
from colcensus.operators.columns import ColumnSet, Tables
from colcensus.operators.frames import union_all

PLACEHOLDERS = ("n/a", "null", "nan", "-")
_WHITE_SPACE = " \t\r\n"


def count_disguised_missing(
    columns: ColumnSet, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Count the null, empty, blank, placeholder and real values in each column.

    Placeholder matching ignores ASCII case and surrounding whitespace.
    """
    trimmed = trim("text", lit(_WHITE_SPACE))
    category = (
        when(isnull("text"), "null")
        .when(octet_length("text") == 0, "empty")
        .when(octet_length(trimmed) == 0, "blank")
        .when(
            fully_matches(trimmed, "(?i)" + "|".join(map(re.escape, placeholders))),
            "placeholder",
        )
        .otherwise("real")
    )
    count_exprs = {
        f"{name}_count": f"sum(if(sort = '{name}', count, 0))"
        for name in ("null", "empty", "blank", "placeholder", "real")
    }
    category_counts = (
        columns.cells().groupBy("column_id", category.alias("sort")).count()
    )
    stats = category_counts.groupBy("column_id").agg(*named(**count_exprs))
    return columns.complete(stats).fillna(0, list(count_exprs)).drop("column_id")


def count_missing_combinations(tables: Tables) -> DataFrame:
    """Return the count and share of rows for each observed combination of null or empty columns."""
    combinations = union_all(
        _count_table_combinations(table_name, df) for table_name, df in tables.items()
    )
    totals = combinations.groupBy("table_name").agg(*named(rec_count="sum(freq)"))
    return combinations.join(broadcast(totals), "table_name").selectExpr(
        "table_name",
        "array_join(fields, ',') AS missing_fields",
        "size(fields) AS missing_count",
        "freq",
        "freq / rec_count AS share",
    )


def _count_table_combinations(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows by a bitmask of missing columns, then decode each distinct mask into column names."""
    fields = sorted(df.schema, key=lambda field: field.name)
    bit_exprs = [
        f"if({_is_missing(field)}, shiftleft(1L, {index % 64}), 0L)"
        for index, field in enumerate(fields)
    ]
    mask_exprs = {
        f"word_{start // 64}": " | ".join(bit_exprs[start : start + 64])
        for start in range(0, len(bit_exprs), 64)
    }

    def is_bit_set(_: Column, index: Column) -> Column:
        return bit_get(array(*mask_exprs)[shiftright(index, 6)], index % 64) == 1

    missing_fields = F.filter(lit([field.name for field in fields]), is_bit_set)
    mask_counts = (
        df.select(*named(**mask_exprs))
        .groupBy(*mask_exprs)
        .agg(*named(freq="count(1)"))
    )
    return mask_counts.select(
        lit(table_name).alias("table_name"), missing_fields.alias("fields"), "freq"
    )


def _is_missing(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"nvl(octet_length({quoted(field.name)}), 0) = 0"
    return f"{quoted(field.name)} IS NULL"
