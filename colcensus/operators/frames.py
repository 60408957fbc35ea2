"""General DataFrame helpers: unions, small local tables and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from colcensus.functions.names import quoted
from colcensus.workspace import materialize

BROADCAST_BYTES_KEY = "spark.colcensus.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.colcensus.rowsPerTask"

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_MAX_HOT_KEYS = 100_000
_BLOOM_FILTER_WORDS = 1 << 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task sorts or joins. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name as a balanced tree, keeping the plan shallow even for hundreds of tables."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to work on")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from metadata rows that has a known size and needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``."""
    return df.selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping only the left key columns."""
    key_aliases = {key: f"_other_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys may be in ``lookup_df``, without shuffling ``df``.

    Broadcasts a fixed-size Bloom filter of the lookup keys, so no matching row is dropped. False
    positives are rare up to a few million keys and become more frequent beyond that.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word = f"{key_hash} & {_BLOOM_FILTER_WORDS - 1} AS _word"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = (
        lookup_df.selectExpr(word, f"{bits} AS _bits")
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    joined_df = df.selectExpr("*", word).join(broadcast(bloom_filter), "_word")
    return joined_df.where(f"({bits}) & ~_bits = 0").drop("_word", "_bits")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated in-memory size is within the broadcast limit."""
    size_exprs = [str(16 * len(df.columns))]
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size_exprs.append(f"nvl(octet_length(string({quoted(field.name)})), 0)")
    size_bytes = df.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return size_bytes <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on a materialized DataFrame's in-memory, not compressed, size."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized ``lookup_df`` with few rows per key.

    Broadcasts the lookup table if it is small enough, and otherwise falls back to :func:`salted_join`.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``df`` to spread its rows over as many tasks as needed.

    Only the ``lookup_df`` rows for hot keys are replicated. If a lookup column already holds each
    key's row count, pass its name as ``rows_per_key`` to save a scan.
    """
    # Hot keys are stored as hashes and capped in number, so they can always be broadcast. A key
    # beyond the cap is still joined, and accounts for at most 1 / _MAX_HOT_KEYS of the rows.
    key_hash = xxhash64(*map(quoted, keys))
    if rows_per_key:
        key_counts = lookup_df.select(
            key_hash.alias("_key_hash"), col(rows_per_key).alias("count")
        )
    else:
        key_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    salt_count_sql = (
        f"int(ceil(count / {get_rows_per_task(df.sparkSession)})) AS _shares"
    )
    skewed_keys = key_counts.selectExpr("_key_hash", salt_count_sql).where(
        "_shares > 1"
    )
    hot_keys = broadcast(
        materialize(skewed_keys.orderBy(desc("_shares")).limit(_MAX_HOT_KEYS))
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = input_df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_sql)).drop(
            "_key_hash", "_shares"
        )

    salted_df = add_salt(df, "spark_partition_id() % nvl(_shares, 1)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, nvl(_shares, 1) - 1))")
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
