"""Streaming jobs that incrementally update a result table.

Each job takes a stream and a ``checkpoint`` directory on shared storage and returns the started query.
The query processes all available data and stops, or runs until stopped if ``every`` sets a trigger
interval (such as ``"1 minute"``). Restarting from the same checkpoint gives exactly-once results:
Spark replays an unfinished micro-batch, and all writes are idempotent. State is keyed by
column position, so the only schema change allowed between restarts is appending columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from colcensus.functions import column_named, named, pattern_mask, rounded_ratio
from colcensus.functions.names import quoted
from colcensus.operators.columns import ColumnSet
from colcensus.operators.frames import lookup_join
from colcensus.options import ProfileOptions
from colcensus.plans.running_profile import RunningProfile
from colcensus.schema import PROFILE_KEY
from colcensus.session import session_settings
from colcensus.sinks import FolderStore, Store
from colcensus.workspace import materialize, scratch_scope

# Rows are partially aggregated before the shuffle, so a small state needs only a few partitions.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}
# Keep per-key state on disk in RocksDB and checkpoint only its changelog.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_profile(
    stream: DataFrame,
    table_schema: str,
    table_name: str,
    target: Store,
    checkpoint: str,
    *,
    options: ProfileOptions = ProfileOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the exact cumulative profile into ``target`` after each micro-batch."""
    running_profile = RunningProfile(
        stream.sparkSession, f"{checkpoint}/summary", options, remembered=1
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = ColumnSet.of({table_name: batch_df})
        running_profile.add(str(batch_id), columns)
        with scratch_scope():
            target.upsert(running_profile.profile(columns, table_schema), PROFILE_KEY)

    return _start_query(
        stream.writeStream.foreachBatch(write_batch), f"{checkpoint}/progress", every
    )


def stream_column_stats(
    columns: ColumnSet,
    target: Store,
    checkpoint: str,
    *,
    precision: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite ``target`` with running counts, lengths, type flags and ranges. The state is one row per column."""
    derived_columns = {
        "byte_length": columns.byte_length,
        "num": columns.number,
        "ts": columns.timestamp(),
    }
    aggregations = named(
        rec_count="count(1)",
        fill_count="count_if(byte_length > 0)",
        present_count="count(byte_length)",
        min_length="min(byte_length)",
        max_length="max(byte_length)",
        total_length="sum(byte_length)",
        numeric="count(num) = count(1)",
        timed="count(ts) = count(1)",
        low="min(num)",
        high="max(num)",
        earliest="min(ts)",
        latest="max(ts)",
    )
    type_stats = named(
        is_numeric="int(numeric)",
        is_timestamp="int(timed)",
        numeric_min="if(numeric, low, NULL)",
        numeric_max="if(numeric, high, NULL)",
        timestamp_min="if(timed, earliest, NULL)",
        timestamp_max="if(timed, latest, NULL)",
    )
    ave_length = rounded_ratio("total_length", "present_count", precision).alias(
        "ave_length"
    )

    def write_batch(batch_df: DataFrame) -> None:
        base_columns = [
            "table_name",
            "field",
            "rec_count",
            "fill_count",
            "min_length",
            "max_length",
        ]
        target.replace(
            columns.label(batch_df).select(*base_columns, ave_length, *type_stats)
        )

    stats_df = (
        columns.cells()
        .withColumns(derived_columns)
        .groupBy("column_id")
        .agg(*aggregations)
    )
    return _start_aggregation(
        stats_df, "complete", write_batch, _SMALL_STATE_CONF, checkpoint, every
    )


def stream_daily_fill(
    columns: ColumnSet,
    event_time: str,
    arrival_time: str,
    target: Store,
    checkpoint: str,
    *,
    late_after_hours: int = 24,
    precision: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each column's daily completeness into ``target`` for the event dates updated by a micro-batch.

    There is no watermark, so late-arriving rows always count toward their event date. The state is one
    row per day and column.
    """
    is_late = expr(
        f"{quoted(arrival_time)} > {quoted(event_time)} + INTERVAL {late_after_hours} HOURS"
    )
    daily_counts_df = (
        columns.cells(day=column_named(event_time).cast("date"), is_late=is_late)
        .withColumn("filled", columns.filled)
        .groupBy("day", "column_id")
        .agg(
            *named(
                rec_count="count(1)",
                late_count="count_if(is_late)",
                fill_count="count_if(filled)",
            )
        )
    )
    fill_rate = rounded_ratio("fill_count", "rec_count", precision).alias("fill_rate")

    def write_batch(batch_df: DataFrame) -> None:
        keys = ["day", "table_name", "field"]
        target.upsert(
            columns.label(batch_df).select(
                *keys, "rec_count", "late_count", "fill_count", fill_rate
            ),
            keys,
        )

    return _start_aggregation(
        daily_counts_df, "update", write_batch, _SMALL_STATE_CONF, checkpoint, every
    )


def stream_check_unique(
    stream: DataFrame,
    key: str,
    arrival_time: str,
    value_col: str,
    target: Store,
    checkpoint: str,
    *,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert every duplicated non-null ``key`` into ``target``, regardless of the time between occurrences.

    ``values_differ`` flags keys whose duplicates differ in ``value_col``. The state is one
    fixed-size row per key and never expires. It is hash-partitioned into ``state_partitions`` partitions,
    defaulting to the session's shuffle partition count; this cannot change after the first run.
    """
    keyed_df = stream.select(*map(quoted, (key, arrival_time, value_col))).toDF(
        "id", "arrival", "value"
    )
    aggregations = named(
        freq="count(1)",
        first_seen="min(arrival)",
        last_seen="max(arrival)",
        values_differ="count(value) > 0 AND (min(value) < max(value) OR count(value) < count(1))",
    )
    duplicates_df = (
        keyed_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(*aggregations)
        .where("freq > 1")
        .withColumnRenamed("id", key)
    )
    state_conf = _LARGE_STATE_CONF | (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    return _start_aggregation(
        duplicates_df,
        "update",
        partial(target.upsert, keys=[key]),
        state_conf,
        checkpoint,
        every,
    )


def build_pattern_baseline(columns: ColumnSet) -> DataFrame:
    """Return the distinct ``(field, pattern)`` pairs, to store as a baseline for :func:`stream_new_patterns`."""
    patterns_df = (
        columns.cells()
        .where(columns.present)
        .select("column_id", pattern_mask("text").alias("pattern"))
    )
    return columns.label(patterns_df.distinct()).select("field", "pattern")


def stream_new_patterns(
    columns: ColumnSet,
    baseline: DataFrame,
    id_cols: list[str],
    target: FolderStore,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each value whose pattern is not in the stored ``baseline``. The query is stateless.

    Only a micro-batch's distinct patterns are joined to the baseline, so neither a large baseline nor a
    skewed pattern overloads a task. The batch ID is stored with the alerts so that replays are skipped.
    """
    cells_df = columns.cells(
        **{f"id_{index}": column_named(name) for index, name in enumerate(id_cols)}
    )
    values_df = columns.label(cells_df.where(columns.present)).withColumn(
        "pattern", pattern_mask("text")
    )
    id_exprs = [f"id_{index} AS {quoted(name)}" for index, name in enumerate(id_cols)]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {"checkpoint": checkpoint, "batch": batch_id}
        join_keys = ["field", "pattern"]
        if target.notes() == commit_metadata:
            return
        with scratch_scope():
            new_patterns_df = materialize(
                batch_df.select(*join_keys)
                .distinct()
                .join(baseline, join_keys, "left_anti")
            )
            alerts_df = lookup_join(
                batch_df, new_patterns_df, join_keys, "inner"
            ).selectExpr(*id_exprs, "field", "text AS value_text", "pattern")
            target.append(alerts_df, commit_metadata)

    return _start_query(
        values_df.writeStream.foreachBatch(write_batch), checkpoint, every
    )


def _start_aggregation(
    aggregated_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame], None],
    state_conf: Mapping[str, str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    writer = aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with session_settings(aggregated_df.sparkSession, state_conf):
        return _start_query(writer, checkpoint, every)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.option("checkpointLocation", checkpoint).start()
