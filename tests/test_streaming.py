"""Test that each streaming monitor recovers from a mid-batch failure without losing or double-counting rows."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from colcensus import ColumnSet, profile_tables
from colcensus.streaming import monitors
from colcensus.streaming.feeds import backfill, read_parquet_stream
from tests.support import (
    StoreThatStops,
    assert_same_rows,
    by_field,
    rows_of,
    settings,
    table,
)

SCHEMA = "id int, code string, at timestamp_ntz, arrived timestamp_ntz"
NEW_YEAR = datetime(2024, 1, 1)
NEXT_DAY = datetime(2024, 1, 2)
SUMMER = datetime(2024, 7, 1)
INITIAL_ROWS = [
    (1, "10", NEW_YEAR, NEW_YEAR),
    (2, "9", NEW_YEAR, NEXT_DAY),
    (3, "7", SUMMER, SUMMER),
]
LATE_ROWS = [
    (1, "10", NEW_YEAR, SUMMER),
    (2, "", NEW_YEAR, SUMMER),
    (4, None, NEXT_DAY, SUMMER),
]


@pytest.fixture
def deliver(spark, tmp_path):
    def append_batch(rows):
        batch_df = table(spark, SCHEMA, rows)
        batch_df.write.parquet(f"{tmp_path}/feed", mode="append")
        return read_parquet_stream(spark, f"{tmp_path}/feed", batch_df.schema)

    return append_batch


@pytest.fixture
def run_with_a_stop(spark, deliver, store, tmp_path):
    def run(start_query):
        checkpoint = f"{tmp_path}/checkpoint"
        start_query(deliver(INITIAL_ROWS), store(), checkpoint).awaitTermination()
        stream = deliver(LATE_ROWS)
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query(
                stream, StoreThatStops(spark, store().path), checkpoint
            ).awaitTermination()
        start_query(stream, store(), checkpoint).awaitTermination()
        return store().read()

    return run


def test_streaming_profile_matches_batch_profile(spark, run_with_a_stop):
    result = run_with_a_stop(
        lambda stream, *args: monitors.stream_profile(stream, "s", "t", *args)
    )
    assert_same_rows(
        rows_of(result),
        rows_of(
            profile_tables({"t": table(spark, SCHEMA, INITIAL_ROWS + LATE_ROWS)}, "s")
        ),
    )


def test_later_batch_can_invalidate_inferred_type(run_with_a_stop):
    result = run_with_a_stop(
        lambda stream, *args: monitors.stream_column_stats(
            ColumnSet.of({"t": stream}), *args
        )
    )
    assert by_field(
        result, "rec_count", "fill_count", "is_numeric", "numeric_max", "timestamp_max"
    ) == {
        "id": (6, 6, 1, 4.0, None),
        "code": (6, 4, 0, None, None),
        "at": (6, 6, 0, None, SUMMER),
        "arrived": (6, 6, 0, None, SUMMER),
    }


def test_late_arriving_rows_update_fill_rate_for_their_event_date(run_with_a_stop):
    def start_query(stream, *args):
        return monitors.stream_daily_fill(
            ColumnSet.of({"t": stream}, {"t": ["code"]}), "at", "arrived", *args
        )

    assert_same_rows(
        rows_of(run_with_a_stop(start_query).drop("table_name", "field")),
        [
            (date(2024, 1, 1), 4, 2, 3, 0.75),
            (date(2024, 1, 2), 1, 1, 0, 0.0),
            (date(2024, 7, 1), 1, 0, 1, 1.0),
        ],
    )


def test_detects_duplicate_keys_arriving_months_apart(spark, run_with_a_stop, tmp_path):
    def start_query(stream, *args):
        return monitors.stream_check_unique(stream, "id", "arrived", "code", *args)

    original_conf = spark.conf.getAll
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result = run_with_a_stop(start_query)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert_same_rows(
        rows_of(result),
        [(1, 2, NEW_YEAR, SUMMER, False), (2, 2, NEXT_DAY, SUMMER, True)],
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("any_capacity")
def test_new_pattern_alerts_are_emitted_exactly_once_across_restarts(
    spark, run_with_a_stop, store
):
    baseline = store("baseline")
    baseline.replace(
        monitors.build_pattern_baseline(
            ColumnSet.of({"t": table(spark, "code string", [("5",), (None,)])})
        )
    )

    def start_query(stream, *args):
        columns = ColumnSet.of({"t": stream}, {"t": ["code"]})
        return monitors.stream_new_patterns(columns, baseline.read(), ["id"], *args)

    assert_same_rows(
        rows_of(run_with_a_stop(start_query)),
        [(1, "code", "10", "99")] * 2 + [(2, "code", "", "")],
    )


def test_backfill_resumes_after_failure_and_ingests_new_files(spark, store, tmp_path):
    def run_backfill(target_store):
        def start_query(stream, checkpoint):
            return monitors.stream_column_stats(
                ColumnSet.of({"t": stream}), target_store, checkpoint
            )

        backfill(spark.range(100), f"{tmp_path}/job", start_query, deliveries=2)
        return by_field(target_store.read(), "rec_count", "numeric_max")["id"]

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_backfill(StoreThatStops(spark, store().path))
    assert run_backfill(store()) == (100, 99)
    spark.range(100, 105).write.parquet(f"{tmp_path}/job/inbox/live")
    assert run_backfill(store()) == (105, 104)
