import uuid

import pytest
from pyspark.sql.functions import expr

from colcensus import ColumnSet, ProfileOptions, profile_tables
from colcensus.operators.drift import (
    compute_pattern_drift,
    profile_by_period,
    diff_profile_versions,
    value_drift,
)
from colcensus.operators.frames import ROWS_PER_TASK_KEY
from tests.support import assert_same_rows, by_field, rows_of, settings, table

IS_OLD = "period = 'old'"


def create_period_columns(spark, sql_type, old, new):
    rows = [("old", value) for value in old] + [("new", value) for value in new]
    return ColumnSet.of(
        {"t": table(spark, f"period string, v {sql_type}", rows)}, {"t": ["v"]}
    )


def profile_by_parity(df):
    """Return the profile metrics of ``v`` for even and odd ids, and the completed task count per stage."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        profile = profile_by_period(
            ColumnSet.of({"t": df}, {"t": ["v"]}), expr("id % 2")
        )
        metrics = rows_of(
            profile.select(
                "period", "rec_count", "cardinality", "top_value", "top_freq"
            )
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sorted(metrics), sorted(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info
    )


def test_period_profile_aggregates_large_table_in_small_tasks(spark, tmp_path):
    df = spark.range(1_200_000, numPartitions=12).selectExpr(
        "id", "if(id < 6, 'x', sha2(string(id), 256)) AS v"
    )
    df.write.parquet(f"{tmp_path}/rows", compression="none")
    metrics, task_counts = profile_by_parity(spark.read.parquet(f"{tmp_path}/rows"))
    assert metrics == [(0, 600_000, 599_998, "x", 3), (1, 600_000, 599_998, "x", 3)]
    assert min(task_counts[-2:]) >= 5


def test_period_profile_splits_large_row_group_into_small_tasks(spark, tmp_path):
    spark.range(200_000, numPartitions=1).selectExpr(
        "id", "nullif(id, 0) AS v"
    ).write.parquet(f"{tmp_path}/rows")
    with settings(spark, {ROWS_PER_TASK_KEY: "2000"}):
        metrics, task_counts = profile_by_parity(spark.read.parquet(f"{tmp_path}/rows"))
    assert metrics == [(0, 100_000, 99_999, "10", 1), (1, 100_000, 100_000, "1", 1)]
    assert task_counts[-1] >= 20


@pytest.mark.usefixtures("any_capacity")
def test_value_drift_detects_distribution_shift(spark):
    columns = create_period_columns(
        spark, "int", old=range(100), new=[*range(30, 130), *[None] * 100]
    )
    assert_same_rows(
        rows_of(value_drift(columns, expr(IS_OLD))),
        [("t", "v", 1.0, 0.5, 30, 30, 70, 0.65, 0.3)],
    )


def test_empty_period_has_null_rates_and_distances(spark):
    columns = create_period_columns(spark, "int", old=[], new=[1, None])
    assert rows_of(value_drift(columns, expr(IS_OLD))) == [
        ("t", "v", None, 0.5, 1, 0, 0, None, None)
    ]
    patterns = compute_pattern_drift(columns, expr(IS_OLD))
    assert by_field(patterns, "status", "old_share", "new_share") == {
        "v": ("new", None, 1.0)
    }


def test_pattern_drift_detects_added_and_removed_patterns(spark):
    columns = create_period_columns(
        spark, "string", old=["A1", "B2", "", None], new=["C3", "c-3"]
    )
    assert_same_rows(
        rows_of(
            compute_pattern_drift(columns, expr(IS_OLD)).drop("table_name", "field")
        ),
        [
            ("A9", "kept", 2, 1, 2 / 3, 0.5),
            ("", "gone", 1, 0, 1 / 3, 0.0),
            ("a-9", "new", 0, 1, 0.0, 0.5),
        ],
    )


def test_diff_reports_changes_between_profile_versions(spark):
    old = table(
        spark,
        "id int, qty string, same int, retired int",
        [(1, "5", 0, 0), (2, "6", 0, 0)],
    )
    new = table(
        spark,
        "id int, qty string, same int, fresh int",
        [(10, "5", 0, 0), (10, "", 0, 0)],
    )
    versions = [
        profile_tables({"t": df}, "s", ProfileOptions(version=ver))
        for ver, df in [("1", old), ("2", new)]
    ]
    assert by_field(
        diff_profile_versions(versions[0].union(versions[1]), "1", "2"), "changes"
    ) == {
        "id": ("no_longer_unique,longer,wider_range,patterns",),
        "qty": ("kind,fill_rate,patterns",),
        "same": ("",),
        "retired": ("removed",),
        "fresh": ("added",),
    }
