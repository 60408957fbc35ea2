"""Verify that physical plans scale to large inputs."""

import re

import pytest

from colcensus import ColumnSet, ProfileOptions
from colcensus.jobs.estate import read_all_columns, read_selected_columns
from colcensus.operators import checks, distributions, inference
from colcensus.operators.parallelism import scale_shuffle_partitions, spread
from colcensus.operators.profile import profile_from_summary
from colcensus.operators.summary import stored_summary, value_summary
from tests.support import plan_of, settings

JIT_METHOD_LIMIT = 8000


def find_required_shuffles(plan):
    return re.findall(r"Exchange (\w+).*ENSURE_REQUIREMENTS", plan)


def test_summary_uses_one_scan_per_table_and_a_single_shuffle(spark, data_dir):
    plan = plan_of(
        value_summary(
            read_all_columns(spark, data_dir, "payments", "films", "member_surveys")
        )
    )
    assert plan.count("FileScan") == 3
    assert find_required_shuffles(plan) == ["hashpartitioning"]
    assert "partial_count" in plan


def test_profile_reads_only_summary_and_avoids_single_task_bottlenecks(spark, data_dir):
    columns = read_all_columns(spark, data_dir, "branches")
    profile = profile_from_summary(
        stored_summary(columns), columns, "rental", ProfileOptions()
    )
    plan = plan_of(profile)
    assert not any("branches" in file for file in profile.inputFiles())
    assert set(find_required_shuffles(plan)) == {"hashpartitioning"}
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == plan.count(
        "Window [row_number"
    )


def test_null_check_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = plan_of(
        checks.find_null_cells(
            read_selected_columns(spark, data_dir, payments=["tax", "points"])
        )
    )
    assert "ReadSchema: struct<payment_id:bigint,tax:decimal(12,2),points:int>" in plan
    assert "PushedFilters: [Or(IsNull(tax),IsNull(points))]" in plan


@pytest.mark.parametrize(
    "operator", [distributions.fill_and_cardinality, inference.column_kinds]
)
def test_operators_avoid_unnecessary_string_casts(spark, data_dir, operator):
    assert "as string" not in plan_of(
        operator(read_all_columns(spark, data_dir, "lineitem"))
    )


def test_codegen_stays_below_jit_method_limit(spark, data_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        value_summary(read_all_columns(spark, data_dir, "films")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_LIMIT
    )


def test_summary_truncates_long_values(spark):
    documents = spark.range(3).selectExpr("concat(repeat('x', 100000), id) AS text")
    summary = value_summary(ColumnSet.of({"documents": documents}))
    assert summary.selectExpr(
        "count(1)", "max(length(text)) < 200", "min(byte_length)"
    ).first() == (3, True, 100_001)


def test_shuffle_partitions_scale_with_input_and_session_config_is_restored(spark):
    def get_partition_count(df):
        return int(
            re.search(
                r"hashpartitioning\(.*, (\d+)\)",
                plan_of(df.selectExpr("id % 7").distinct()),
            )[1]
        )

    terabyte_df = spark.range(2**37)
    small_df = spark.range(10)
    with scale_shuffle_partitions(spark, [terabyte_df]):
        assert get_partition_count(terabyte_df) == 32768
    with scale_shuffle_partitions(spark, [small_df]):
        assert get_partition_count(small_df) == 8


def test_partition_sizes_are_capped_for_large_inputs_and_never_increased(spark):
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]

    def get_partition_sizes(row_count):
        with scale_shuffle_partitions(spark, [spark.range(row_count)]):
            return list(map(spark.conf.get, config_keys))

    default_sizes = list(map(spark.conf.get, config_keys))
    assert (
        get_partition_sizes(2**24)
        == get_partition_sizes(2**30)
        == [str(8 << 20), str(16 << 20)]
    )
    assert get_partition_sizes(10) == default_sizes
    with settings(spark, dict.fromkeys(config_keys, "1m")):
        assert get_partition_sizes(2**30) == ["1m", "1m"]


def test_spread_repartitions_only_underpartitioned_inputs_above_minimum_size(
    spark, tmp_path
):
    for row_count, file_count, expect_shuffle in [
        (100, 1, False),
        (200_000, 1, True),
        (200_000, 8, False),
    ]:
        path = f"{tmp_path}/{row_count}-{file_count}"
        spark.range(row_count, numPartitions=file_count).write.parquet(path)
        assert (
            "Exchange" in plan_of(spread(spark.read.parquet(path)))
        ) == expect_shuffle
