"""Verify that a running profile covers all batches while minimizing scans of earlier layers."""

import statistics

import pytest

from colcensus import ColumnSet, ProfileOptions, profile_tables
from colcensus.operators.frames import ROWS_PER_TASK_KEY
from colcensus.plans.running_profile import RunningProfile
from tests.support import (
    assert_same_rows,
    by_field,
    column_of,
    plan_of,
    rows_of,
    settings,
    table,
)

METRICS = [
    "rec_count",
    "cardinality",
    "numeric_mean",
    "numeric_std_dev",
    "numeric_median",
]


def reference_metrics(values):
    numbers = [value for value in values if value is not None]
    agg_funcs = (statistics.fmean, statistics.pstdev, statistics.median_low)
    return (
        len(values),
        len(set(numbers)),
        *(float(agg_func(numbers)) if numbers else None for agg_func in agg_funcs),
    )


def test_statistics_scan_earlier_layers_once_after_restart(spark, store, passes):
    with settings(spark, {ROWS_PER_TASK_KEY: "500"}):
        for batch_id, values in {
            "first": range(2000),
            "second": range(1500, 3000),
        }.items():
            running_profile, batch = RunningProfile(spark, store().path), column_of(
                spark, "int", v=values
            )
            running_profile.add(batch_id, batch)
            passes.clear()
            result = running_profile.statistics(batch)
            actual = by_field(result, *METRICS)
    assert passes[store().paths()[0]] == 1
    assert plan_of(result).count("FileScan") == 1
    assert_same_rows(
        [actual["v"]], [reference_metrics([*range(2000), *range(1500, 3000)])]
    )


@pytest.mark.usefixtures("any_capacity")
def test_statistics_handle_empty_batches_nulls_duplicates_and_clustered_values(
    spark, store
):
    running_profile = RunningProfile(spark, store().path)
    all_values = []
    for batch_id, values in enumerate(
        [[], [None, None], [-7, -7, -1, 0, 3, None], [-7, *range(10**6, 10**6 + 20)]]
    ):
        batch = ColumnSet.of(
            {
                "t": table(
                    spark, "v bigint, code string", [(value, "12") for value in values]
                )
            }
        )
        running_profile.add(str(batch_id), batch)
        all_values += values
        actual = by_field(running_profile.statistics(batch), *METRICS)
        assert_same_rows([actual["v"]], [reference_metrics(all_values)])
        assert actual["code"] == (
            len(all_values),
            min(len(all_values), 1),
            None,
            None,
            None,
        )


def test_partial_aggregates_are_reused_only_for_matching_columns_and_types(
    spark, store
):
    df = table(spark, "v int, code string", [(1, "10"), (2, "30"), (2, "30")])
    running_profile = RunningProfile(spark, store().path)
    columns = ColumnSet.of({"t": df})
    running_profile.add("first", columns)
    assert by_field(running_profile.statistics(columns), "numeric_median") == {
        "v": (2.0,),
        "code": (None,),
    }
    expected = rows_of(profile_tables({"t": df}, "s"))
    for selected_columns in (columns, ColumnSet.of({"t": df.select("code", "v")})):
        assert_same_rows(
            rows_of(running_profile.profile(selected_columns, "s")), expected
        )


def test_list_metrics_do_not_scan_earlier_layers(spark, store, passes):
    for batch_id, values in {
        "first": ["a", "a", "B"],
        "second": ["B", "B", "c"],
    }.items():
        running_profile = RunningProfile(spark, store().path)
        batch = column_of(spark, "string", v=values)
        running_profile.add(batch_id, batch)
        passes.clear()
        actual = by_field(
            running_profile.profile(batch, "s"), "modes", "popular_patterns"
        )
    first_path, second_path = store().paths()
    assert passes[first_path] == 0 < passes[second_path]
    assert actual == {"v": ("B, a, c", "A, a")}


@pytest.mark.usefixtures("any_capacity")
@pytest.mark.parametrize("collation", [None, "UNICODE_CI_AI"])
def test_list_metrics_aggregate_nulls_truncated_values_and_global_modes_across_batches(
    spark, store, collation
):
    def make_options(max_modes):
        return ProfileOptions(
            max_char_length=3, max_modes=max_modes, max_patterns=2, collation=collation
        )

    batches = [
        [*"aaazz", None, "", "long1"],
        [],
        [*"bbbzzZ", None, None, "long1", "long2", "éé", "7"],
    ]
    for batch_id, values in enumerate(batches):
        RunningProfile(spark, store().path, make_options(1)).add(
            str(batch_id), column_of(spark, "string", v=values)
        )
    full_tables = {
        "v": table(
            spark, "v string", [(value,) for values in batches for value in values]
        )
    }
    for max_modes in (1, 6):
        actual = RunningProfile(spark, store().path, make_options(max_modes)).profile(
            ColumnSet.of(full_tables), "s"
        )
        assert_same_rows(
            rows_of(actual),
            rows_of(profile_tables(full_tables, "s", make_options(max_modes))),
        )


@pytest.mark.usefixtures("any_capacity")
def test_exact_statistics_aggregate_across_layers(spark, store):
    options = ProfileOptions(exact_statistics=True)
    large_numbers = [str(10**25 + i) for i in range(6)]
    running_profile = RunningProfile(spark, store().path, options)
    batches = [["-1.50", *large_numbers[:4]], large_numbers[2:]]
    for batch_id, values in enumerate(batches):
        running_profile.add(str(batch_id), column_of(spark, "string", v=values))
    full_tables = {
        "v": table(
            spark, "v string", [(value,) for values in batches for value in values]
        )
    }
    assert_same_rows(
        rows_of(running_profile.profile(ColumnSet.of(full_tables), "s")),
        rows_of(profile_tables(full_tables, "s", options)),
    )
