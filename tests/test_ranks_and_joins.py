"""Verify that skew-aware rank and join operators match a full sort or a plain join."""

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from colcensus.operators.frames import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    lookup_join,
    bloom_prefilter,
)
from colcensus.operators.ranks import compute_percentiles, add_running_totals
from colcensus.operators.toplists import (
    filter_top_candidates,
    rank_by_frequency,
    get_top_rows,
)
from tests.support import assert_same_rows, rows_of, settings, table

_random = random.Random(7)
DISTRIBUTIONS = [
    [float(number) for number in range(3000)],
    [round(_random.lognormvariate(0, 4), 3) for _ in range(3000)],
    [5.0] * 1000 + [_random.random() for _ in range(2000)],
    [
        -math.inf,
        -1.7e308,
        1.7e308,
        math.inf,
        *(_random.uniform(-1, 1) for _ in range(50)),
    ],
    [42.0],
]
PERCENTILES = {
    "none": 0,
    "tail": 0.1,
    "lower": 25,
    "median": 50,
    "far": 99.9,
    "top": 100,
}


def build_frequency_rows(distributions):
    return [
        (key, number, freq)
        for key, values in enumerate(distributions)
        for number, freq in Counter(values).items()
    ]


def reference_percentile(values, percent):
    rank = math.floor(len(values) * Fraction(str(percent)) / 100 + Fraction(1, 2))
    return sorted(values)[rank - 1] if rank else None


@pytest.mark.usefixtures("any_capacity")
def test_percentiles_match_full_sort(spark):
    duplicate_rows = [(len(DISTRIBUTIONS), 7.0, 1)] * 20
    non_numeric_rows = [(99, None, 1), (99, 1.0, 1)]
    counts = table(
        spark,
        "column_id int, num double, freq bigint",
        build_frequency_rows(DISTRIBUTIONS) + duplicate_rows + non_numeric_rows,
    )
    assert_same_rows(
        rows_of(compute_percentiles(counts, PERCENTILES)),
        [
            (
                key,
                len(values),
                *(
                    reference_percentile(values, percent)
                    for percent in PERCENTILES.values()
                ),
            )
            for key, values in enumerate([*DISTRIBUTIONS, [7.0] * 20])
        ],
    )


@pytest.mark.usefixtures("any_capacity")
def test_percentiles_distinguish_decimals_beyond_double_precision(spark):
    values = [Decimal(10**23 + i) for i in range(101)]
    counts = table(
        spark,
        "column_id int, num decimal(28,4), freq bigint",
        build_frequency_rows([values]),
    )
    assert rows_of(compute_percentiles(counts, {"median": 50})) == [
        (0, 101, values[50])
    ]


@pytest.mark.usefixtures("any_capacity")
def test_running_totals_match_full_sort(spark):
    rows = [
        (key or None, number, freq)
        for key, number, freq in build_frequency_rows(
            [values[::10] for values in DISTRIBUTIONS]
        )
    ]
    expected = []
    for group_key in {key for key, _, _ in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group_key), key=lambda row: row[1]
        )
        totals = list(accumulate(freq for _, _, freq in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    assert_same_rows(
        rows_of(
            add_running_totals(
                table(spark, "key int, num double, freq bigint", rows), ["key"]
            )
        ),
        expected,
    )


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_rows_respect_limit_per_group(spark, limit):
    df = spark.range(0, 3000, numPartitions=4).selectExpr("id % 2 AS parity", "id")
    expected = [(number % 2, number, number // 2 + 1) for number in range(2 * limit)]
    assert_same_rows(rows_of(get_top_rows(df, ["parity"], ["id"], limit)), expected)


def test_most_frequent_entries_match_full_sort(spark):
    columns = [
        [(None, 1), *((str(number), 1 + number % max_freq) for number in range(5000))]
        for max_freq in (1, 3, 4000)
    ]
    entries = [(key, *entry) for key, column in enumerate(columns) for entry in column]
    expected = [
        (key, *entry, rank)
        for key, column in enumerate(columns)
        for rank, entry in enumerate(
            sorted(column, key=lambda entry: (-entry[1], entry[0] or ""))[:5], start=1
        )
    ]
    frequencies = table(spark, "column_id int, text string, freq bigint", entries)
    candidates = filter_top_candidates(frequencies, frequencies.sample(0.01, seed=0), 5)
    assert_same_rows(rows_of(rank_by_frequency(candidates, 5)), expected)
    assert candidates.count() < len(entries) / 4


@pytest.mark.usefixtures("any_capacity")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_null_safe_join(spark, how):
    keys = ["hot"] * 60 + ["unknown hot"] * 30 + [None] * 10 + ["cold", "unknown"]
    labels = {"hot": 1, "cold": 2, None: 3, "unused": 4}
    df = table(spark, "key string", zip(keys))
    result = lookup_join(
        df, table(spark, "key string, label int", labels.items()), ["key"], how
    )
    assert_same_rows(
        rows_of(result),
        [(key, labels.get(key)) for key in keys if how == "left" or key in labels],
    )


def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    with settings(
        spark,
        {
            ROWS_PER_TASK_KEY: "250",
            BROADCAST_BYTES_KEY: "0",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            joined = lookup_join(df, spark.range(8000).toDF("key"), ["key"]).withColumn(
                "task", spark_partition_id()
            )
            rows_per_partition = Counter(
                partition_id for key, partition_id in rows_of(joined) if key == 0
            )
    assert sum(rows_per_partition.values()) == 4000
    assert max(rows_per_partition.values()) <= 1500


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_keys = {
        key
        for (key,) in rows_of(
            bloom_prefilter(spark.range(100_000), spark.range(0, 100_000, 10), ["id"])
        )
    }
    assert candidate_keys >= set(range(0, 100_000, 10)) and len(candidate_keys) < 10_050
