import math
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from colcensus import ColumnSet
from colcensus.jobs.statistics import trimmed_numeric_stats
from colcensus.operators import measures
from colcensus.operators.correlation import compute_correlations
from colcensus.operators.trimming import trimmed_statistics
from tests.support import (
    assert_same_rows,
    by_field,
    column_of,
    rows_of,
    settings,
    table,
)


def test_histograms_of_varying_constant_and_all_null_columns(spark):
    columns = column_of(
        spark, "int", spread=[-10, -6, -5, 10, None], constant=[3, 3], unfilled=[None]
    )
    bins = measures.histograms(columns, bins=4)
    assert_same_rows(
        rows_of(
            bins.selectExpr("field", "bin_no", "int(bin_start)", "int(bin_end)", "freq")
        ),
        [
            ("spread", 0, -10, -5, 2),
            ("spread", 1, -5, 0, 1),
            ("spread", 2, 0, 5, 0),
            ("spread", 3, 5, 10, 1),
            ("constant", 0, 3, 3, 2),
        ],
    )


def test_percentiles_are_looked_up_by_rank_and_may_be_fractional(spark):
    result = measures.percentile_table(
        column_of(spark, "int", v=[5, 4, 3, 2, 1, None]), [1, 25, 99.9]
    )
    assert rows_of(result.orderBy("pct").selectExpr("target_rank", "int(num)")) == [
        (0, None),
        (1, 1),
        (5, 5),
    ]


def test_floating_point_statistics_ignore_non_finite_values(spark):
    columns = column_of(
        spark, "double", v=[0.0, -0.0, 0.5, 2.0, math.nan, math.inf, None]
    )
    ranked = measures.cumulative_distribution(columns)
    assert_same_rows(
        rows_of(ranked.select("num", "freq", "cum")),
        [(0.0, 2, 2), (0.5, 1, 3), (2.0, 1, 4)],
    )
    assert_same_rows(
        rows_of(measures.histograms(columns, bins=2).select("bin_end", "freq")),
        [(1.0, 3), (2.0, 1)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_mixed_numeric_types_preserve_precision(spark, ansi):
    rows = [
        (2**60 + step, Decimal(step + 1).scaleb(-30), step / 2) for step in range(4)
    ]
    columns = ColumnSet.of(
        {"t": table(spark, "id bigint, fine decimal(38,30), rough double", rows)}
    )
    texts = {
        "id": [str(row[0]) for row in rows],
        "fine": [f"{row[1]:f}" for row in rows],
        "rough": ["0", "0.5", "1", "1.5"],
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = [
            ("t", field, text, 1, rank)
            for field in texts
            for rank, text in enumerate(texts[field], 1)
        ]
        assert_same_rows(rows_of(measures.cumulative_distribution(columns)), expected)
        medians = by_field(
            measures.percentile_table(columns, [50]), "value_count", "num"
        )
        assert medians == {field: (4, values[1]) for field, values in texts.items()}
        assert {
            freq
            for (freq,) in rows_of(measures.histograms(columns, bins=2).select("freq"))
        } == {2}
        trimmed = trimmed_statistics(
            columns.where(lambda column: column.is_exact_number)
        )
        assert by_field(trimmed, "kept_count", "numeric_max") == {
            "id": (4, 2.0**60),
            "fine": (4, 4e-30),
        }


def test_outliers_lie_strictly_outside_iqr_fences(spark):
    columns = column_of(
        spark, "int", spread=[10] * 5 + [12] * 5 + [3, 4, 18, 19, 19, None], single=[5]
    )
    assert_same_rows(
        rows_of(
            measures.outlier_rows(columns).selectExpr(
                "int(num)", "int(lower_fence)", "int(upper_fence)"
            )
        ),
        [(3, 4, 18), (19, 4, 18), (19, 4, 18)],
    )


def test_decimal_statistics_preserve_precision(spark):
    max_integer = "9" * 24
    cases = {
        "huge": [f"{max_integer}.9999", f"{max_integer}.9998"],
        "huge_negative": [f"-{max_integer}.9999", f"-{max_integer}.9998"],
        "mixed_signs": ["8000000000000", "-0.0001"],
        "cancelling": [max_integer, f"-{max_integer}.0001"],
        "spellings": ["+3", "003", "3.0", "1e3", "0.00001", "9" * 25, "", None],
        "no_number": ["n/a"],
    }
    result = measures.compute_decimal_statistics(column_of(spark, "string", **cases))
    assert by_field(result, "skipped_count", "distinct_numbers", "numeric_mean") == {
        "huge": (0, 2, Decimal(f"{max_integer}.9999")),
        "huge_negative": (0, 2, Decimal(f"-{max_integer}.9999")),
        "mixed_signs": (0, 2, Decimal("4000000000000")),
        "cancelling": (0, 2, Decimal("-0.0001")),
        "spellings": (5, 1, 3),
        "no_number": (1, 0, None),
    }


@pytest.mark.usefixtures("any_capacity")
def test_profile_by_group_handles_skewed_keys(spark):
    groups = {
        1: [number * number % 997 - 300 for number in range(600)],
        2: [5],
        3: [4, 4],
        None: [2, 1, 2, 1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = table(spark, "`the key` int, amount int", rows)
    expected = []
    for key, values in groups.items():
        ranked = [None, *sorted(values)]
        mode = min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]
        quartiles = [ranked[(k * len(values) + 2) // 4] for k in (1, 2, 3)]
        moments = [statistics.fmean(values), statistics.pstdev(values)]
        expected.append(
            (
                key,
                len(values),
                len(set(values)),
                mode,
                min(values),
                max(values),
                *quartiles,
                *moments,
            )
        )
    assert_same_rows(
        rows_of(measures.profile_by_group(df, ["the key"], "amount")), expected
    )


def reference_trimmed_stats(values):
    retained = non_null = [Fraction(value) for value in values if value is not None]
    if not retained:
        return 0, 0, 0, None, None, None, None
    for iteration in range(len(non_null)):
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained = inliers
    stats = map(float, (min(retained), max(retained), mean, math.sqrt(variance)))
    return iteration, len(retained), len(non_null) - len(retained), *stats


def test_trimmed_statistics_match_exact_reference(spark):
    cases = {
        "on_the_limit": [0] * 9 + [10],
        "cascade": [
            *range(-20, 20),
            *(3**power for power in range(4, 12)),
            -(2**63),
            2**63 - 1,
        ],
        "far_from_zero": [10**18] * 10 + [10**18 + 1],
        "long_tail": [number**3 // 1000 for number in range(1, 3000)] + [0] * 30_000,
        "constant": [7, 7, None],
        "unfilled": [None],
    }
    result = trimmed_statistics(column_of(spark, "bigint", **cases))
    assert_same_rows(
        rows_of(result),
        [
            (name, name, *reference_trimmed_stats(values))
            for name, values in cases.items()
        ],
    )


def test_trimmed_statistics_on_sample_tables(spark, duck, data_dir):
    expected = [
        (
            name,
            field,
            *reference_trimmed_stats(
                value for (value,) in duck.table(name).select(field).fetchall()
            ),
        )
        for name, fields in {
            "payments": ["amount", "points"],
            "salaries": ["salary", "bonus"],
        }.items()
        for field in fields
    ]
    assert_same_rows(rows_of(trimmed_numeric_stats(spark, data_dir)), expected)


def reference_correlation(x_values, y_values):
    pairs = [
        (x, y) for x, y in zip(x_values, y_values) if x is not None and y is not None
    ]
    n = len(pairs)
    xs = [x for x, _ in pairs]
    ys = [y for _, y in pairs]
    scaled_variances = [
        n * sum(value * value for value in values) - sum(values) ** 2
        for values in (xs, ys)
    ]
    if 0 in scaled_variances:
        return n, None
    return n, round(
        (n * sum(x * y for x, y in pairs) - sum(xs) * sum(ys))
        / math.sqrt(math.prod(scaled_variances)),
        6,
    )


def test_correlations_handle_nulls_large_offsets_and_zero_variance(spark):
    rng = np.random.default_rng(3)
    base, noise = rng.integers(0, 50, (2, 400)).tolist()
    columns = {
        "base": base,
        "Offset": [10**18 + value for value in base],
        "noisy": [
            value + delta if delta % 3 else None for value, delta in zip(base, noise)
        ],
        "even_rows": [None if i % 2 else -value for i, value in enumerate(noise)],
        "two_clusters": [
            0 if i % 2 else 10**12 + value for i, value in enumerate(base)
        ],
        "constant_in_even_rows": [
            value if i % 2 else 7 for i, value in enumerate(base)
        ],
        "one_value": [5] + [None] * 399,
        "unfilled": [None] * 400,
    }
    df = table(
        spark, ", ".join(f"{name} bigint" for name in columns), zip(*columns.values())
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = rows_of(
            compute_correlations(
                {"t": df, "no_numbers": table(spark, "a string", [("x",)])}
            )
        )
    expected = [
        ("t", a, b, *reference_correlation(columns[a], columns[b]))
        for a, b in combinations(sorted(columns), 2)
    ]
    assert_same_rows(actual, expected)
