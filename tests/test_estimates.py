"""Test that sketch- and sample-based estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from colcensus import ColumnSet
from colcensus.jobs import previews, profiles_sql
from colcensus.jobs.sql_parts import EXACT_NUMBER, STRING, build_unpivot_ctes
from colcensus.operators import estimates
from tests.support import assert_same_rows, by_field, column_of, rows_of, settings


def collect_texts_by_column(duck, *tables, where="true"):
    query = f"WITH {build_unpivot_ctes(*tables)} SELECT table_name, field, list(text) FROM cells WHERE {where} GROUP BY ALL"
    return defaultdict(
        list,
        {(name, field): texts for name, field, texts in duck.sql(query).fetchall()},
    )


def assert_count_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def assert_rank_close(value, sorted_values, rank, tolerance):
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) + 1 - tolerance
        <= rank
        <= bisect_right(sorted_values, value) + tolerance
    )


def test_approximate_profile(spark, duck, data_dir):
    result = previews.approx_profile(spark, data_dir)
    expected = (
        duck.sql(profiles_sql.RENTAL_PROFILE)
        .select(*result.columns[:-1], "cardinality")
        .fetchall()
    )
    actual = rows_of(result)
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    for approx_row, exact_row in zip(sorted(actual), sorted(expected)):
        assert_count_close(approx_row[-1], exact_row[-1])


def test_approximate_cardinality_counts_empty_string_but_not_null(spark):
    columns = column_of(
        spark,
        "string",
        blank=["", ""],
        unfilled=[None],
        vacant=[],
        unique=map(str, range(30_000)),
    )
    actual = by_field(estimates.approximate_profile(columns), "approx_cardinality")
    assert (actual["blank"], actual["unfilled"], actual["vacant"]) == ((1,), (0,), (0,))
    assert 28_500 <= actual["unique"][0] <= 30_000


def test_approximate_quartiles(spark, duck, data_dir):
    columns = collect_texts_by_column(duck, "payments", "salaries", where=EXACT_NUMBER)
    actual = rows_of(previews.approx_quartiles(spark, data_dir))
    assert {row[:2] for row in actual} >= columns.keys()
    for name, field, count, low, high, *quartiles in actual:
        ordered = sorted(
            float(text) for text in columns[name, field] if text is not None
        )
        assert (count, low, high) == (
            len(ordered),
            min(ordered, default=None),
            max(ordered, default=None),
        )
        for k, quartile in enumerate(quartiles if ordered else [], start=1):
            assert_rank_close(quartile, ordered, k * count / 4, 0.001 * count + 1)


def test_approximate_modes(spark, duck, data_dir):
    actual = {
        row[:2]: row[2:] for row in rows_of(previews.approx_modes(spark, data_dir))
    }
    for (_, field), texts in collect_texts_by_column(duck, "payments").items():
        for value, freq in Counter(texts).items():
            if (field, value) in actual:
                assert value is not None and freq >= 0.005 * len(texts)
                assert actual.pop((field, value)) == (
                    len(texts),
                    pytest.approx(freq, abs=0.005 * len(texts)),
                )
            else:
                assert value is None or freq < 0.01 * len(texts)
    assert not actual


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS v"
    )
    assert rows_of(estimates.approximate_modes(ColumnSet.of({"t": df}))) == [
        ("t", "v", "-1", 200_000, pytest.approx(2000, abs=100))
    ]


def test_cardinality_rollup(spark, duck, data_dir):
    periods_sql = "[strftime(paid_at, '%Y-%m'), strftime(paid_at, '%Y'), 'all']"
    expected = duck.sql(f"""WITH {build_unpivot_ctes("payments", carry=periods_sql)}
        SELECT span, field, count(*), count(DISTINCT text)
        FROM (SELECT unnest(carried) AS span, * FROM cells) GROUP BY ALL""").fetchall()
    actual = rows_of(previews.approx_cardinality_rollup(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in expected])
    for approx_row, exact_row in zip(sorted(actual), sorted(expected)):
        assert_count_close(approx_row[3], exact_row[3])


def test_approximate_similarity(spark, duck, data_dir):
    tables = ["members", "employees", "branches", "till_imports"]
    columns = collect_texts_by_column(duck, *tables, where=f"{STRING} AND text != ''")
    sets = {".".join(column): set(texts) for column, texts in columns.items()}
    actual = {
        (a, b): jaccard
        for a, b, jaccard in rows_of(previews.approx_column_similarity(spark, data_dir))
    }
    expected = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    assert actual == pytest.approx(expected, abs=0.1)


def test_large_identical_sets_have_jaccard_similarity_of_one(spark):
    df = spark.range(100_000).selectExpr(
        "id AS a", "99999 - id AS b", "id + 50000 AS c"
    )
    actual = {
        (a, b): jaccard
        for a, b, jaccard in rows_of(
            estimates.approximate_similarity(ColumnSet.of({"t": df}))
        )
    }
    assert actual["t.a", "t.b"] == 1
    assert (
        actual["t.a", "t.c"] == actual["t.b", "t.c"] == pytest.approx(1 / 3, abs=0.03)
    )


def test_sampled_profile(spark, duck, data_dir):
    columns = collect_texts_by_column(duck, "payments")
    numeric_columns = collect_texts_by_column(
        duck, "payments", where=EXACT_NUMBER
    ).keys()
    actual = rows_of(previews.sampled_profile(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(duck.table("payments").columns)
    for field, row_count, sample_size, fill_count, fill_rate, median in actual:
        texts = columns["payments", field]
        assert row_count == len(texts)
        assert abs(sample_size - row_count / 10) <= 1.5 * math.sqrt(row_count) + 1
        if sample_size:
            assert fill_rate == pytest.approx(
                sum(map(bool, texts)) / row_count, abs=2.5 / math.sqrt(sample_size)
            )
        else:
            assert fill_rate is None
        if ("payments", field) in numeric_columns and fill_count:
            ordered = sorted(float(text) for text in texts if text)
            assert_rank_close(
                median,
                ordered,
                len(ordered) / 2,
                2.5 * len(ordered) / math.sqrt(fill_count),
            )
        else:
            assert median is None


def test_sampling_depends_on_seed_but_not_on_file_splits_or_duplicate_rows(
    spark, tmp_path
):
    spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "'same' AS v"
    ).write.parquet(f"{tmp_path}/t")

    def collect_sample(seed):
        return sorted(
            rows_of(
                estimates.repeatable_sample(
                    spark.read.parquet(f"{tmp_path}/t"), 0.1, seed
                )
            )
        )

    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        single_partition_sample = collect_sample(1)
    assert single_partition_sample == collect_sample(1) != collect_sample(2)
    for duplicates in (
        spark.read.parquet(f"{tmp_path}/t").select("v"),
        spark.range(20_000).selectExpr("'same' AS v"),
    ):
        assert estimates.repeatable_sample(duplicates, 0.1, 1).count() == pytest.approx(
            2000, abs=250
        )
