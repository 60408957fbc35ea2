import math
import re
import statistics
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import Phase, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from colcensus import PROFILE_SCHEMA, ProfileOptions, profile_tables
from colcensus.jobs.profiles import profile_exact_statistics
from colcensus.operators.figures import ColumnStatistics
from colcensus.operators.frames import ROWS_PER_TASK_KEY
from colcensus.operators.inference import add_column_kind
from colcensus.operators.profile import find_columns_without_statistics
from colcensus.operators.summary import stored_summary
from colcensus.schema import NUMERIC_FIELDS, QUARTILES
from tests.support import (
    assert_same_rows,
    by_field,
    column_of,
    rows_of,
    settings,
    table,
)

TEXT_METRICS = [
    "rec_count",
    "fill_count",
    "cardinality",
    "min_length",
    "max_length",
    "ave_length",
]
LIST_METRICS = ["modes", "popular_patterns", "rare_patterns"]


def profile(spark, columns, **options):
    """Profile each ``{"name type": values}`` entry as a single-column table."""
    tables = {
        column_ddl: table(spark, column_ddl, zip(values))
        for column_ddl, values in columns.items()
    }
    return profile_tables(tables, "test", ProfileOptions(**options))


def test_count_length_and_list_metrics(spark):
    result = profile(
        spark,
        {
            "names string": ["Ann", "Ann", "ann", "Zoë", ""],
            "null_slot string": [None, None, "a", "b", "c", "d", "e"],
            "all_null string": [None, None],
            "all_empty string": ["", ""],
            "no_rows string": [],
        },
    )
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PROFILE_SCHEMA
    ]
    assert by_field(
        result, *TEXT_METRICS, "fill_rate", "is_numeric", *LIST_METRICS
    ) == {
        "names": (
            5,
            4,
            4,
            0,
            4,
            2.6,
            0.8,
            0,
            "Ann, , Zoë, ann",
            "Aaa, , Aaë, aaa",
            ", Aaë, aaa, Aaa",
        ),
        "null_slot": (7, 5, 5, 1, 1, 1.0, 0.7143, 0, "a, b, c, d", "a", "a"),
        "all_null": (2, 0, 0, None, None, None, 0.0, 0, None, None, None),
        "all_empty": (2, 0, 1, 0, 0, 0.0, 0.0, 0, "", "", ""),
        "no_rows": (0, 0, 0, None, None, None, None, 0, None, None, None),
    }


def test_numeric_statistics(spark):
    result = profile(
        spark,
        {
            "unsorted int": [30, 10, 50, 20, 40],
            "as_text string": ["9", "10", "-2.5", "+3", "007"],
            "one int": [7],
            "two int": [2, 1],
            "ties int": [1, 1, 1, 9],
            "with_null int": [1, 2, None],
            "zeros double": [0.0, -0.0],
            "not_finite double": [1.0, math.nan],
            "mean_on_a_tie decimal(9,4)": [Decimal("-1.0001"), Decimal("-1.0002")],
            "far_from_zero bigint": [10**14 + 1, 10**14 + 1, 10**14 + 4],
            "flags boolean": [True, False, True, True],
        },
    )
    assert by_field(result, *NUMERIC_FIELDS, *QUARTILES) == {
        "unsorted": (10, 50, 30, 14.1421, 10, 30, 40),
        "as_text": (-2.5, 10, 5.3, 4.5782, -2.5, 7, 9),
        "one": (7, 7, 7, 0, None, 7, 7),
        "two": (1, 2, 1.5, 0.5, 1, 1, 2),
        "ties": (1, 9, 3, 3.4641, 1, 1, 1),
        "with_null": (None,) * 7,
        "zeros": (0,) * 7,
        "not_finite": (None,) * 7,
        "mean_on_a_tie": (
            -1.0002,
            -1.0001,
            -1.0002,
            pytest.approx(0.00005, abs=0.0000501),
            -1.0002,
            -1.0002,
            -1.0001,
        ),
        "far_from_zero": (
            10**14 + 1,
            10**14 + 4,
            10**14 + 2,
            1.4142,
            10**14 + 1,
            10**14 + 1,
            10**14 + 1,
        ),
        "flags": (0, 1, 0.75, 0.433, 0, 1, 1),
    }


def test_mean_is_independent_of_number_formatting(spark):
    large_value = 10**16
    result = profile(
        spark,
        {
            "plain string": [f"{large_value}.5", f"-{large_value}"],
            "padded string": [f"{large_value}.5000000", f"-{large_value}"],
            "longer string": [f"{large_value**4}.5", f"-{large_value**4}.{'0' * 60}"],
            "below_a_tie string": [f"0.00004{'9' * 50}"],
            "beyond_doubles string": ["9" * 400],
        },
    )
    means = {
        "plain": 0.25,
        "padded": 0.25,
        "longer": 0.25,
        "below_a_tie": 0,
        "beyond_doubles": math.inf,
    }
    assert by_field(result, "numeric_mean") == {
        field: (mean,) for field, mean in means.items()
    }


def reference_numeric_stats(values):
    if not values or not all(
        re.fullmatch(r"[-+]?[0-9]+(\.[0-9]+)?", value or "") for value in values
    ):
        return (None,) * 7
    with localcontext() as context:
        context.prec = 400
        ranked = [None, *sorted(map(Decimal, values))]
        moments = (statistics.mean(ranked[1:]), statistics.pstdev(ranked[1:]))
        stats = [
            ranked[1],
            ranked[-1],
            *(moment.quantize(Decimal("0.0001"), ROUND_HALF_UP) for moment in moments),
        ]
        stats += [ranked[(k * len(values) + 2) // 4] for k in (1, 2, 3)]
        return tuple(
            None if stat is None else f"{stat.normalize() + 0:f}" for stat in stats
        )


@pytest.mark.usefixtures("any_capacity")
def test_exact_statistics_preserve_full_precision(spark):
    cases = {
        "barcodes": [str(10**21 + 1000 * i) for i in range(10)],
        "widest": [
            f"{sign}{'9' * 35}.{i:030}"
            for i in range(1, 60)
            for sign in ("", "-", "+00")
        ],
        "negative": ["-1", "-1.5", "-1.55", "-10", "-0.05", "-9"],
        "zeros": ["-0", "+0.000", "0" * 2000],
        "ties": ["-0.0001", "0"],
        "one": ["120.00"],
        "not_numeric": ["1", None],
    }
    columns = {
        f"{name} string": values
        for name, values in (cases | {"too_long": ["1", "9" * 1001]}).items()
    }
    result = profile(spark, columns, exact_statistics=True)
    expected = {
        name: reference_numeric_stats(values) for name, values in cases.items()
    } | {"too_long": (None,) * 7}
    assert by_field(result, *NUMERIC_FIELDS, *QUARTILES) == expected
    assert by_field(find_columns_without_statistics(result), "max_length") == {
        "too_long": (1001,)
    }


def test_exact_statistics_of_short_numbers_take_four_passes(spark, passes):
    values = [f"{number}.25" for number in range(-1000, 3000)] + ["7.25"] * 900
    columns = column_of(spark, "string", v=values)
    options = ProfileOptions(exact_statistics=True)
    with settings(spark, {ROWS_PER_TASK_KEY: "500"}):
        result = ColumnStatistics(
            stored_summary(columns, options), columns, options
        ).with_quartiles()
        assert by_field(result, *NUMERIC_FIELDS, *QUARTILES) == {
            "v": reference_numeric_stats(values)
        }
    assert list(passes.values()) == [4]


@pytest.mark.usefixtures("any_capacity")
def test_exact_statistics_avoid_floating_point_precision_loss(spark):
    cases = {
        "one_double": [
            f"{sign}1.{i:030}" for i in range(12) for sign in ("", "-", "+0")
        ],
        "short": [
            "999999999999999",
            "-0.000000000001",
            "0.0000000000001",
            "+007.10",
            "7.1",
            "7.1",
        ],
        "just_too_long": ["9007199254740993", "9007199254740995"],
        "infinite": [f"{sign}{'9' * 330}{i}" for i in range(3) for sign in ("", "-")],
        "vanishing": [
            f"{sign}0.{'0' * 330}{i}" for i in range(3) for sign in ("", "-")
        ],
        "negative_zero": ["-0", "-0.0"],
        "with_null": ["1", "1", None],
        "with_blank": ["1", ""],
    }
    typed = {
        "single float": [1e11, 0.1, 1.4e-45],
        "wide double": [1e11, 0.1, -1e-7],
        "no_rows int": [],
    }
    result = profile(
        spark,
        {f"{name} string": values for name, values in cases.items()} | typed,
        exact_statistics=True,
    )
    cases |= {
        "single": ["100000000000", "0.1", f"0.{1:045}"],
        "wide": ["100000000000", "0.1", "-0.0000001"],
    }
    expected = {
        name: reference_numeric_stats(values) for name, values in cases.items()
    } | {"no_rows": (None,) * 7}
    assert by_field(result, *NUMERIC_FIELDS, *QUARTILES) == expected


def test_exact_statistics_match_reference_on_sample_tables(spark, duck, data_dir):
    expected = []
    for name in ("till_imports", "payments"):
        for field in duck.table(name).columns:
            stats = reference_numeric_stats(
                [
                    value
                    for (value,) in duck.sql(
                        f"SELECT {field}::VARCHAR FROM {name}"
                    ).fetchall()
                ]
            )
            expected.append((name, field, int(stats[0] is not None), *stats))
    assert_same_rows(rows_of(profile_exact_statistics(spark, data_dir)), expected)


@pytest.mark.parametrize("inference", ["strict", "lenient"])
def test_infers_column_kinds(spark, inference):
    noon = datetime(2024, 1, 31, 12)
    cases = {
        "native timestamp_ntz": ([noon], "timestamp", "timestamp"),
        "fraction timestamp_ntz": ([noon.replace(microsecond=5)], "other", "timestamp"),
        "day date": ([date(2024, 1, 31)], "other", "timestamp"),
        "mixed string": (
            ["2024-01-31T12:00:00", "2023-05-06", "", None],
            "other",
            "timestamp",
        ),
        "impossible string": (["2024-13-45 00:00:00"], "other", "other"),
        "gaps string": (["1", "", None], "other", "numeric"),
        "blank string": (["", None], "other", "other"),
        "digit_bytes binary": ([b"\x12\x34"], "other", "other"),
    }
    result = profile(
        spark,
        {name: values for name, (values, *_) in cases.items()},
        inference=inference,
    )
    actual = by_field(add_column_kind(result), "kind", "timestamp_min", "timestamp_max")
    assert {field: kind for field, (kind, *_) in actual.items()} == {
        name.split()[0]: strict if inference == "strict" else lenient
        for name, (_, strict, lenient) in cases.items()
    }
    assert actual["mixed"][1:] == (
        (datetime(2023, 5, 6), noon) if inference == "lenient" else (None, None)
    )


def test_truncation_affects_only_list_metrics(spark):
    prefix = "é" * 200
    result = profile(
        spark,
        {
            "short string": ["abcd", "abce", "abc", "éé"],
            "long string": [prefix + "x", prefix + "x", prefix + "yy"],
            "long_number string": ["0" * 200 + "1", "0" * 200 + "3"],
            "long_bytes binary": [b"\xaa" * 200, b"\xaa" * 201],
        },
        max_char_length=3,
    )
    assert by_field(
        result, *TEXT_METRICS, "numeric_mean", "modes", "rare_patterns"
    ) == {
        "short": (
            4,
            4,
            4,
            3,
            4,
            3.75,
            None,
            "abc..., abc, éé...",
            "aaa, éé..., aaa...",
        ),
        "long": (3, 3, 2, 401, 402, 401.3333, None, "ééé...", "ééé..."),
        "long_number": (2, 2, 2, 201, 201, 201.0, 2.0, "000...", "999..."),
        "long_bytes": (2, 2, 2, 200, 201, 200.5, None, "AAA...", "AAA..."),
    }


def test_comparison_is_bytewise_unless_collation_is_configured(spark):
    names_df = table(
        spark, "name string", zip(["Zoë", "zoe", "ZOE", "Al", "Al", "al ", None])
    )
    tables = {"people": names_df.selectExpr("name COLLATE UTF8_LCASE AS name")}
    assert by_field(profile_tables(tables, "test"), "cardinality") == {"name": (5,)}
    collated = profile_tables(tables, "test", ProfileOptions(collation="UNICODE_CI_AI"))
    assert by_field(collated, "cardinality", "modes") == {"name": (3, "ZOE, Al, al ")}


def test_collation_merges_equivalent_patterns(spark):
    names = ["Ann", "ANN", "ann", "Änn", "12", "34", "56", "x-1", None]
    tables = {"people": table(spark, "name string", zip(names))}
    collated = profile_tables(tables, "test", ProfileOptions(collation="UNICODE_CI_AI"))
    assert by_field(collated, "popular_patterns", "rare_patterns") == {
        "name": ("AAA, 99, a-9", "a-9, 99, AAA")
    }


def test_supports_special_and_conflicting_column_names(spark):
    names = [
        "a.b",
        "a b",
        "a`b",
        "value",
        "field",
        "freq",
        "text",
        "column_id",
        "c1",
        "slot_0",
        "x",
        "X",
        "'",
        "${a}",
    ]
    df = (
        spark.range(3)
        .selectExpr(*(f"id + {offset}" for offset in range(len(names))))
        .toDF(*names)
    )
    result = rows_of(profile_tables({"t": df}, "test").select("field", "numeric_min"))
    assert result == sorted((name, offset) for offset, name in enumerate(names))


@pytest.mark.parametrize(
    "wrong",
    [{"max_modes": -1}, {"precision": 1.5}, {"precision": 99}, {"inference": "loose"}],
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(ValueError):
        ProfileOptions(**wrong)


def reference_profile(values, max_char_length):
    def round_half_up(number):
        return float(Decimal(number).quantize(Decimal("0.0001"), ROUND_HALF_UP))

    def format_top_entries(entries, sign):
        ranked = sorted(
            Counter(entries).items(),
            key=lambda e: (sign * e[1], e[0] is not None, (e[0] or "").encode()),
        )
        top_entries = [entry for entry, _ in ranked[:5] if entry is not None]
        return ", ".join(top_entries) if top_entries else None

    non_null_values = [value for value in values if value is not None]
    lengths = [len(value.encode()) for value in non_null_values]
    truncated = [
        value
        and value[:max_char_length] + "..." * (len(value.encode()) > max_char_length)
        for value in values
    ]
    patterns = [
        value
        and re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))
        for value in truncated
    ]
    stats = [len(values), sum(map(bool, values)), len(set(non_null_values))]
    stats += (
        [
            min(lengths),
            max(lengths),
            round_half_up(Decimal(sum(lengths)) / len(lengths)),
        ]
        if lengths
        else [None] * 3
    )
    stats += [
        format_top_entries(truncated, -1),
        format_top_entries(patterns, -1),
        format_top_entries(patterns, 1),
    ]
    if not values or not all(
        re.fullmatch(r"[-+]?[0-9]+(\.[0-9]+)?", value or "") for value in values
    ):
        return stats + [None] * 7
    ranked = [None, *sorted(map(Decimal, values))]
    stats += [float(ranked[1]), float(ranked[-1])]
    stats += [
        round_half_up(statistics.mean(ranked[1:])),
        round_half_up(statistics.pstdev(ranked[1:])),
    ]
    quartiles = [ranked[(k * len(values) + 2) // 4] for k in (1, 2, 3)]
    return stats + [
        None if quartile is None else float(quartile) for quartile in quartiles
    ]


TEXTS = st.lists(st.none() | st.text("aB7é😀 .,\n", max_size=7), max_size=40)
NUMBERS = st.lists(
    st.from_regex(r"[-+]?[0-9]{1,3}(\.[0-9]{1,3})?", fullmatch=True), max_size=40
)


@search_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(TEXTS | NUMBERS, min_size=12, max_size=12))
def test_profile_matches_reference_implementation(spark, columns):
    result = profile(
        spark,
        {f"f{i} string": values for i, values in enumerate(columns)},
        max_char_length=4,
    )
    assert_same_rows(
        rows_of(
            result.select(
                "field", *TEXT_METRICS, *LIST_METRICS, *NUMERIC_FIELDS, *QUARTILES
            )
        ),
        [(f"f{i}", *reference_profile(values, 4)) for i, values in enumerate(columns)],
    )
