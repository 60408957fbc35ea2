import math
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from colcensus.functions import (
    as_number,
    as_timestamp,
    clip_value,
    exact_ratio,
    is_filled,
    looks_numeric,
    pattern_mask,
    render_text,
    rounded_ratio,
    shape_mask,
)
from tests.support import rows_of, settings, table


def evaluate_expression(spark, expression, values, sql_type="string"):
    return [
        row[0]
        for row in rows_of(
            table(spark, f"v {sql_type}", zip(values)).select(expression)
        )
    ]


def render_rows(df):
    return rows_of(
        df.select(
            *(render_text(col(f.name), f.dataType).alias(f.name) for f in df.schema)
        )
    )


@pytest.mark.parametrize(
    "session",
    [
        {},
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
    ],
    ids=["default", "other zone without ANSI"],
)
def test_renders_canonical_text_for_every_type(spark, session):
    cases = {
        "a boolean": (True, "1"),
        "b tinyint": (-7, "-7"),
        "c decimal(10,2)": (Decimal("2.50"), "2.50"),
        "d decimal(20,10)": (Decimal("1E-9"), "0.0000000010"),
        "e date": (date(1, 2, 3), "0001-02-03"),
        "f timestamp_ntz": (
            datetime(2024, 3, 10, 2, 30, 0, 120000),
            "2024-03-10 02:30:00.12",
        ),
        "g timestamp": (
            datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc),
            "2024-11-03 06:30:00",
        ),
        "h binary": (b"\x00\xab", "00AB"),
        "i array<string>": (["é", None], '["é",null]'),
        "j map<string,int>": ([("k", 1)], '{"k":1}'),
        "k struct<x:int,y:int>": ({"x": None, "y": 2}, '{"y":2}'),
        "l string": (" Zoë\n", " Zoë\n"),
    }
    values, texts = zip(*cases.values())
    nulls = (None,) * len(cases)
    with settings(spark, session):
        assert render_rows(table(spark, ", ".join(cases), [values, nulls])) == [
            texts,
            nulls,
        ]


@pytest.mark.parametrize(
    "sql_type, dtype", [("double", np.float64), ("float", np.float32)]
)
def test_renders_floats_in_shortest_positional_notation(spark, sql_type, dtype):
    limits = np.finfo(dtype)
    rng = np.random.default_rng(1)
    magnitudes = 10 ** rng.uniform(
        math.log10(limits.tiny), math.log10(limits.max), 3000
    )
    edge_cases = [
        17,
        100,
        0.001,
        0.00099,
        1e-5,
        9999999,
        9999999.5,
        1e7,
        12345678.9,
        2**53,
        1e23,
        2e23,
        2**-44,
        1.33,
    ]
    numbers = np.array(
        [*edge_cases, *-magnitudes[:99], *magnitudes, *10 ** rng.uniform(-5, 19, 3000)],
        dtype,
    )
    numbers = np.append(numbers, [limits.max, limits.smallest_subnormal])
    expected = [(np.format_float_positional(number, trim="-"),) for number in numbers]
    assert render_rows(table(spark, f"v {sql_type}", zip(numbers.tolist()))) == expected


def test_special_floating_point_values(spark):
    values = [0.0, -0.0, math.nan, math.inf, -math.inf, None]
    expected = ["0", "0", "NaN", "Infinity", "-Infinity", None]
    assert render_rows(table(spark, "d double, f float", zip(values, values))) == list(
        zip(expected, expected)
    )


def test_clip_value_truncates_by_characters_and_adds_ellipsis_by_byte_length(spark):
    values = ["abc", "abcd", "éé", "😀😀😀😀", "", None]
    assert evaluate_expression(spark, clip_value("v", 3), values) == [
        "abc",
        "abc...",
        "éé...",
        "😀😀😀...",
        "",
        None,
    ]


def test_masks_replace_only_ascii_letters_and_digits(spark):
    values = ["Zé-42x", "ÉA٣😀 bb", "", None]
    assert evaluate_expression(spark, pattern_mask("v"), values) == [
        "Aé-99a",
        "ÉA٣😀 aa",
        "",
        None,
    ]
    assert evaluate_expression(spark, pattern_mask("v", 4), values) == [
        "Aé-9...",
        "ÉA٣😀...",
        "",
        None,
    ]
    assert evaluate_expression(spark, shape_mask("v"), values) == [
        "Aé-9a",
        "ÉA٣😀 a",
        "",
        None,
    ]


def test_is_filled_is_false_only_for_null_and_empty_string(spark):
    assert evaluate_expression(spark, is_filled("v"), [None, "", " ", "0"]) == [
        False,
        False,
        True,
        True,
    ]


def test_number_parsing_accepts_only_digits_with_optional_sign_and_fraction(spark):
    assert evaluate_expression(
        spark, as_number("v"), ["0", "-1", "+3", "007", "2.50"]
    ) == [0, -1, 3, 7, 2.5]
    invalid = ["", " 5", ".5", "5.", "1e5", "12-34", "1,5", "12\n", "NaN", "٣", None]
    assert not any(evaluate_expression(spark, looks_numeric("v"), invalid))
    assert set(evaluate_expression(spark, as_number("v"), invalid)) == {None}


def test_timestamp_parsing_requires_valid_format_and_datetime(spark):
    valid = ["2024-02-29 23:59:59", "0001-01-01 00:00:00", "1582-10-10 00:00:00"]
    lenient_only = ["2024-01-31", "2024-01-31T23:59:59", "2024-01-31 23:59:59.500"]
    invalid = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-31 24:00:00",
        "2024-01-31 23:59:60",
    ]
    invalid += [
        "2024-01-31 23:59:59.1234567",
        "2024-01-31 23:59",
        "2024-01-31\n",
        "2024-1-31",
        "",
        None,
    ]
    values = valid + lenient_only + invalid
    for lenient, accepted in [(False, valid), (True, valid + lenient_only)]:
        expected = [
            datetime.fromisoformat(value) if value in accepted else None
            for value in values
        ]
        assert (
            evaluate_expression(spark, as_timestamp("v", lenient), values) == expected
        )


@pytest.mark.parametrize("digits", [0, 2, 4, 9])
def test_exact_ratio_rounds_half_away_from_zero_without_double_rounding(spark, digits):
    cases = [
        ("1.005", 1),
        ("-1.005", 1),
        ("1", 32),
        ("-1", 32),
        ("5", 2),
        ("2", 3),
        ("0", 7),
        ("0.999999", 1),
    ]
    cases += [("49999999999", 10**15), ("123456789012345678901234.5678", 7)]
    df = table(spark, "a decimal(38,6), b bigint", [(Decimal(a), b) for a, b in cases])
    for (a, b), (result,) in zip(
        cases, rows_of(df.select(exact_ratio("a", "b", digits)))
    ):
        unscaled = math.floor(abs(Fraction(a)) / b * 10**digits + Fraction(1, 2))
        assert Fraction(result) == Fraction(
            -unscaled if a.startswith("-") else unscaled, 10**digits
        )


def test_rounded_ratio_handles_zero_denominator_and_high_precision(spark):
    df = table(spark, "a bigint, b bigint", [(0, 0), (None, 3), (10**15, 3)])
    assert rows_of(df.select(rounded_ratio("a", "b", 30))) == [
        (None,),
        (None,),
        (10**15 / 3,),
    ]
