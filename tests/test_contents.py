import json
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from colcensus import ColumnSet, ProfileOptions
from colcensus.jobs import contents
from colcensus.operators import distributions, missing, nested
from tests.support import assert_same_rows, by_field, column_of, rows_of, table

JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def reference_json_keys(texts):
    def reject_constant(constant):
        raise ValueError(constant)

    values_by_key_and_type = defaultdict(list)
    for text in texts:
        try:
            document = json.loads(
                text or "", parse_int=float, parse_constant=reject_constant
            )
        except ValueError:
            document = None
        if not isinstance(document, dict):
            values_by_key_and_type[None, "invalid" if text else "missing"].append(None)
            continue
        for key, value in document.items():
            values_by_key_and_type[key, JSON_TYPES[type(value)]].append(value)
    for (key, json_type), values in values_by_key_and_type.items():
        stats = (
            (len(set(values)), max(len(value.encode()) for value in values))
            if json_type == "string"
            else (None, None)
        )
        yield key, json_type, len(values), *stats


def test_json_key_profile_matches_strict_parser(spark):
    valid = [
        '{"a": 1, "a": "1", "A": true}',
        '{"a.b": {"x": 1, "x": 2}, "": [1], "n": null}',
        "{}",
        ' {"a": "" }\n',
    ]
    valid += [
        r'{"a": "é\"\\", "ab": "é\"\\"}',
        '{"a": "true", "b": "{", "c": -1e999, "d": false}',
    ]
    valid += [json.dumps({"long": '\\"' * 50_000, "emoji": "😀", "big": 10**50})]
    # Synthetic test data: malformed documents that lenient parsers accept.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"b": 2}',
        "{},{}]",
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 01}', '{"a": 1,}', '{"a": "x\ny"}', '{"a": "x']
    invalid += ['[{"a": 1}]', "[]", "null", "7", '"text"', '""', " "]
    texts = [*valid, *invalid, "", None]
    result = nested.profile_json_keys(column_of(spark, "string", doc=texts))
    assert_same_rows(
        rows_of(result.drop("table_name", "field")), reference_json_keys(texts)
    )


def test_json_key_profile_handles_fuzzed_documents(spark):
    # Synthetic test data: one valid document with random character insertions and deletions.
    valid_json = r'{"a": "x\"y", "b": [1, {"c": null}], "a": -1.5e3, "d": {"e": "\u00e9"}, "f": true}'
    rng, texts = random.Random(2), []
    for _ in range(5000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0e.-+/tn\t'])
                + text[pos + rng.randint(0, 3) :]
            )
        texts.append(text)
    result = nested.profile_json_keys(column_of(spark, "string", doc=texts))
    assert_same_rows(
        rows_of(result.drop("table_name", "field")), reference_json_keys(texts)
    )


def test_json_key_profile_on_sample_tables(spark, duck, data_dir):
    expected = [
        (name, field, *row)
        for name, field in [("films", "extras"), ("events", "props")]
        for row in reference_json_keys(
            text for (text,) in duck.table(name).select(field).fetchall()
        )
    ]
    assert_same_rows(rows_of(contents.json_key_profile(spark, data_dir)), expected)


def test_profiles_nested_leaf_fields_at_any_depth(spark):
    df = table(
        spark,
        "id int, s struct<`a.b`:string, items:array<struct<x:double, tags:array<string>>>>, m map<string,int>",
        [
            (
                1,
                {
                    "a.b": "7",
                    "items": [
                        {"x": 0.0, "tags": ["", None]},
                        {"x": -0.0, "tags": None},
                        None,
                    ],
                },
                [("k", 2)],
            ),
            (
                2,
                {
                    "a.b": None,
                    "items": [
                        {"x": math.nan, "tags": ["t"]},
                        {"x": math.inf, "tags": []},
                    ],
                },
                [],
            ),
            (3, None, None),
        ],
    )
    profile = nested.profile_nested_columns({"t": df, "flat": df.select("id")})
    assert by_field(
        profile, "value_count", "fill_count", "cardinality", "numeric_max"
    ) == {
        "s.a.b": (3, 1, 1, None),
        "s.items[].x": (5, 4, 3, 0.0),
        "s.items[].tags[]": (3, 1, 2, None),
        "m[].key": (1, 1, 1, None),
        "m[].value": (1, 1, 1, 2.0),
    }


def test_collation_ignores_case_accents_and_composition_but_not_spaces(spark):
    names = [
        "Zoë",
        "Zoë",
        "ZOE",
        "zoe ",
        "Straße",
        "strasse",
        "O'Neil",
        "ONeil",
        "",
        None,
    ]
    columns = column_of(spark, "string", name=names, vacant=[])
    result = distributions.compute_collated_modes(
        columns, ProfileOptions(collation="UNICODE_CI_AI")
    )
    assert by_field(result, "cardinality", "binary_cardinality", "modes") == {
        "name": (6, 9, "ZOE, Straße, , O'Neil"),
        "vacant": (0, 0, None),
    }


def test_collated_cardinality_and_modes_on_sample_tables(spark, duck, data_dir):
    def collation_key(text):
        chars = unicodedata.normalize("NFKD", (text or "").casefold())
        return text and "".join(
            char for char in chars if not unicodedata.combining(char)
        )

    result = contents.collated_cardinality_modes(spark, data_dir)
    for name, field, cardinality, binary_cardinality, modes in rows_of(result):
        groups = defaultdict(list)
        for (value,) in duck.table(name).select(field).fetchall():
            groups[collation_key(value)].append(value)
        ranked = sorted(
            (-len(group), key is not None, key and min(group))
            for key, group in groups.items()
        )
        assert cardinality == len(groups.keys() - {None})
        assert binary_cardinality == len(
            {value for group in groups.values() for value in group} - {None}
        )
        assert modes == (
            ", ".join(mode for _, is_not_null, mode in ranked[:5] if is_not_null)
            if cardinality
            else None
        )


@pytest.mark.parametrize("limit", [0, 3, 4])
def test_cardinality_breakdown_includes_only_columns_within_limit(spark, limit):
    cases = {
        "three": ["a", "a", "", "b", None],
        "four": ["a", "b", "c", "d"],
        "many": list(map(str, range(500))),
    }
    expected = [
        (name, name, value, freq, freq / len(values))
        for name, values in cases.items()
        if len(set(values) - {None}) <= limit
        for value, freq in Counter(values).items()
    ]
    assert_same_rows(
        rows_of(
            distributions.compute_cardinality_breakdown(
                column_of(spark, "string", **cases), limit
            )
        ),
        expected,
    )


def test_disguised_missing_values(spark):
    values = [None, "", " \t\r\n", " N/A\n", "NULL", "nan", "-", " ", "--", "n/a.", "0"]
    assert rows_of(
        missing.count_disguised_missing(column_of(spark, "string", v=values))
    ) == [("v", "v", 1, 1, 1, 4, 4)]


def test_missing_combinations_support_more_than_64_columns(spark):
    names = [f"q{number:03d}" for number in range(130)]
    missing_positions = [(), (), (0, 63, 64, 129), (128,)]
    rows = [
        ["" if position in positions else " " for position in range(130)]
        for positions in missing_positions
    ]
    result = missing.count_missing_combinations(
        {"t": table(spark, ", ".join(f"{name} string" for name in names), rows)}
    )
    expected = [
        ("t", "", 0, 2, 0.5),
        ("t", "q000,q063,q064,q129", 4, 1, 0.25),
        ("t", "q128", 1, 1, 0.25),
    ]
    assert_same_rows(rows_of(result), expected)


def test_unknown_column_raises_lookup_error(spark):
    with pytest.raises(LookupError, match="absent"):
        ColumnSet.of({"t": spark.range(1)}, {"t": ["id", "absent"]})
