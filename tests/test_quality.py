import logging
from datetime import datetime
from decimal import Decimal

import pytest

from colcensus import ColumnSet, FrameSource
from colcensus.operators import checks, inference, rarity, rules
from colcensus.plans import loads
from colcensus.plans.rule_checks import run_catalog_checks
from colcensus.plans.verdicts import CheckFailed, evaluate_column_checks
from tests.support import assert_same_rows, by_field, column_of, rows_of, table


def test_reports_check_result_per_column(spark, store, caplog):
    columns = column_of(
        spark, "string", sound=["a", "A", "a ", None, None], broken=["", "", "x"]
    )
    with caplog.at_level(logging.INFO, "colcensus"):
        report = evaluate_column_checks(
            "unique", columns.names, checks.find_duplicate_values(columns), store()
        )
    assert rows_of(report.rows) == [("broken", "broken", "", 2)]
    assert by_field(report.verdict_table(), "passed") == {
        "sound": (True,),
        "broken": (False,),
    }
    assert caplog.messages == [
        "PASS unique sound(sound)",
        "FAIL unique broken(broken): 1 violations",
    ]
    with pytest.raises(CheckFailed, match="broken"):
        report.require_pass()


def test_duplicate_checks_are_null_safe_and_distinguish_null_from_empty(spark):
    duplicate_rows = [(1, None, []), (None, "x", None)] * 2
    df = table(
        spark, "k int, v string, m map<string,int>", [*duplicate_rows, (1, "", [])]
    )
    assert_same_rows(
        rows_of(checks.find_duplicate_keys(df, ["k"])), [(1, 3, 2), (None, 2, 1)]
    )
    counts = checks.count_duplicate_rows({"t": df, "vacant": df.limit(0)})
    assert_same_rows(rows_of(counts), [("t", 5, 3, 2, 2), ("vacant", 0, 0, 0, 0)])


def test_finds_orphaned_values_per_foreign_key(spark):
    staff = table(spark, "id bigint, boss int", [(1, None), (2, 1), (3, 9), (4, 9)])
    tills = table(spark, "clerk string", zip(["1", "01", "9", None]))
    keys = [
        checks.ForeignKey("staff", "boss", "staff", "id"),
        checks.ForeignKey("tills", "clerk", "staff", "id"),
    ]
    assert_same_rows(
        rows_of(checks.find_orphaned_values({"staff": staff, "tills": tills}, keys)),
        [(*keys[0], "9", 2), (*keys[1], "01", 1), (*keys[1], "9", 1)],
    )


def test_profile_key_containing_null_is_invalid(spark):
    schema = "table_schema string, table_name string, field string, rec_count int, cardinality int"
    profile = table(
        spark,
        schema,
        [("s", "t", "a", 1, 1), ("s", "u", "a", 1, 1), ("s", "t", None, 1, 1)],
    )
    assert rows_of(checks.find_invalid_profile_keys(profile)) == [
        ("s", "t", None, 1, 1, 1, 1, 1)
    ]


def test_catalog_checks_report_constraint_violations(spark, store):
    rows = [(1, None, "éé"), (1, None, "éé"), (2, 1, "abc"), (3, 1, None), (3, 2, None)]
    people = table(spark, "a int, b int, mail string", rows)
    catalog = table(
        spark,
        "table_schema string, table_name string, column_name string, is_nullable string, "
        "character_maximum_length bigint, column_key string",
        [
            ("s", "people", "b", "NO", None, "PRI"),
            ("s", "people", "a", "NO", 0, "PRI"),
            ("s", "people", "mail", "YES", 2, "UNI"),
            ("s", "people", "dropped", "NO", None, "PRI"),
            ("S", "people", "mail", "NO", None, ""),
        ],
    )
    report = run_catalog_checks(
        FrameSource({"people": people}), catalog, ["s"], store()
    )
    assert not report.passed
    assert_same_rows(
        rows_of(store().read().select("field", "rule_name", "violations")),
        [
            ("a", "not_null", 0),
            ("b", "not_null", 2),
            ("a,b", "primary_key", 1),
            ("mail", "max_length", 1),
            ("mail", "unique", 1),
        ],
    )


def test_rules_suggested_from_baseline_validate_new_rows(spark, store):
    schema = "amount int, method string, code string, unused string"
    baseline_df = table(
        spark,
        schema,
        [(1, "cash", "A1", None), (5, "", "B2", None), (3, None, "c", None)],
    )
    new_rows = [
        (5, "Cash", "Z9", "x"),
        (6, None, "99", None),
        (None, "", None, None),
        (0, "cash", "", None),
    ]
    new_df = table(spark, schema, new_rows)
    store().replace(
        rules.suggest_rules(
            ColumnSet.of({"t": baseline_df}), ranged=["amount"], max_values=2
        )
    )
    expected = {
        ("amount", "not_null"): 1,
        ("amount", "range"): 2,
        ("method", "known_values"): 1,
        ("code", "not_null"): 1,
        ("code", "known_patterns"): 2,
    }
    for df, row_count, has_violations in [
        (new_df, 4, True),
        (baseline_df, 3, False),
        (new_df.limit(0), 0, False),
    ]:
        result = rules.check_rules(ColumnSet.of({"t": df}), store().read())
        assert_same_rows(
            rows_of(result),
            [
                ("t", *rule, row_count, count * has_violations)
                for rule, count in expected.items()
            ],
        )


@pytest.mark.usefixtures("any_capacity")
def test_validated_load_splits_valid_and_invalid_rows_idempotently(spark, store):
    source_df = table(
        spark,
        "id int, method string",
        [(1, "")] * 20 + [(1, None), (2, None), (3, ""), (4, "cash")],
    )
    for _ in range(2):
        loads.run_validated_load(
            source_df,
            store("accepted"),
            store("quarantine"),
            key=["id"],
            required=["method"],
        )
    assert_same_rows(rows_of(store("accepted").read()), [(3, ""), (4, "cash")])
    assert_same_rows(
        rows_of(store("quarantine").read()),
        [(1, "", "unique")] * 20
        + [(1, None, "not_null,unique"), (2, None, "not_null")],
    )


def test_typed_load_preserves_precision_and_quarantines_invalid_rows_unchanged(
    spark, store
):
    barcode = "1234567890123456789012"
    valid_rows = [("+007", barcode, "2024-01-31 12:00:00", "1")] * 18 + [
        ("0", "-0.5", "2024-01-31 12:00:00", "x")
    ]
    invalid_row = ("7 ", barcode, "0000-00-00 00:00:00", "y")
    source_df = table(
        spark,
        "qty string, code string, at string, note string",
        [*valid_rows, invalid_row, ("", None, "", "")],
    )
    report = loads.run_typed_load(source_df, store(), store("quarantine"))

    loaded_df = store().read()
    assert dict(loaded_df.dtypes) == {
        "qty": "bigint",
        "code": "decimal(23,1)",
        "at": "timestamp_ntz",
        "note": "string",
    }
    noon = datetime(2024, 1, 31, 12)
    expected = [(7, Decimal(f"{barcode}.0"), noon, "1")] * 18
    expected += [(0, Decimal("-0.5"), noon, "x"), (None, None, None, "")]
    assert_same_rows(rows_of(loaded_df), expected)
    assert rows_of(store("quarantine").read()) == [(*invalid_row, ["qty", "at"])]
    assert by_field(report, "kind", "bad_values", "loaded_values") == {
        "qty": ("numeric", 1, 19),
        "code": ("numeric", 0, 19),
        "at": ("timestamp", 1, 19),
        "note": ("other", 0, 20),
    }


def test_numbers_exceeding_decimal_precision_are_loaded_as_strings(
    spark, store, caplog
):
    barcodes = [str(10**21 + i) for i in range(50)]
    source_df = table(
        spark, "code string", zip([*barcodes, "+0.12345678901234567", "-007.50", ""])
    )
    report = loads.run_typed_load(source_df, store(), store("quarantine"))
    assert_same_rows(
        rows_of(store().read()), zip([*barcodes, "0.12345678901234567", "-7.5", None])
    )
    assert by_field(report, "kind", "loaded_values", "numeric_min") == {
        "code": ("numeric", 52, -7.5)
    }
    assert "loaded as plain text" in caplog.text


def test_range_rules_preserve_bigint_precision_alongside_double_columns(spark, store):
    baseline_df, new_df = (
        table(spark, "id bigint, ratio double", [(2**60 + offset, 0.1)])
        for offset in (0, 1)
    )
    store().replace(
        rules.suggest_rules(ColumnSet.of({"t": baseline_df}), ranged=["id", "ratio"])
    )
    result = rules.check_rules(ColumnSet.of({"t": new_df}), store().read()).where(
        "rule_name = 'range'"
    )
    assert by_field(result, "violations") == {"id": (1,), "ratio": (0,)}


def test_recommends_narrowest_lossless_types(spark):
    columns = column_of(
        spark,
        "string",
        tiny=["-128", "127", ""],
        small=["128"],
        price=["0.5", "-12.25"],
        code=["007", "120"],
        midnight=["2024-01-31 00:00:00", "2024-02-01"],
        moment=["2024-01-31T00:00:00.5"],
        word=["é", "éé"],
        unused=[None],
    )
    assert by_field(inference.recommend_types(columns), "sql_type", "is_required") == {
        "tiny": ("tinyint", False),
        "small": ("smallint", True),
        "price": ("decimal(4,2)", True),
        "code": ("char(3)", True),
        "midnight": ("date", True),
        "moment": ("timestamp", True),
        "word": ("varchar(2)", True),
        "unused": (None, False),
    }


def test_nonconforming_values_are_reported_only_for_strict_majority_type(spark):
    rows = [(4, "1", "1"), (3, "2", "2"), (2, "3", "x"), (1, None, "y")]
    df = table(spark, "id int, most string, half string", rows)
    nonconforming_df = inference.find_nonconforming_values(
        ColumnSet.of({"t": df}).strings()
    )
    assert rows_of(nonconforming_df) == [("t", "most", "numeric", None, 1, 1)]
    assert inference.find_nonconforming_values(
        ColumnSet.of({"t": df.drop("most")}).strings()
    ).isEmpty()


@pytest.mark.usefixtures("any_capacity")
def test_finds_and_scores_rows_with_rare_patterns(spark):
    codes = ["12"] * 16 + ["ab", "cd", "x-1", "Q", None, ""]
    df = table(
        spark,
        "id int, zip string, city string",
        [(row_id, code, "Ulm") for row_id, code in enumerate(codes)],
    )
    columns = ColumnSet.of({"t": df}).strings()
    assert_same_rows(
        rows_of(rarity.find_rare_pattern_rows(columns, max_share=0.1)),
        [("t", "zip", 18, "x-1", "a-9", 1), ("t", "zip", 19, "Q", "A", 1)],
    )
    scores = {
        row_id: rest for row_id, *rest in rows_of(rarity.unusual_row_scores(columns))
    }
    assert len(scores) == len(codes)
    assert scores[20] == [pytest.approx(3.091042453), "zip", 1]
