"""Evaluate the content tagger and the anomaly detector on held-out data."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from colcensus.jobs import history, tags
from colcensus.operators.anomalies import compute_daily_metrics, flag_anomalies
from colcensus.operators.tagging import predict_tags, tag_columns, train_tagger
from tests.support import by_field, column_of, rows_of, table


def shape(text):
    return re.sub(
        "[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", text or ""))
    )


def test_held_out_accuracy_meets_shape_only_baseline(spark, duck, data_dir):
    cells = duck.table("tagged_cells").fetchall()
    actual = {
        cell_id: (split, tag)
        for cell_id, split, tag in rows_of(tags.learn_value_tags(spark, data_dir))
    }
    splits = {
        cell_id: "untagged" if tag is None else "train" if cell_id % 5 else "test"
        for cell_id, _, tag in cells
    }
    assert {cell_id: split for cell_id, (split, _) in actual.items()} == splits

    tag_counts_by_shape = defaultdict(Counter)
    tag_counts = Counter()
    predictions_by_text = defaultdict(set)
    for cell_id, text, tag in cells:
        predictions_by_text[text or ""].add(actual[cell_id][1])
        if splits[cell_id] == "train":
            tag_counts_by_shape[shape(text)][tag] += 1
            tag_counts[tag] += 1
    assert all(
        len(predicted) == 1 and predicted <= tag_counts.keys()
        for predicted in predictions_by_text.values()
    )

    def predict_baseline(text):
        return min(
            tag_counts_by_shape.get(shape(text), tag_counts).items(),
            key=lambda item: (-item[1], item[0]),
        )[0]

    held_out = [cell for cell in cells if splits[cell[0]] == "test"]
    correct_count = sum(actual[cell_id][1] == tag for cell_id, _, tag in held_out)
    assert correct_count >= sum(
        predict_baseline(text) == tag for _, text, tag in held_out
    )


@pytest.mark.usefixtures("any_capacity")
def test_prediction_uses_most_specific_context(spark, store):
    # The names and the email address are synthetic test data.
    examples = [
        ("Ann Lee", "person"),
        ("Bo Ray", "person"),
        ("Cy Fox", "person"),
        ("Elm Cross", "city"),
    ]
    examples += [
        ("Oak Cross", "city"),
        ("ann@mail.example", "email"),
        ("", "blank"),
        ("12", None),
    ]
    store().replace(
        train_tagger(table(spark, "text string, tag string", examples), "text", "tag")
    )
    expected = [
        ("Ash Cross", "city", True),
        ("Di Kay", "person", True),
        ("ZOË@POST.EXAMPLE", "email", True),
    ]
    expected += [
        (None, "blank", True),
        ("a@b.c", "email", False),
        ("34", "person", False),
    ]
    df = table(spark, "text string", [row[:1] for row in expected])
    assert set(rows_of(predict_tags(df, "text", store().read()))) == set(expected)


def test_prediction_is_null_without_labeled_examples(spark):
    df = table(spark, "text string, tag string", [("x", None)])
    assert rows_of(predict_tags(df, "text", train_tagger(df, "text", "tag"))) == [
        ("x", None, None, False)
    ]


def test_flags_only_pii_columns_as_sensitive(spark, data_dir):
    result = tags.tag_sensitive_columns(spark, data_dir).where("is_sensitive")
    assert {
        f"{name}.{field}"
        for name, field in rows_of(result.select("table_name", "field"))
    } == {
        *(
            f"members.{field}"
            for field in ("first_name", "last_name", "email", "phone")
        ),
        *(f"members.{field}" for field in ("street", "city", "postal_code")),
        "employees.first_name",
        "employees.last_name",
        "till_imports.cashier",
        "till_imports.contact",
    }


def test_flags_low_cardinality_pii_but_not_ids_of_any_cardinality(
    spark, duck, data_dir, store
):
    def sample_distinct(field, limit):
        sample = duck.sql(
            f"SELECT DISTINCT {field} FROM members ORDER BY md5({field}) LIMIT {limit}"
        )
        return [value for (value,) in sample.fetchall()]

    store().replace(
        train_tagger(
            spark.read.parquet(f"{data_dir}/tagged_cells.parquet"),
            "cell_text",
            "content_tag",
        )
    )
    pii = {
        "surnames": sample_distinct("last_name", 49) * 20,
        "codes": sample_distinct("postal_code", 30),
    }
    ids = {f"ids_{power}": map(str, range(1, 10**power + 1)) for power in (4, 5, 6)}
    non_pii = {
        "five_digits": map(str, range(20_000, 21_000)),
        "plans": ["Weekly", "Monthly", "Yearly", "Express"] * 9,
    }
    tagged = tag_columns(
        column_of(spark, "string", **pii, **ids, **non_pii), store().read()
    )
    actual = by_field(tagged, "is_sensitive", "excused_as", "personal_share")
    assert {
        field for field, (is_sensitive, *_) in actual.items() if is_sensitive
    } == pii.keys()
    assert actual["five_digits"] == (False, "identifier", 1) and actual["plans"] == (
        False,
        "choices",
        1,
    )


def test_flags_injected_anomalies_but_not_weekly_seasonality(spark):
    rng, start = random.Random(11), date(2024, 1, 1)
    outage_day, spike_day, high_null_day, wrong_unit_day = (
        start + timedelta(days) for days in (100, 110, 120, 130)
    )
    rows = []
    for day in (start + timedelta(days) for days in range(150)):
        volume = {outage_day: 0, spike_day: 500}.get(
            day, round(rng.gauss(240 if day.weekday() >= 5 else 80, 6))
        )
        for _ in range(volume):
            method = (
                None
                if rng.random() < (0.7 if day == high_null_day else 0.1)
                else "card"
            )
            rows.append(
                (day, rng.gauss(5, 1) * (100 if day == wrong_unit_day else 1), method)
            )
    metrics = compute_daily_metrics(
        "sales",
        table(spark, "at date, amount double, method string", rows),
        "at",
        ["amount"],
    )
    assert set(
        rows_of(
            flag_anomalies(metrics).where("is_anomaly").select("field", "metric", "day")
        )
    ) == {
        ("*", "volume", outage_day),
        ("*", "volume", spike_day),
        ("method", "fill_rate", high_null_day),
        ("amount", "mean", wrong_unit_day),
    }


def test_anomaly_detection_on_sample_tables_covers_all_rows_and_flags_few_days(
    spark, duck, data_dir
):
    scored = history.detect_profile_anomalies(spark, data_dir)
    metrics = rows_of(scored.select("table_name", "metric", "value", "is_anomaly"))
    for name in ("payments", "rentals"):
        assert sum(row[2] for row in metrics if row[:2] == (name, "volume")) == len(
            duck.table(name)
        )
    assert sum(row[3] for row in metrics) <= 0.01 * len(metrics)


def test_column_tag_accuracy_on_held_out_columns(spark, duck, data_dir):
    actual = rows_of(tags.learn_column_tags(spark, data_dir))
    expected = duck.sql(
        "SELECT column_id, count(*), min(content_tag) FROM tagged_columns GROUP BY ALL"
    ).fetchall()
    assert {row[:3] for row in actual} == set(expected)
    matches = [
        predicted == tag for _, _, tag, split, predicted in actual if split == "test"
    ]
    assert sum(matches) >= 0.85 * len(matches) > 0


def test_detected_feed_incidents_match_reference_sql(spark, duck, data_dir):
    reference_sql = """
        SELECT day, CASE WHEN count(sale_id) < median(count(sale_id)) OVER () / 2 THEN 'missing_rows'
            WHEN count(DISTINCT sale_id) < 0.6 * count(*) THEN 'loaded_twice'
            WHEN 0 IN (count(amount), count(nullif(card_type, '')), count(member_id), count(discs)) THEN 'blank_column'
            WHEN avg(amount) > 100 THEN 'wrong_unit' END AS incident
        FROM (SELECT unnest(range(min(sold_at)::DATE, max(sold_at), INTERVAL 1 DAY))::DATE AS day FROM kiosk_sales)
        LEFT JOIN kiosk_sales ON day = sold_at::DATE GROUP BY day QUALIFY incident IS NOT NULL"""
    result = history.detect_feed_incidents(spark, data_dir).select("day", "incident")
    assert sorted(rows_of(result)) == sorted(duck.sql(reference_sql).fetchall())
