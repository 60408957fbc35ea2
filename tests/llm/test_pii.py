"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colcensus.llm import jobs
from colcensus.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from colcensus.llm.pii_examples import generate_synthetic_examples
from colcensus.llm.pii_rules import find_rule_spans
from colcensus.llm.pii_segments import passages
from colcensus.llm.semi_crf import Lattice
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import rows_of, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ ()_é01",
    "255",
    "256",
    "0001",
    "1.2.",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 555 010",
    "000000",
]


def reference_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and (luhn_sum % 10 or not 12 <= len(digits) <= 19):
                continue
            if kind != "phone" or 9 <= len(digits) <= 15:
                yield *match.span(), kind


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(create_documents_df(spark, []))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert find_rule_spans(text) == list(reference_pii_spans(text))


def test_lattice_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = [(0, 5), (5, 5), (5, 6), (6, 10)]
    segments = [
        (a, b)
        for start, end in bounds
        for a in range(start, end)
        for b in range(a, min(a + 3, end))
    ]
    scores = rng.normal(size=(len(segments), 2))
    transitions = rng.normal(size=(2, 2))

    def score_path(path):
        return sum(scores[step] for step in path) + sum(
            transitions[a[1], b[1]] for a, b in pairwise(path)
        )

    def enumerate_paths(start, end):
        if start == end:
            return [[]]
        steps = [
            (i, label)
            for i, (segment_start, _) in enumerate(segments)
            if segment_start == start
            for label in (0, 1)
        ]
        return [
            [step, *suffix]
            for step in steps
            for suffix in enumerate_paths(segments[step[0]][1] + 1, end)
        ]

    best_path = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((2, 2))
    for paths in (enumerate_paths(*passage_bounds) for passage_bounds in bounds):
        weights = np.exp([score_path(path) for path in paths])
        best_path += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            for step in path:
                marginals[step] += probability
            for prev_step, next_step in pairwise(path):
                transition_counts[prev_step[1], next_step[1]] += probability
    lattice = Lattice(np.diff(bounds).ravel(), *np.array(segments).T)
    assert list(zip(*lattice.best(scores, transitions))) == best_path
    assert all(
        map(
            np.allclose,
            lattice.expectations(scores, transitions),
            (marginals, transition_counts),
        )
    )


def test_exact_match_accuracy_on_held_out_passages(model):
    texts, expected_spans = zip(*generate_synthetic_examples([], 500, seed=1))
    assert (
        np.mean(
            [
                sorted(actual) == expected
                for actual, expected in zip(model.spans(texts), expected_spans)
            ]
        )
        > 0.97
    )


def test_redacts_model_and_rule_spans_and_preserves_clean_text(spark, model):
    redactions = {
        "😀 Write to jo.doe@example.org, or jo [at] example [dot] org.": "😀 Write to [EMAIL], or [EMAIL].",
        "Ring (415) 555-0132 or +44 20 7946 0958 today": "Ring [PHONE] or [PHONE] today",
        "from 10.1.2.3 4111111111111111 was used": "from [IP] [CARD] was used",
        "Dr. Ada Example lives at 12 Sample Street\npassword=0a1b2c3d4e5f6a7b": (
            "Dr. [PERSON] lives at [ADDRESS]\npassword=[SECRET]"
        ),
        "Their number is 000-12-3456.": "Their number is [SSN].",
    }
    clean_texts = [
        "Licensed under CC BY 4.0, version 3, on 2021-03-04 at 10:30.",
        "In 1999 some 1,250,000 people paid $14.50 for 3 tickets; see pages 12-19.",
        "The secret of a good password is its length. Drive 25 miles north.",
    ]
    docs_df = create_documents_df(spark, [*redactions, *clean_texts])
    assert [text for _, text in rows_of(redact_personal_data(docs_df, model))] == [
        *redactions.values(),
        *clean_texts,
    ]


def test_overlapping_spans_are_both_reported_and_redacted_once(spark, model):
    docs_df = create_documents_df(spark, ["see 1.2.3.4@example.org"])
    spans = find_personal_data(docs_df, model).first().spans
    assert [tuple(span) for span in spans] == [
        ("email", 4, 23, True),
        ("ip", 4, 11, True),
    ]
    assert redact_personal_data(docs_df, model).first().text == "see [EMAIL]"


def test_detects_pii_at_end_of_long_texts(spark, model):
    texts = [
        f"{prefix} a@b.org"
        for prefix in ("word " * 600_000, "x" * 500_000, "9" * 500_000, "1, 2; " * 5000)
    ]
    for text, spans in rows_of(
        find_personal_data(create_documents_df(spark, texts), model).select(
            "text", "spans"
        )
    ):
        assert spans[-1] == {
            "kind": "email",
            "start": len(text) - 7,
            "end": len(text),
            "by_rule": True,
        }


@pytest.mark.parametrize("unit", ["@", "1@", "1 ", "1字"])
def test_consecutive_triggers_are_fully_covered_by_bounded_chunks(unit):
    text = unit * 50_000
    chunks = list(passages(text))
    assert max(chunk.end - chunk.start for chunk in chunks) < 2500
    assert "".join(text[chunk.own_start : chunk.own_end] for chunk in chunks) == text


def test_chunking_long_line_does_not_add_or_truncate_spans(model):
    sentence = "barcode 1234567890123456789012345 was sent from 110.120.130.140 to (415) 555-0132 today, "
    sentence_spans = sorted(model.spans([sentence])[0])
    assert [span.kind for span in sentence_spans] == ["ip", "phone"]
    offsets = range(0, 1500 * len(sentence), len(sentence))
    expected = [
        (start + offset, end + offset, kind)
        for offset in offsets
        for start, end, kind in sentence_spans
    ]
    assert sorted(model.spans([sentence * 1500])[0]) == expected


def test_numeric_table_has_no_false_positives(model):
    measurements = np.random.default_rng(0).random((300, 10)) * 300
    assert not any(
        model.spans([" ".join(f"{value:.2f}" for value in row) for row in measurements])
    )


def test_detection_and_redaction_handle_edge_cases(spark, model):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2]
    docs_df = table(spark, "doc_id long, text string, spans string", rows)
    assert rows_of(find_personal_data(docs_df, model)) == [
        (None, text, []) for _, text, _ in rows
    ]
    assert rows_of(redact_personal_data(docs_df, model)) == rows
    assert find_personal_data(docs_df.limit(0), model).isEmpty()


def test_job_reports_all_reference_spans(spark, duck, data_dir):
    texts = dict(
        duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    report = rows_of(jobs.personal_data_report(spark, data_dir))
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected = sorted(reference_pii_spans(texts[doc_id]), key=lambda span: span[0])
        expected_strings = [f"{kind}:{start}:{end}" for start, end, kind in expected]
        assert counts == [
            sum(span[2] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected_strings).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_strings
        ] == expected_strings
        assert not spans or re.search("[0-9@]", texts[doc_id])
