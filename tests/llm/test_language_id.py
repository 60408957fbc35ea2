from itertools import pairwise, product

import numpy as np
import pytest

from colcensus.llm import jobs
from colcensus.llm.chain_crf import LinearChainCRF
from colcensus.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import plan_of, rows_of, table

ENGLISH = "the weather was nice and they thought that they should walk with their brother through the town"
GERMAN = "das wetter war schön und sie dachten dass sie mit ihrem bruder durch die stadt gehen sollten"
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{ENGLISH} {ENGLISH}", "en"),
        (f"{GERMAN} {GERMAN}", "de"),
        (GERMAN, None),
        (None, "fr"),
        ("123", "es"),
    ]
    return fit_language_model(table(spark, LABELLED_SCHEMA, rows * 3))


@pytest.mark.parametrize(
    "labels, lengths", [(3, [1, 7, 2, 1, 6, 5, 7, 3]), (20, [1, 3, 2, 4, 1, 3])]
)
def test_forward_backward_matches_brute_force(labels, lengths):
    rng = np.random.default_rng(0)
    scores = 2 * rng.normal(size=(sum(lengths), labels))
    transitions = 2 * rng.normal(size=(labels, labels))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    offsets = np.cumsum([0, *lengths])
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(labels), repeat=end - start)))
        weights = np.exp(
            scores[np.arange(start, end), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        probabilities = (weights / weights.sum())[:, None]
        np.add.at(marginals, (np.arange(start, end), paths), probabilities)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), probabilities)
    crf = LinearChainCRF(scores, np.isin(np.arange(len(scores)), offsets), transitions)
    assert np.allclose(crf.marginals(), marginals) and np.allclose(
        crf.expected_transitions(), transition_counts
    )


def test_label_words_uses_context_in_code_switched_text(spark, model):
    text = "They thought that qqq the weather, und sie qqq dachten dass"
    (words,) = (
        label_words(create_documents_df(spark, [text]), model).select("words").first()
    )
    assert [word.lang for word in words] == ["en"] * 6 + ["de"] * 5
    assert model.languages == ("de", "en")


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{ENGLISH} " * 10_000 + f"{GERMAN} " * 30_000
    prediction = identify_languages(create_documents_df(spark, [text]), model).first()
    assert prediction.lang_pred == "de" and prediction.score == pytest.approx(
        0.74, abs=0.02
    )


def test_identify_languages_handles_edge_cases(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = … € 😀", ENGLISH, ENGLISH]
    docs_df = table(
        spark, "text string, score string", [(text, "clash") for text in texts]
    )
    predictions_df = identify_languages(docs_df, model)
    actual = rows_of(predictions_df)
    assert [text for text, _, _ in actual] == texts
    for text, language, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in model.languages and 0.5 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert plan_of(predictions_df.where("score > 0.5")).count("ArrowEvalPython") == 1
    assert identify_languages(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "rows, verdict",
    [([], ("und", 0)), ([("a", None)], ("und", 0)), ([("a", "en")], ("en", 1))],
)
def test_model_with_zero_or_one_language(spark, rows, verdict):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, rows))
    predictions_df = identify_languages(
        create_documents_df(spark, [GERMAN, None]), model
    ).select("lang_pred", "score")
    assert rows_of(predictions_df) == [verdict, ("und", 0)]


def test_small_training_sample_includes_rare_language(spark):
    rows = [(f"{ENGLISH} {i}", "en") for i in range(3000)] + [(GERMAN, "de")]
    assert fit_language_model(
        table(spark, LABELLED_SCHEMA, rows), sample_texts=20
    ).languages == ("de", "en")


def test_classifies_many_languages_and_excludes_noisy_labels(spark):
    # Synthetic languages, each identified by a unique letter.
    letters = "abcdefghijklmnopqrst"
    rows = [
        (f"{letter}y y{letter}{letter} " * count, letter)
        for letter in letters
        for count in range(5, 10)
    ]
    noisy_rows = [(ENGLISH, str(i)) for i in range(300)]
    model = fit_language_model(
        table(spark, LABELLED_SCHEMA, rows + noisy_rows), max_languages=20
    )
    assert model.languages == tuple(letters)
    predictions_df = identify_languages(
        table(spark, LABELLED_SCHEMA, [*rows, (None, "und"), ("by " * 20_000, "b")]),
        model,
    )
    assert predictions_df.where("lang_pred != lang").isEmpty()


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = (
        jobs.language_predictions(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .where("text IS NOT NULL")
    )
    assert 0.2 < predictions_df.selectExpr("avg(int(held_out))").first()[0] < 0.3
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )
