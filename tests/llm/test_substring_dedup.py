from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colcensus.llm import jobs, jobs_sql
from colcensus.llm.arrays import mix64
from colcensus.llm.recompression import compute_window_cores
from colcensus.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, words_of
from tests.support import assert_matches_sql, assert_same_rows, rows_of, table


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def assert_matches_reference(docs_df, texts, window):
    actual = sorted(rows_of(remove_repeated_passages(docs_df, window)))
    assert [
        (doc_id, words_of(text), *counts) for doc_id, text, *counts in actual
    ] == list(reference_substring_dedup(texts, window))


@settings(max_examples=400, deadline=None)
@given(
    *[
        st.lists(st.integers(0, 2), min_size=min_size, max_size=40)
        for min_size in (1, 0, 0)
    ]
)
def test_window_core_is_independent_of_context(passage, prefix, suffix):
    standalone_core = compute_window_cores(
        mix64(np.array(passage)), np.array([0]), len(passage)
    )
    embedded_core = compute_window_cores(
        mix64(np.array(prefix + passage + suffix)),
        np.array([len(prefix)]),
        len(passage),
    )
    assert standalone_core == embedded_core


def test_adjacent_windows_share_cores():
    word_hashes = mix64(np.arange(20_000))
    assert (
        len(set(compute_window_cores(word_hashes, np.arange(19_000), 13))) < 19_000 / 2
    )
    assert (
        len(set(compute_window_cores(word_hashes, np.arange(19_000), 50))) < 19_000 / 6
    )


@pytest.mark.parametrize("window", [1, 13])
def test_concatenated_and_periodic_texts_match_brute_force(spark, cramped, window):
    rng = Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [
        "a " * 13,
        "a " * 40,
        "a b " * 20,
        "b a b " * 9,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    source_words = [f"w{i}" for i in range(400)]
    for _ in range(120):
        passages = [
            source_words[start : start + rng.randint(10, 18)]
            for start in rng.sample(range(400), 3)
        ]
        texts.append(
            rng.choice(" \n\t").join(word for passage in passages for word in passage)
        )
    assert_matches_reference(
        create_documents_df(spark, texts).repartition(5), texts, window
    )


def test_deduplicates_frequent_passage_and_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    long_text = " ".join(f"long{i:07}" for i in range(200_000))
    texts = [f"{passage if i % 3 == 1 else ''} own{i}" for i in range(300)]
    texts[100], texts[200] = long_text, f"start {long_text[1_200_000:]} {passage}"
    assert_matches_reference(create_documents_df(spark, texts).coalesce(1), texts, 13)


def test_handles_whitespace_edge_case_ids_and_extra_columns(spark):
    rows = [
        (-5, "a b c", "first", 9),
        (2, " keep\tthis a b c\nand  this\n", "second", 9),
        (3, "a b c", "third", 9),
        (3, "a b c", "third", 9),
        (4, "x y z x y z", None, None),
        (4, "a lesser text", None, None),
        (5, None, "null text", 9),
        (None, "a b c", "null id", 9),
    ]
    docs_df = table(spark, "`my.id` long, body string, text string, N_WORDS int", rows)
    deduplicated_df = remove_repeated_passages(
        docs_df, 3, id_col="my.id", text_col="body"
    )
    assert deduplicated_df.columns == ["my.id", "body", "text", "n_words", "n_removed"]
    expected = [
        (-5, "a b c", "first", 3, 0),
        (2, " keep\tthis and  this\n", "second", 7, 3),
        (3, "", "third", 3, 3),
        (4, "x y z x y z", None, 6, 0),
        (5, None, "null text", 0, 0),
        (None, "a b c", "null id", 3, 0),
    ]
    assert_same_rows(rows_of(deduplicated_df), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert_matches_reference(create_documents_df(spark, texts), texts, 13)


def test_job_matches_reference_sql(spark, duck, data_dir):
    assert_matches_sql(
        jobs.repeated_passage_report(spark, data_dir).toArrow(),
        duck,
        jobs_sql.REPEATED_PASSAGE_REPORT,
    )
