import struct
from random import Random

import pytest

import corpus_pipeline
from colcensus.llm import jobs
from tests.llm.support import reference_token_ids
from tests.support import rows_of, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, n_words int"


def generate_text(seed, syllables, num_words=60):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    first_text, second_text, passage = (
        generate_text(seed, "th ing wh ea ou") for seed in range(3)
    )
    german_text = generate_text(3, "sch keit ü pf zu")
    long_text = generate_text(4, "sch keit ü pf zu", 30_000)
    # The email address is synthetic.
    rows = [
        (0, f"{first_text}\n{passage}", "en"),
        (0, f"{first_text}\n{passage}", "en"),
        (1, f"{first_text}\n{passage} thing", "en"),
        (2, f"{passage}\n{second_text} jo@example.org", None),
        (3, passage, "en"),
        (4, "12 34 !!!", "en"),
        (5, None, "de"),
        (6, "", None),
        (7, long_text, "de"),
        (None, german_text, "de"),
    ]
    table(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, 0, 0) for row in rows]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = {}
    for doc_id, ids in rows_of(
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("piece")
        .select("doc_id", "ids")
    ):
        actual.setdefault(doc_id, []).extend(struct.unpack(f"<{len(ids) // 4}I", ids))
    expected_texts = {
        0: rows[0][1],
        2: f"{second_text} [EMAIL]",
        7: long_text,
        None: german_text,
    }
    assert actual == {
        doc_id: [*reference_token_ids(jobs.WORD_TOKENIZER, text), 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_column_name_collisions_and_empty_input(spark, name, stage):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "some words", None, None, 10, -7, -8), (None,) * 7],
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.count() == (1 if name == "language_id" else 2)
    if stage is not corpus_pipeline.pack:
        assert result_df.dtypes == docs_df.dtypes
        assert (1, "some words", None, None, 10, -7, -8) in rows_of(result_df)
    assert stage(spark, docs_df.limit(0), "").isEmpty()
