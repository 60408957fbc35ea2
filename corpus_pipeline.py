"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the input
tables. All but the last return documents and preserve the input columns, regardless of
their names. Each stage's output is checkpointed to shared storage, so executor loss
never forces Spark to recompute an earlier stage. Every stage accepts empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from colcensus.jobs.estate import read_table
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.jaccard_join import drop_near_duplicates
from colcensus.llm.jobs import END_OF_DOCUMENT, SEQUENCE_TOKENS, WORD_TOKENIZER
from colcensus.llm.language_id import fit_language_model, identify_languages
from colcensus.llm.packing import split_into_chunks, pack_chunks
from colcensus.llm.pii import fit_span_model, redact_personal_data
from colcensus.llm.substring_dedup import remove_repeated_passages
from colcensus.llm.tables import checkpoint_to_folder, make_temp_column_name
from colcensus.workspace import create_application_dir, scratch_scope

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which at least half the words belong to a single known language.

    Texts that are null, empty or have no letters are dropped. The model is trained on documents with a
    ``lang`` label; if there are none, language identification is skipped and any text with a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return _apply_text_step(
        docs,
        lambda df: identify_languages(df, model).where(
            col("score") >= MIN_LANGUAGE_SHARE
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID and keep the first document in each cluster of exact and near duplicates.

    Rows with a null ID or no words are not treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and drop documents this leaves empty.

    Rows with a null ID or no words pass through unchanged.
    """
    keep_condition = "n_removed = 0 OR n_removed < n_words"
    return _recompute_n_chars(
        _apply_text_step(
            docs,
            lambda df: remove_repeated_passages(df, window=13).where(keep_condition),
        )
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null text stays null."""
    return _recompute_n_chars(redact_personal_data(docs, fit_span_model(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and position in a packed sequence. Null text is treated as empty."""
    chunks_df = split_into_chunks(
        docs, Vocabulary.load(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    packed_df = pack_chunks(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = create_application_dir(spark)
        with scratch_scope():
            docs = checkpoint_to_folder(stage(spark, docs, sf_dir), stage_dir.location)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def _apply_text_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to ``doc_id`` and ``text``, nesting the other columns in a struct to avoid name collisions."""
    passthrough_col = make_temp_column_name()
    result_df = step(
        docs.select(
            "doc_id", "text", struct("*").dropFields("text").alias(passthrough_col)
        )
    )
    return result_df.select(
        *(
            col(name) if name == "text" else col(passthrough_col)[name].alias(name)
            for name in docs.columns
        )
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
