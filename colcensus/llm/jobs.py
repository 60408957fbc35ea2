"""Jobs that run the corpus operators on the full sample tables with production settings.

Each job takes a SparkSession and the data directory. Large outputs, such as texts and token ids,
are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from colcensus.jobs.estate import read_table
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.embedding_dedup import find_embedding_components
from colcensus.llm.encoding import Lexicon, encode_texts
from colcensus.llm.jaccard_join import find_jaccard_components
from colcensus.llm.language_id import fit_language_model, identify_languages
from colcensus.llm.neighbours import find_nearest_neighbours
from colcensus.llm.packing import split_into_chunks, pack_chunks
from colcensus.llm.pii import find_personal_data, fit_span_model
from colcensus.llm.pii_rules import RULE_KINDS
from colcensus.llm.substring_dedup import remove_repeated_passages
from colcensus.llm.token_counts import count_tokens
from colcensus.llm.url_filter import ALLOW, BLOCK, apply_rules
from colcensus.operators.frames import create_local_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 1024

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and report word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching URL rule."""
    rules = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = Lexicon.build(docs, Vocabulary.load(WORD_TOKENIZER, tokenizer_dir))
    return encode_texts(docs, lexicon, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_personal_data(docs, fit_span_model(docs))
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_rule) AS ruled"
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(ruled, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULE_KINDS
        ),
        sha2(_format_spans("ruled"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, and return each chunk's position and token id checksum."""
    vocabulary = Vocabulary.load(WORD_TOKENIZER, tokenizer_dir)
    chunks = split_into_chunks(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of the documents held out from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 100 = 0"), k=10
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and are linked by a cosine similarity of at least 0.93."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, group_col="label"
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    with_token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(BYTE_TOKENIZER, tokenizer_dir),
    )
    return with_token_counts.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
