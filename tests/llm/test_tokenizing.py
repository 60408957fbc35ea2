import json
import tracemalloc
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colcensus.llm import jobs
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.encoding import Lexicon, decode_ids, encode_texts
from colcensus.llm.frequent_words import find_frequent_words
from colcensus.llm.token_counts import TokenCountCache, count_tokens
from colcensus.llm.transducer import compile_lexicon, transduce
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    library_tokenizer,
)
from tests.support import assert_same_rows, plan_of, rows_of, table

parametrize_tokenizers = pytest.mark.parametrize(
    "file", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
)

FRAGMENTS = [
    *" \n\t\r\x0b\xa0\u2003\x85'.,<|>!09aAséÉЖ\u0301日😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "in" * 20,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "A very long text, again and again. " * 70_000,
]


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        ),
        max_size=8,
    )
)
def test_split_merge_and_decode_match_reference_tokenizer(file, texts):
    vocabulary = Vocabulary.load(file)
    words, occurrences = vocabulary.split(pa.array(texts, pa.string()))
    expected = [reference_token_ids(file, text) for text in texts]
    for merge in (vocabulary.merge, vocabulary.merge_cached):
        ids = merge(words).expand(occurrences)
        assert [row.tolist() for row in ids] == expected
    assert vocabulary.decode(ids) == library_tokenizer(file).decode_batch(
        expected, skip_special_tokens=False
    )


@parametrize_tokenizers
def test_character_class_boundaries_match_reference_tokenizer(file):
    texts = list(map("".join, product([*"sA17' <|.\u0301", "<|endoftext|>"], repeat=4)))
    vocabulary = Vocabulary.load(file)
    words, occurrences = vocabulary.split(pa.array(texts))
    ids = vocabulary.merge(words).expand(occurrences)
    assert [row.tolist() for row in ids] == [
        reference_token_ids(file, text) for text in texts
    ]


@parametrize_tokenizers
def test_splitting_long_hex_dump_avoids_allocation_per_pre_token(file):
    vocabulary = Vocabulary.load(file)
    text = "0a1f" * 100_000
    tracemalloc.start()
    _, occurrences = vocabulary.split(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(occurrences.values) == len(text) and peak_bytes < 100 * len(text)


@given(
    st.dictionaries(
        st.binary(min_size=1, max_size=4),
        st.lists(st.integers(0, 2), max_size=4).map(tuple),
    )
)
def test_transducer_accepts_only_lexicon_words(lexicon):
    queries = [
        word + suffix
        for word in [b"a", *lexicon, *(word[:-1] for word in lexicon)]
        for suffix in (b"", b"\0")
    ]
    accepted, ids = transduce(compile_lexicon(lexicon), pa.array(queries))
    assert accepted.tolist() == [word in lexicon for word in queries]
    assert [tuple(row) for row in ids] == [
        lexicon[word] for word in queries if word in lexicon
    ]


def test_transducer_shares_common_suffixes():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    arcs = compile_lexicon(
        {
            stem + suffix: (a, b)
            for stem, a in stems.items()
            for suffix, b in suffixes.items()
        }
    )
    assert len(arcs) == len("wt" + "alk" + "ed" + "ing") + 1


@given(st.lists(st.binary(min_size=1, max_size=18), unique=True))
def test_token_count_cache_contains_only_short_inserted_words(words):
    inserted_words = words[::2]
    lengths = pa.array(map(len, inserted_words), pa.int64()).to_numpy()
    actual = TokenCountCache(pa.array(inserted_words, pa.binary()), lengths).get(
        pa.array(words, pa.binary())
    )
    assert actual.tolist() == [
        len(word) if word in inserted_words and len(word) < 16 else 0 for word in words
    ]


def test_frequent_words_are_counted_over_all_partitions(spark):
    docs_df = create_documents_df(
        spark, [f"Common common second {'x' * i}" for i in range(40)]
    ).repartition(4)
    assert find_frequent_words(
        docs_df, Vocabulary.load(jobs.WORD_TOKENIZER), 2
    ).to_pylist() == [b"common", b"second"]


@parametrize_tokenizers
def test_encode_decode_and_count_handle_edge_cases(spark, file):
    vocabulary = Vocabulary.load(file)
    docs_df = table(
        spark,
        "place int, text string, ids int, n_tokens int",
        [(i, t, 0, 0) for i, t in enumerate(TEXTS)],
    )
    expected_ids = [reference_token_ids(file, text) for text in TEXTS]
    expected_texts = library_tokenizer(file).decode_batch(
        expected_ids, skip_special_tokens=False
    )

    encoded_df = encode_texts(docs_df, Lexicon.build(docs_df, vocabulary, words=20))
    decoded_df = decode_ids(encoded_df, vocabulary).select("place", "ids", "decoded")
    assert [row[1:] for row in sorted(rows_of(decoded_df))] == list(
        zip(expected_ids, expected_texts)
    )
    counts_df = count_tokens(docs_df, vocabulary, table_words=20).select(
        "place", "n_tokens"
    )
    assert sorted(rows_of(counts_df)) == list(enumerate(map(len, expected_ids)))
    assert "Exchange" not in plan_of(counts_df) + plan_of(encoded_df)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_input_without_words(spark, texts):
    docs_df = create_documents_df(spark, texts)
    vocabulary = Vocabulary.load(jobs.WORD_TOKENIZER)
    encoded_df = encode_texts(docs_df, Lexicon.build(docs_df, vocabulary), decoded=True)
    assert rows_of(encoded_df) == [(0, None, [], "")] * len(texts)
    assert rows_of(count_tokens(docs_df, vocabulary)) == [(0, None, 0)] * len(texts)


def test_handles_invalid_utf8_and_unknown_token_ids(spark):
    vocabulary = Vocabulary.load(jobs.BYTE_TOKENIZER)
    # Synthetic input that is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(invalid_utf8_df, vocabulary).first().n_tokens == len(
        reference_token_ids(jobs.BYTE_TOKENIZER, "a\ufffdb")
    )
    ids_df = table(
        spark, "ids array<int>", [([64, None, -7, 999_999, 127, 65],), (None,)]
    )
    assert rows_of(decode_ids(ids_df, vocabulary).select("decoded")) == [
        ("a\ufffdb",),
        ("",),
    ]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(library_tokenizer(jobs.BYTE_TOKENIZER).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(config))


def test_jobs_match_reference_tokenizer(spark, duck, data_dir):
    expected_encodings, expected_counts = [], []
    for doc_id, text in duck.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = reference_token_ids(jobs.WORD_TOKENIZER, text)
        decoded = library_tokenizer(jobs.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), decoded)
        ]
        expected_encodings.append((doc_id, len(ids), *digests))
        num_tokens = len(reference_token_ids(jobs.BYTE_TOKENIZER, text))
        expected_counts.append(
            (doc_id, len(text.encode()), num_tokens, num_tokens > 1024)
        )
    assert_same_rows(rows_of(jobs.encoding_report(spark, data_dir)), expected_encodings)
    assert_same_rows(rows_of(jobs.token_count_report(spark, data_dir)), expected_counts)
