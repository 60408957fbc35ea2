"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and membership in per-language lexicons.
Learned transition scores add context from neighbouring words. Training needs only document-level
labels: runs of words from different texts are concatenated into synthetic code-switched sequences.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, desc, pmod, xxhash64

from colcensus.functions.names import quoted
from colcensus.llm.adagrad import AdaGrad
from colcensus.llm.arrays import (
    RaggedArray,
    dictionary_encode,
    hash_tuples,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_numpy,
)
from colcensus.llm.chain_crf import LinearChainCRF
from colcensus.llm.tables import (
    extract_excerpt,
    checkpoint_to_folder,
    clean_text_column,
    with_computed_columns,
)
from colcensus.llm.words import Words
from colcensus.operators.frames import lookup_join
from colcensus.workspace import scratch_scope

UNDETERMINED = "und"

_LETTER_BYTES = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_LEXICON_WORDS = 500
_LANGUAGES_PER_FULL_SLICE = 8

_TRAINING_STEPS = 120
_RUNS_PER_STEP = 200
_MEAN_RUN_WORDS = 25
_FEATURE_LEARNING_RATE = 0.2
_TRANSITION_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class WordFeatures:
    """Hashed feature extractor for lowercase words. ``listings`` encodes each ``listed`` word's lexicon membership."""

    listed: pa.Array
    listings: np.ndarray

    def __call__(self, words: pa.Array) -> list[RaggedArray]:
        """Return groups of feature indices. Each group has at least one feature per word."""
        code_points = np.frombuffer(
            RaggedArray.of_bytes(words).values.tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        offsets = lengths_to_offsets(to_numpy(pc.utf8_length(words)))
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        membership_ids = np.append(self.listings, 0)[
            to_numpy(pc.index_in(words, self.listed).fill_null(-1))
        ]

        # Hash the n-gram ending at each character, truncated at the start of the word.
        groups = []
        word_features = [hash_tuples(membership_ids, 0)]
        prev_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            ngrams = mix64(prev_hashes ^ code_points)
            groups.append(RaggedArray(ngrams, offsets))
            prefixes = ngrams[np.minimum(first_idx + length - 1, last_idx)]
            suffixes = ngrams[last_idx]
            word_features += [mix64(prefixes + 1), mix64(suffixes + 2)]
            prev_hashes = np.roll(ngrams, 1)
            prev_hashes[first_idx] = length << 32
        groups.append(
            RaggedArray(
                np.column_stack(word_features).ravel(),
                np.arange(len(words) + 1) * len(word_features),
            )
        )
        return [
            RaggedArray(
                (group.values >> 64 - _FEATURE_BITS).view(np.int64), group.offsets
            )
            for group in groups
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Language identification CRF with feature weights (0.5 MB per language) and transition scores."""

    languages: tuple[str, ...]
    features: WordFeatures
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def memory_weight(self) -> float:
        """Relative memory cost. Each word is scored per language, so more languages require smaller batches."""
        return max(len(self.languages) / _LANGUAGES_PER_FULL_SLICE, 1)

    def word_probabilities(self, words: pa.Array, token_ids: RaggedArray) -> np.ndarray:
        """Return per-token language probabilities. ``token_ids`` has one row of indices into ``words`` per text."""
        if not self.languages or not len(words):
            return np.zeros((len(token_ids.values), max(len(self.languages), 1)))
        is_text_start = np.zeros(len(token_ids.values) + 1, bool)
        is_text_start[token_ids.offsets] = True
        scores = (
            _scores(self.weights, self.features(words)).take(token_ids.values, axis=1).T
        )
        return LinearChainCRF(scores, is_text_start[:-1], self.transitions).marginals()

    def verdicts(self, probabilities: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each row's most likely language and its probability. All-zero rows are undetermined."""
        max_probs = probabilities.max(axis=1)
        lang_indices = np.where(
            max_probs > 0, probabilities.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(lang_indices), np.minimum(
            max_probs, 1.0
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 4000,
    excerpt_length: int = 1000,
    max_languages: int = 200,
) -> LanguageModel:
    """Train on up to ``sample_texts`` labelled texts, using at most ``excerpt_length`` characters of each.

    The sample is drawn from all rows, is roughly balanced across languages, and depends only on the
    texts and labels. Rows with no label or no letters are dropped, and duplicates count once. If no
    rows remain, the model has no languages. Only the ``max_languages`` languages with the most texts
    are kept, which bounds the size of the model sent to executors even if the labels are invalid.
    """
    sample = _sample_training_texts(
        docs, text_col, lang_col, sample_texts, excerpt_length, max_languages
    )
    words, token_ids = _tokenize_words(sample["text"].combine_chunks())
    nonempty_rows = np.flatnonzero(token_ids.lengths)
    languages, labels = np.unique(
        to_numpy(sample["lang"])[nonempty_rows], return_inverse=True
    )
    token_ids = token_ids.take(nonempty_rows)
    features = _build_lexicon_features(words, token_ids, labels)
    emissions = AdaGrad((len(languages), 1 << _FEATURE_BITS), _FEATURE_LEARNING_RATE)
    transitions = AdaGrad((len(languages), len(languages)), _TRANSITION_LEARNING_RATE)
    if len(languages) > 1:
        _maximize_likelihood(emissions, transitions, features(words), token_ids, labels)
    return LanguageModel(
        tuple(languages),
        features,
        emissions.weights,
        transitions.weights.astype(np.float64),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Predict each text's language, adding or replacing the ``lang_pred`` and ``score`` columns.

    Every word is scored, regardless of text length. The prediction is the language with the largest
    expected fraction of words, with ties broken by name, and the score is that fraction. Null texts
    and texts without letters get ``und`` and 0, as do all texts if the model has no languages. All
    rows are preserved, including duplicates, and empty input yields an empty result.
    """

    def predict_batch(batch: pa.Array) -> tuple:
        words, token_ids = _tokenize_words(batch)
        row_indices = token_ids.owners
        expected_counts = [
            np.bincount(row_indices, probs, len(token_ids))
            for probs in model.word_probabilities(words, token_ids).T
        ]
        return model.verdicts((expected_counts / np.maximum(token_ids.lengths, 1)).T)

    return with_computed_columns(
        docs,
        [clean_text_column(text_col)],
        "lang_pred string, score double",
        predict_batch,
        model.memory_weight,
    )


def label_words(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``words`` column listing each lowercased word that has a letter, its predicted language and probability."""

    def label_batch(batch: pa.Array) -> list[pa.Array]:
        words, token_ids = _tokenize_words(batch)
        fields = [
            words.take(token_ids.values),
            *model.verdicts(model.word_probabilities(words, token_ids)),
        ]
        labelled = pa.StructArray.from_arrays(fields, ["word", "lang", "probability"])
        return [
            pa.ListArray.from_arrays(pa.array(token_ids.offsets, pa.int32()), labelled)
        ]

    schema = "words array<struct<word: string, lang: string, probability: double>>"
    return with_computed_columns(
        docs, [clean_text_column(text_col)], schema, label_batch, model.memory_weight
    )


def _sample_training_texts(
    docs: DataFrame,
    text_col: str,
    lang_col: str,
    sample_size: int,
    excerpt_length: int,
    max_languages: int,
) -> pa.Table:
    labelled_df = docs.select(
        col(quoted(lang_col)).cast("string").alias("lang"),
        clean_text_column(text_col).alias("text"),
    )
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    with scratch_scope():
        counts_df = labelled_df.groupBy("lang").agg(
            approx_count_distinct("text").alias("texts")
        )
        counts_df = checkpoint_to_folder(
            counts_df.orderBy(desc("texts"), "lang").limit(max_languages)
        )
        # Approximate a random rank within each language by hashing, to avoid sorting the corpus.
        approx_rank = pmod(xxhash64("text"), col("texts"))
        sampled_df = (
            lookup_join(labelled_df, counts_df, ["lang"])
            .withColumn("turn", approx_rank)
            .where(col("turn") < sample_size)
        )
        excerpts_df = sampled_df.select(
            "turn", "lang", extract_excerpt(col("text"), excerpt_length).alias("text")
        )
        return checkpoint_to_folder(
            excerpts_df.distinct().orderBy("turn", "lang", "text").limit(sample_size)
        ).toArrow()


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary of lowercase words containing a letter, and each text as a row of indices into it."""
    tokens = Words(pc.utf8_lower(texts), _LETTER_BYTES)
    words, codes = dictionary_encode(tokens.strings())
    has_letter = to_numpy(pc.match_substring_regex(words, r"\pL"))
    return words.filter(has_letter), RaggedArray(
        lengths_to_offsets(has_letter)[codes], tokens.offsets
    ).keep(has_letter[codes])


def _build_lexicon_features(
    words: pa.Array, token_ids: RaggedArray, labels: np.ndarray
) -> WordFeatures:
    """Build lexicon features from each language's most frequent words, excluding those it uses only once."""
    labels_by_word = defaultdict(tuple)
    for label in np.unique(labels):
        word_counts = np.bincount(
            token_ids.take(np.flatnonzero(labels == label)).values
        )
        top_word_ids = np.argsort(-word_counts, kind="stable")[:_LEXICON_WORDS]
        for word_id in top_word_ids[word_counts[top_word_ids] > 1]:
            labels_by_word[word_id] += (label,)
    membership_to_id = {
        membership: idx
        for idx, membership in enumerate(sorted(set(labels_by_word.values())), 1)
    }
    membership_ids = np.array(
        [membership_to_id[membership] for membership in labels_by_word.values()],
        np.int64,
    )
    return WordFeatures(
        words.take(np.array(list(labels_by_word), np.int64)), membership_ids
    )


def _scores(weights: np.ndarray, features: list[RaggedArray]) -> np.ndarray:
    """Sum feature weights into emission scores of shape (languages, words)."""
    return sum(
        np.add.reduceat(weights.take(group.values, axis=1), group.offsets[:-1], axis=1)
        for group in features
    )


def _maximize_likelihood(
    emissions: AdaGrad,
    transitions: AdaGrad,
    features: list[RaggedArray],
    token_ids: RaggedArray,
    labels: np.ndarray,
) -> None:
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        sampled_rows = rng.integers(len(token_ids), size=_RUNS_PER_STEP)
        text_lengths = token_ids.lengths[sampled_rows]
        run_lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP), text_lengths
        )
        sequence = token_ids.values[
            concat_ranges(
                token_ids.offsets[sampled_rows]
                + rng.integers(text_lengths - run_lengths + 1),
                run_lengths,
            )
        ]
        targets = np.eye(len(transitions.weights))[
            np.repeat(labels[sampled_rows], run_lengths)
        ]

        batch_features = [group.take(sequence) for group in features]
        crf = LinearChainCRF(
            _scores(emissions.weights, batch_features).T,
            np.arange(len(sequence)) == 0,
            transitions.weights,
        )
        feature_ids, row_indices = zip(
            *((group.values, group.owners) for group in batch_features)
        )
        emissions.climb_features(
            np.concatenate(feature_ids),
            np.concatenate(row_indices),
            targets - crf.marginals(),
        )
        transitions.climb(targets[:-1].T @ targets[1:] - crf.expected_transitions())
