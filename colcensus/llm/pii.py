"""PII detection and redaction using fixed rules and a semi-Markov conditional random field (CRF).

The rules match well-formed emails, IP addresses, card numbers and international phone numbers. The
model detects what they miss: obfuscated emails, local phone numbers, card numbers adjacent to other
digits, identity and account numbers, secrets, names with titles and street addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from colcensus.functions.names import quoted
from colcensus.llm.adagrad import AdaGrad
from colcensus.llm.arrays import iter_weighted_slices, to_numpy
from colcensus.llm.pii_examples import generate_synthetic_examples
from colcensus.llm.pii_rules import KINDS, Span, find_rule_spans
from colcensus.llm.pii_segments import FEATURE_BITS, TRIGGER, Segments, passages
from colcensus.llm.semi_crf import LOG_ZERO
from colcensus.llm.tables import (
    extract_excerpt,
    clean_text_column,
    make_temp_column_name,
    with_computed_columns,
)

# Label 0 is non-entity text; the remaining labels correspond to KINDS.
_NUM_LABELS = 1 + len(KINDS)
_EPOCHS = 3
_EXAMPLES_PER_STEP = 100
_LEARNING_RATE = 0.6
_EXCERPT_LENGTH = 200
_CHARS_PER_BATCH = 40_000


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF with weights per label and hashed feature (2.6 MB in total) and label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> SpanModel:
        """Fit short labelled passages by maximum likelihood. Non-candidate spans are treated as non-entity text."""
        weights = AdaGrad((_NUM_LABELS, 1 << FEATURE_BITS), _LEARNING_RATE)
        transitions = AdaGrad((_NUM_LABELS, _NUM_LABELS), _LEARNING_RATE)
        model = cls(weights.weights, transitions.weights)
        batch_starts = range(0, len(examples), _EXAMPLES_PER_STEP)
        batches = [
            _build_training_batch(examples[start : start + _EXAMPLES_PER_STEP])
            for start in batch_starts
        ]
        for segments, targets, observed_transitions in batches * _EPOCHS:
            marginals, expected_transitions = segments.lattice.expectations(
                model._scores(segments), model.transitions
            )
            segment_indices = np.tile(np.arange(len(targets)), len(segments.features))
            weights.climb_features(
                segments.features.ravel(), segment_indices, targets - marginals
            )
            transitions.climb(observed_transitions - expected_transitions)
        return model

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring segmentation of each text."""
        spans_by_row: list[list[Span]] = [[] for _ in texts]
        row_passages = [
            (row, passage)
            for row, text in enumerate(texts)
            for passage in passages(text)
        ]
        lengths = np.array(
            [passage.end - passage.start for _, passage in row_passages], np.int64
        )
        for batch_slice in iter_weighted_slices(lengths, _CHARS_PER_BATCH):
            segments = Segments(
                [
                    texts[row][passage.start : passage.end]
                    for row, passage in row_passages[batch_slice]
                ]
            )
            best_path, labels = segments.lattice.best(
                self._scores(segments), self.transitions
            )
            for segment, label in zip(best_path[labels > 0], labels[labels > 0]):
                row, passage = row_passages[
                    batch_slice.start + segments.passages[segment]
                ]
                start = passage.start + segments.starts[segment]
                end = passage.start + segments.ends[segment]
                if passage.own_start <= start < passage.own_end:
                    spans_by_row[row].append(
                        Span(int(start), int(end), KINDS[label - 1])
                    )
        return spans_by_row

    def _scores(self, segments: Segments) -> np.ndarray:
        scores_by_label = sum(
            self.weights.take(feature, axis=1) for feature in segments.features
        )
        scores = np.ascontiguousarray(scores_by_label.T, np.float64)
        scores[~segments.is_single, 0] = LOG_ZERO
        scores[~segments.may_be_entity, 1:] = LOG_ZERO
        return scores


def fit_span_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    sample_texts: int = 300,
    num_examples: int = 4000,
) -> SpanModel:
    """Train without manual labels on ``num_examples`` passages of synthetic PII surrounded by corpus words.

    Context words come from short excerpts of at most ``sample_texts`` texts. For manually labelled
    data, use ``SpanModel.fit`` instead.
    """
    texts_df = docs.select(clean_text_column(text_col).alias("text"))
    sampled_df = texts_df.where(
        pmod(xxhash64("text"), lit(max(docs.count(), 1))) < sample_texts
    )
    excerpts_df = sampled_df.select(
        extract_excerpt(col("text"), _EXCERPT_LENGTH).alias("text")
    ).distinct()
    sample = excerpts_df.orderBy(xxhash64("text")).limit(sample_texts).collect()
    context_words = [
        word
        for row in sample
        if not re.search(TRIGGER, row.text)
        for word in row.text.split()
    ]
    return SpanModel.fit(list(generate_synthetic_examples(context_words, num_examples)))


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Detect PII, adding or replacing ``spans``: an array of ``kind``, ``start``, ``end`` and ``by_rule`` structs.

    Offsets are code point positions in the full text, with ``end`` exclusive. Spans are sorted by
    start, then in ``KINDS`` order. All rule-based spans are kept, even if two kinds overlap. A model
    span is added only if it covers text that no other span does. Null or empty texts have no spans,
    and long texts are scanned in full. All rows are preserved, including duplicates, and empty input
    yields an empty result.
    """

    def detect_batch(texts: pa.Array) -> list[list]:
        spans_by_row: list[list] = [[] for _ in range(len(texts))]
        for row, _, spans in _detect_spans(model, texts):
            spans_by_row[row] = [
                (span.kind, span.start, span.end, by_rule)
                for span, by_rule in spans.items()
            ]
        return [spans_by_row]

    schema = (
        "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
    )
    return with_computed_columns(
        docs, [clean_text_column(text_col)], schema, detect_batch
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null texts, texts without spans and all
    other columns are unchanged.
    """
    redacted_col = make_temp_column_name()
    redacted_df = with_computed_columns(
        docs,
        [clean_text_column(text_col)],
        f"{redacted_col} string",
        partial(_redact, model),
    )
    return redacted_df.withColumn(
        text_col, coalesce(col(redacted_col), col(quoted(text_col)))
    ).drop(redacted_col)


def _detect_spans(
    model: SpanModel, texts: pa.Array
) -> Iterator[tuple[int, str, dict[Span, bool]]]:
    """Yield (row index, text, spans) for each text with PII. Spans are sorted and map to True if rule-based."""
    candidate_rows = np.flatnonzero(to_numpy(pc.match_substring_regex(texts, TRIGGER)))
    candidate_texts = texts.take(candidate_rows).to_pylist()
    for row, text, model_spans in zip(
        candidate_rows, candidate_texts, model.spans(candidate_texts)
    ):
        spans = dict.fromkeys(find_rule_spans(text), True)
        is_covered = np.zeros(len(text), bool)
        for span in [
            *spans,
            *sorted(model_spans, key=lambda span: span.start - span.end),
        ]:
            if not is_covered[span.start : span.end].all():
                is_covered[span.start : span.end] = True
                spans.setdefault(span, False)
        if spans:
            yield row, text, dict(
                sorted(
                    spans.items(),
                    key=lambda item: (item[0].start, KINDS.index(item[0].kind)),
                )
            )


def _redact(model: SpanModel, texts: pa.Array) -> list[list]:
    redacted_texts: list[str | None] = [None] * len(texts)
    for row, text, spans in _detect_spans(model, texts):
        redacted_texts[row] = "".join(_iter_redacted_parts(text, spans))
    return [redacted_texts]


def _iter_redacted_parts(text: str, spans: Iterable[Span]) -> Iterator[str]:
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            yield f"{text[cursor : span.start]}[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    yield text[cursor:]


def _build_training_batch(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> tuple[Segments, np.ndarray, np.ndarray]:
    """Return the candidate segments, one-hot labels for the gold segments, and observed label transition counts."""
    segments = Segments([text for text, _ in examples])
    labels = np.where(segments.is_single, 0, -1)
    for passage_idx, (_, spans) in enumerate(examples):
        segment_indices = np.flatnonzero(segments.passages == passage_idx)
        starts = segments.starts[segment_indices]
        ends = segments.ends[segment_indices]
        for span in spans:
            exact_matches = segment_indices[
                (starts == span.start)
                & (ends == span.end)
                & segments.may_be_entity[segment_indices]
            ]
            if len(exact_matches):
                labels[segment_indices[(starts < span.end) & (ends > span.start)]] = -1
                labels[exact_matches] = 1 + KINDS.index(span.kind)
    targets = (labels[:, None] == np.arange(_NUM_LABELS)).astype(np.float64)
    gold_path = np.flatnonzero(labels >= 0)
    gold_path = gold_path[
        np.lexsort((segments.starts[gold_path], segments.passages[gold_path]))
    ]
    is_same_passage = (
        segments.passages[gold_path[:-1]] == segments.passages[gold_path[1:]]
    )
    return (
        segments,
        targets,
        targets[gold_path[:-1][is_same_passage]].T
        @ targets[gold_path[1:][is_same_passage]],
    )
