"""Candidate span generation and span-level feature extraction for PII detection.

An entity is at most ``MAX_TOKENS`` tokens on one line. It contains a digit or an at sign, or follows
a title or a secret keyword. Text far from any such trigger has only one possible segmentation, so
the model only needs to process the passages around triggers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from colcensus.llm.arrays import hash_tuples, lengths_to_offsets, concat_ranges
from colcensus.llm.pii_rules import luhn_sum
from colcensus.llm.semi_crf import Lattice

MAX_TOKENS = 16
FEATURE_BITS = 16

# Titles that precede a name, keywords that precede a secret, and street name suffixes.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme")
SECRET_WORDS = ("password", "passwd", "secret", "token", "apikey")
STREET_WORDS = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")

# Uses only regex syntax that both Python and Arrow support.
_CUES = "|".join(
    [
        *TITLES,
        *(
            variant
            for word in SECRET_WORDS
            for variant in (word, word.title(), word.upper())
        ),
    ]
)
TRIGGER = rf"[0-9@]+|\[at\]|\(at\)|{_CUES}"

_TRIGGER = re.compile(TRIGGER)
_TOKEN = re.compile(
    r"\[(?:at|dot)\]|\((?:at|dot)\)|[0-9A-Za-zÀ-ÖØ-öø-ɏ]+|[^\W0-9A-Za-z_]+|\S"
)
_REST_OF_WORD = re.compile("[0-9A-Za-zÀ-ÖØ-öø-ɏ]*")
_PUNCTUATION = "@.-+():/,=_\"'"
_WORD_CLASSES = (
    "number",
    "mixed",
    "lower",
    "capital",
    "upper",
    "title",
    "secret",
    "street",
    "other",
)
_CLASSES = (*_WORD_CLASSES, *_PUNCTUATION, "mark")
_CUE_CLASSES = (_CLASSES.index("title"), _CLASSES.index("secret"))
_CONTEXT_CHARS = 120
_CUE_TOKENS = 3
_MAX_PASSAGE_LENGTH = 2000


class Passage(NamedTuple):
    """One model input. Only spans starting in ``[own_start, own_end)`` belong to it; the rest is context."""

    start: int
    end: int
    own_start: int
    own_end: int


def passages(text: str) -> Iterator[Passage]:
    """Yield the passages around triggers, splitting long ones into overlapping chunks of bounded token count."""
    for start, end in _iter_trigger_windows(text):
        own_start = start
        while own_start < end:
            own_end = _REST_OF_WORD.match(
                text, min(own_start + _MAX_PASSAGE_LENGTH, end), end
            ).end()
            context_end = _REST_OF_WORD.match(
                text, min(own_end + 2 * _CONTEXT_CHARS, end), end
            ).end()
            yield Passage(
                max(own_start - _CONTEXT_CHARS, start), context_end, own_start, own_end
            )
            own_start = own_end


def _iter_trigger_windows(text: str) -> Iterator[tuple[int, int]]:
    start = end = 0
    for trigger in _TRIGGER.finditer(text):
        low = max(trigger.start() - _CONTEXT_CHARS, 0)
        high = min(trigger.end() + _CONTEXT_CHARS, len(text))
        low = max(low, text.rfind("\n", low, trigger.start()) + 1)
        if (line_end := text.find("\n", trigger.end(), high)) >= 0:
            high = line_end
        if low >= end:
            if end:
                yield start, end
            start = low
        end = high
    if end:
        yield start, end


class _Token(NamedTuple):
    word: int
    kind: int
    shape: int
    digits: int
    # The token's contribution to a Luhn checksum when followed by an even or an odd number of digits.
    luhn_even: int
    luhn_odd: int
    is_octet: bool
    is_trigger: bool


class Segments:
    """Candidate segments for a batch of passages: every single token and every span that may be an entity."""

    def __init__(self, texts: Sequence[str]) -> None:
        matches_by_text = [list(_TOKEN.finditer(text)) for text in texts]
        token_counts = np.array([len(matches) for matches in matches_by_text], np.int64)
        rows = [
            (*match.span(), *_featurize_token(match[0][: 2 * _CONTEXT_CHARS]))
            for matches in matches_by_text
            for match in matches
        ]
        starts, ends, *columns = (
            np.array(rows, np.int64).reshape(-1, 2 + len(_Token._fields)).T
        )
        tokens = _Token(*columns)
        n_before = concat_ranges(0, token_counts)
        n_after = np.repeat(token_counts, token_counts) - n_before - 1
        adjoins_prev = (starts == np.roll(ends, 1)) & (n_before > 0)

        left, cue, right = _extract_context_features(
            tokens, adjoins_prev, n_before, n_after
        )
        candidates = _iter_candidate_spans(
            tokens, adjoins_prev, np.isin(cue, _CUE_CLASSES), n_after
        )
        first_idx, last_idx, self.may_be_entity, classes, *span_features = map(
            np.concatenate, zip(*candidates)
        )
        features = [
            *span_features,
            classes,
            tokens.shape[first_idx],
            tokens.shape[last_idx],
            tokens.word[last_idx],
            left[first_idx],
            right[last_idx],
            cue[first_idx],
            hash_tuples(classes, cue[first_idx]),
            hash_tuples(classes, cue[first_idx], left[first_idx]),
            hash_tuples(classes, right[last_idx]),
        ]
        hashed_features = [
            hash_tuples(feature, i) >> 64 - FEATURE_BITS
            for i, feature in enumerate(features)
        ]
        self.features = np.array(hashed_features, np.int32)
        self.passages = np.repeat(np.arange(len(texts)), token_counts)[first_idx]
        self.starts = starts[first_idx]
        self.ends = ends[last_idx]
        self.is_single = first_idx == last_idx
        self.lattice = Lattice(token_counts, first_idx, last_idx)


def _iter_candidate_spans(
    tokens: _Token,
    adjoins_prev: np.ndarray,
    follows_cue: np.ndarray,
    n_after: np.ndarray,
) -> Iterator[list]:
    """Yield first and last token indices, an entity candidate mask and feature hashes for each span length."""
    is_word = tokens.kind < len(_WORD_CLASSES)
    can_start = is_word | np.isin(
        tokens.kind, [_CLASSES.index("+"), _CLASSES.index("(")]
    )
    first_idx = np.arange(len(adjoins_prev))
    trigger_cumsum = lengths_to_offsets(tokens.is_trigger)
    state = np.zeros((9, len(first_idx)), np.int64)
    for length in range(1, MAX_TOKENS + 1):
        (
            class_hash,
            shape_hash,
            class_mask,
            n_gaps,
            n_digits,
            n_numbers,
            n_octets,
            luhn_even,
            luhn_odd,
        ) = state
        last_idx = first_idx + length - 1
        has_gap = ~adjoins_prev[last_idx] & (length > 1)
        class_hash[:] = hash_tuples(class_hash, has_gap, tokens.kind[last_idx]).view(
            np.int64
        )
        shape_hash[:] = hash_tuples(shape_hash, has_gap, tokens.shape[last_idx]).view(
            np.int64
        )
        class_mask |= 1 << tokens.kind[last_idx]
        n_gaps += has_gap
        n_digits += tokens.digits[last_idx]
        n_numbers += tokens.digits[last_idx] > 0
        n_octets += tokens.is_octet[last_idx]
        shifted_luhn = np.where(
            tokens.digits[last_idx] % 2, (luhn_odd, luhn_even), (luhn_even, luhn_odd)
        )
        luhn_even[:], luhn_odd[:] = shifted_luhn + (
            tokens.luhn_even[last_idx],
            tokens.luhn_odd[last_idx],
        )

        may_be_entity = (
            can_start[first_idx]
            & is_word[last_idx]
            & (
                follows_cue[first_idx]
                | (trigger_cumsum[last_idx + 1] > trigger_cumsum[first_idx])
            )
        )
        has_card_length = (n_digits >= 12) & (n_digits <= 19)
        columns = [
            first_idx,
            last_idx,
            may_be_entity,
            hash_tuples(class_mask, n_gaps > 0),
            class_hash,
            shape_hash,
            hash_tuples(class_mask, np.minimum(n_digits, 24)),
            hash_tuples(
                class_mask, has_card_length, has_card_length & (luhn_even % 10 == 0)
            ),
            hash_tuples(class_mask, n_numbers, n_octets == n_numbers),
            hash_tuples(n_gaps, length),
        ]
        yield [column[may_be_entity | (length == 1)] for column in columns]
        can_extend = can_start[first_idx] & (n_after[last_idx] > 0)
        first_idx = first_idx[can_extend]
        state = state[:, can_extend]


def _extract_context_features(
    tokens: _Token, adjoins_prev: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
) -> tuple:
    """Return each token's left context, nearest preceding word and right context."""
    left = hash_tuples(
        np.where(n_before > 0, np.roll(tokens.kind, 1), -1),
        adjoins_prev,
        adjoins_prev & np.roll(adjoins_prev, 1),
    )
    adjoins_next = np.roll(adjoins_prev, -1)
    right = hash_tuples(
        np.where(n_after > 0, np.roll(tokens.kind, -1), -1),
        adjoins_next,
        adjoins_next & np.roll(adjoins_prev, -2),
    )
    is_word = tokens.kind < len(_WORD_CLASSES)
    cue_ids = np.where(np.isin(tokens.kind, _CUE_CLASSES), tokens.kind, tokens.word)
    cue = np.zeros(len(adjoins_prev), np.int64)
    for distance in range(_CUE_TOKENS, 0, -1):
        cue = np.where(
            (n_before >= distance) & np.roll(is_word, distance),
            np.roll(cue_ids, distance),
            cue,
        )
    return left, cue, right


@lru_cache(maxsize=1 << 16)
def _featurize_token(token: str) -> _Token:
    kind = _classify_token(token)
    digits = token if kind == "number" else ""
    if kind == "mixed":
        shape_key = (
            len(token).bit_length(),
            token.isupper(),
            bool(re.fullmatch("[0-9a-f]+", token)),
        )
    else:
        shape_key = (
            len(token).bit_length()
            if kind in ("upper", "other")
            else min(len(digits), 20)
        )
    return _Token(
        word=zlib.crc32(
            (kind if kind in ("number", "mixed") else token.lower()).encode()
        ),
        kind=_CLASSES.index(kind),
        shape=zlib.crc32(f"{kind}{shape_key}".encode()),
        digits=len(digits),
        luhn_even=luhn_sum(digits),
        luhn_odd=luhn_sum(digits + "0"),
        is_octet=0 < len(digits) <= 3 and int(digits) <= 255,
        is_trigger=kind in ("number", "mixed", "@"),
    )


def _classify_token(token: str) -> str:
    if not token[0].isalnum():
        symbol = {"at": "@", "dot": "."}.get(token[1:-1], token)
        return symbol if symbol in _PUNCTUATION else "mark"
    if re.search("[0-9]", token):
        return "number" if token.isdecimal() else "mixed"
    checks = {
        "title": token in TITLES,
        "secret": token.lower() in SECRET_WORDS,
        "street": token in STREET_WORDS,
        "lower": token.islower(),
        "capital": token.istitle(),
        "upper": token.isupper(),
    }
    return next((kind for kind, matched in checks.items() if matched), "other")
