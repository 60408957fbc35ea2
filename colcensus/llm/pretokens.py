"""Pre-tokenization: split texts into the words within which BPE merges are applied.

A vectorized pass first splits texts at guaranteed pre-token boundaries. Most of the distinct pieces
are then a single plain word. The rest go through the tokenizer's own normalizer and pre-tokenizer,
so the result never depends on the Python runtime's Unicode version.
"""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from colcensus.llm.arrays import (
    RaggedArray,
    dictionary_encode,
    lengths_to_offsets,
    to_numpy,
)
from colcensus.llm.words import NOT_WHITE_SPACE

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = [
    chr(byte if byte in _PRINTABLE else 256 + _NON_PRINTABLE.index(byte))
    for byte in range(256)
]
_SYMBOL_BYTES = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# Prefix that marks a pre-token as a special token. This byte never occurs in UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# The two supported (normalizer, pre_tokenizer) configurations, as they appear in tokenizer files.
_BYTE_LEVEL_CONFIG = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_WORD_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)

# Precomposed Latin and Cyrillic letters whose lowercase form is a single character.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PIECE_CACHE_SIZE = 1 << 15
_MAX_CACHED_PIECE_LENGTH = 40


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the distinct values as bytes, and a row of indices for each text."""

    words: pa.Array
    texts: RaggedArray


def bytes_of_symbols(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_BYTES).encode("latin-1")


class PreTokenizer:
    """Splits texts according to a tokenizer definition. Special tokens become separate pre-tokens."""

    def __init__(self, definition: dict) -> None:
        config = (definition["normalizer"], definition["pre_tokenizer"])
        added_tokens = definition["added_tokens"]
        if config not in (_BYTE_LEVEL_CONFIG, _LOWERCASE_WORD_CONFIG) or not all(
            map(_is_supported_special_token, added_tokens)
        ):
            raise ValueError(
                "only byte-level and lower-case word tokenizers with plain special tokens are supported"
            )
        self._folds = config == _LOWERCASE_WORD_CONFIG
        empty_vocab_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(definition | empty_vocab_config))
        self._split_short = lru_cache(_PIECE_CACHE_SIZE)(self._split)

        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        ambiguous_lead_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in special_tokens
        )
        self._starts_word = (np.arange(256) > 0x20) & ~_build_byte_mask(
            ambiguous_lead_bytes
        )
        self._ends_between = _build_boundary_table(
            special_tokens, single_digits=self._folds
        ).ravel()

    def __call__(self, texts: pa.Array) -> PreTokens:
        text_bytes = RaggedArray.of_bytes(texts)
        boundaries = self._sure_cuts(text_bytes)
        pieces, piece_codes = dictionary_encode(
            RaggedArray(text_bytes.values, boundaries).to_strings()
        )
        is_plain = to_numpy(pc.match_substring_regex(pieces, _PLAIN_WORD))
        plain_words = pieces.filter(is_plain)
        if self._folds:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        fallback_splits = [
            (
                self._split_short(piece)
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._split(piece)
            )
            for piece in pieces.filter(~is_plain).to_pylist()
        ]
        fallback_words = pa.array(
            [word for split in fallback_splits for word in split], pa.large_binary()
        )
        words, word_codes = dictionary_encode(
            pa.concat_arrays([plain_words.cast(pa.large_binary()), fallback_words])
        )
        words_by_piece = RaggedArray.interleave(
            (
                np.flatnonzero(is_plain),
                RaggedArray(
                    word_codes[: len(plain_words)], np.arange(len(plain_words) + 1)
                ),
            ),
            (
                np.flatnonzero(~is_plain),
                RaggedArray(
                    word_codes[len(plain_words) :],
                    lengths_to_offsets([len(split) for split in fallback_splits]),
                ),
            ),
        )
        return PreTokens(
            words,
            words_by_piece.expand(
                RaggedArray(
                    piece_codes, np.searchsorted(boundaries, text_bytes.offsets)
                )
            ),
        )

    def _sure_cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return the byte offsets of guaranteed pre-token boundaries.

        Within a text, these fall before the whitespace character that precedes a word, after it
        unless it is a space, and between the byte pairs marked in the boundary table.
        """
        current_bytes = text_bytes.values[:-1]
        next_bytes = text_bytes.values[1:]
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        precedes_word = (
            ~NOT_WHITE_SPACE.take(current_bytes)
            & self._starts_word.take(next_bytes)
            & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= precedes_word
        is_boundary[1:-1] |= precedes_word & (current_bytes != ord(" "))
        is_boundary[1:-1] |= self._ends_between.take(
            current_bytes.astype(np.uint16) << 8 | next_bytes
        )
        return np.flatnonzero(is_boundary)

    def _split(self, piece: str) -> list[bytes]:
        words = []
        for position, part in enumerate(self._special.split(piece)):
            if position % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                part = (
                    self._library.normalizer.normalize_str(part)
                    if self._folds
                    else part
                )
                words.extend(
                    bytes_of_symbols(word)
                    for word, _ in self._library.pre_tokenizer.pre_tokenize_str(part)
                )
        return words


def _is_supported_special_token(token: dict) -> bool:
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(token[option] for option in options) and token[
        "content"
    ].split() == [token["content"]]


def _build_boundary_table(special_tokens: list[str], single_digits: bool) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a run of letters or digits always ends."""
    char_classes = (string.ascii_letters, string.digits, string.punctuation)
    is_letter, is_digit, is_punct = (
        _build_byte_mask(chars.encode()) for chars in char_classes
    )
    is_boundary = np.outer(is_letter, is_digit | is_punct) | np.outer(
        is_digit, is_letter | is_punct | (is_digit & single_digits)
    )
    for token in special_tokens:
        for current_byte, next_byte in pairwise(token.encode()):
            is_boundary[current_byte, next_byte] = False
    return is_boundary


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
