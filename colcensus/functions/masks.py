"""String truncation, character pattern masks and shape masks."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_replace,
    substring,
    translate,
    when,
)

from colcensus.options import DEFAULT_CLIP_LENGTH

# The suffix appended to truncated values, and the mask symbol for each character class.
TRUNCATION_SUFFIX = "..."
MASK_SYMBOLS = {
    string.digits: "9",
    string.ascii_uppercase: "A",
    string.ascii_lowercase: "a",
}


def clip_value(text: Column | str, max_length: int = DEFAULT_CLIP_LENGTH) -> Column:
    """Truncate to ``max_length`` characters, appending ``...`` if the string exceeds ``max_length`` bytes.

    Truncation counts characters while the length check counts bytes, so a multibyte string can
    get the suffix without being truncated.
    """
    truncated = concat(substring(text, 1, max_length), lit(TRUNCATION_SUFFIX))
    return coalesce(when(octet_length(text) > max_length, truncated), text)


def pattern_mask(text: Column | str, max_length: int = DEFAULT_CLIP_LENGTH) -> Column:
    """Truncate the string, then mask ASCII digits as ``9``, uppercase letters as ``A`` and lowercase as ``a``."""
    symbols = "".join(symbol * len(chars) for chars, symbol in MASK_SYMBOLS.items())
    return translate(clip_value(text, max_length), "".join(MASK_SYMBOLS), symbols)


def shape_mask(text: Column | str) -> Column:
    """Collapse each run of ASCII digits, uppercase or lowercase letters to one symbol, without truncating."""
    for chars, symbol in MASK_SYMBOLS.items():
        text = regexp_replace(text, f"[{chars[0]}-{chars[-1]}]+", symbol)
    return text
