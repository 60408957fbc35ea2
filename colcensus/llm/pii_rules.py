"""Rule-based PII detection: a regex and a validator for emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "ssn", "iban", "secret", "person", "address")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for valid card numbers."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


# The lookbehinds and possessive quantifiers do not affect what matches. They stop the regex engine
# from retrying at every character of a long run of letters or digits.
_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9]++)++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
_COMPILED_RULES = {
    kind: (regex.compile(pattern), is_valid)
    for kind, (pattern, is_valid) in _RULES.items()
}


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, excluding those that fail validation."""
    return [
        Span(*match.span(), kind)
        for kind, (pattern, is_valid) in _COMPILED_RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
