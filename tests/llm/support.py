"""Edge-case inputs and plain-Python reference implementations for operator tests."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

from tests.support import table

# Synthetic texts covering empty and blank input, unusual scripts and whitespace, and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "  Two  blanks,\ttab\r\nand a break.\n\n",
    "It's we'RE I'd've ''s rock'n'roll",
    "İstanbul ΣΊΣΥΦΟΣ ǅungla ẞ Straße ÀÉÎ ЁЖИК",
    "cafe\u0301 \u0301alone a=\u0338b ﬁn Å",
    "no\u00a0break \u00a0 wide\u2003 \u3000space \x85next \x1cunit\ufeff",
    "日本語のテキスト、한국어 😀👩‍👩‍👧 ٣٤٥ ½ Ⅷ",
    "a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "nul\x00byte 12345 3.14 !!!??? ...",
    "a" * 3000 + " " + "ab" * 700 + "!" * 100,
]


def create_documents_df(spark, texts: Iterable[str | None]):
    return table(spark, "doc_id long, text string", enumerate(texts))


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@cache
def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the smallest node ID in its connected component."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(adjacency[node])
    return {
        node: (len(neighbours), roots[node]) for node, neighbours in adjacency.items()
    }
