"""Generate labelled passages for an unlabelled corpus by inserting synthetic PII and hard negatives into its text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from colcensus.llm.pii_rules import Span, luhn_sum
from colcensus.llm.pii_segments import SECRET_WORDS, STREET_WORDS, TITLES

# Maps each entity kind to its (value templates, context prefixes). In a template, # is a digit,
# ^ is an uppercase letter, and {name} is a placeholder expanded by _TemplateFiller.
_ENTITY_TEMPLATES = {
    "email": (
        (
            "{user}@{domain}",
            "{user}@{word}.{domain}",
            "{user}@{word}#.{domain}",
            "{user} [at] {word} [dot] {ending}",
            "{user}(at){domain}",
            "{user} (at) {domain}",
            "{user}[at]{word}[dot]{ending}",
        ),
        ("", "", "", "email: ", "mailto:", "contact "),
    ),
    "ip": (
        ("{octet}.{octet}.{octet}.{octet}",) * 3 + (":".join(["{group}"] * 8),),
        ("", "", "", "IP ", "host="),
    ),
    "card": (("{card}",), ("", "", "", "card ", "Visa: ")),
    "phone": (
        (
            "+# (###) ###-####",
            "+# ### ### ####",
            "+#-###-###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ),
        ("", "", "", "call ", "Tel. ", "phone: "),
    ),
    "ssn": (("###-##-####",), ("", "SSN ", "ssn: ")),
    "iban": (
        (
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
            "^^## #### #### #### #### ####",
        ),
        ("", "IBAN ", "account: "),
    ),
    "secret": (
        ("{hex}", "{key}", "{Word}##", "{word}###"),
        ("{secret}=", "{secret}: ", '{secret} = "', "{secret}='"),
    ),
    "person": (("{Word}", "{Word} {Word}", "{Word} {Word}"), ("{title} ", "{title}. ")),
    "address": (
        ("{octet} {Word} {street}", "#### {Word} {Word} {street}"),
        ("", "at ", "address: "),
    ),
}
# Access keys are recognizable by format alone, so they need no context prefix.
_BARE_SECRET = "{capitals}"
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "{octet}",
    "{number}",
    "{number} {Word}",
    "19##",
    "(20##)",
    "19##-20##",
    "#.#",
    "##.##",
    "##.## ##.## ###.## ##.##",
    "{octet}.{octet} {octet}.{octet} {octet}.{octet}",
    "{octet}.{octet}, {octet}.{octet}",
    "#,###,###",
    "# ### ###",
    "$###.##",
    "##%",
    "version #",
    "v#.#.##",
    "#.##.#",
    "#.#.####.###",
    "9##.{octet}.{octet}.3##",
    "^^-^^ #.#",
    "20##-0#-1#",
    "20##-0#-1# ##:##:##",
    "##/##/20##",
    "##.##.20##",
    "##:##",
    "{octet} {octet} {octet} {octet} {octet}",
    "19## 19## 20##",
    "{octet}, {octet}, {number}",
    "ISBN 978-#-###-#####-#",
    "{order}",
    "order {order}",
    "commit {hex}",
    "{hex}",
    "{word}#",
    "{Word}##",
    "#{word}",
    "^^##",
    "@{word}",
    "{word}={number}",
    "https://{domain}/{word}/{number}",
    "{secret} {word}",
    "{secret}. {Word}",
    "{title} {word}",
    "{street} {octet} {word}",
    "{number} {word}. {street}",
)
_FILLER_WORDS = "we have sent the new list to all who asked for it and will write again when there is more".split()


def generate_synthetic_examples(
    context_words: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic passages with their PII spans. ``context_words`` is PII-free running text placed around them."""
    rng = Random(seed)
    context_words = [
        *context_words,
        *_FILLER_WORDS,
        *(f"{word}." for word in _FILLER_WORDS),
        *map(str.title, _FILLER_WORDS),
    ]
    filler = _TemplateFiller(rng)

    def sample_context() -> str:
        start = rng.randrange(len(context_words))
        return "".join(
            f"{word} "
            for word in context_words[start : start + rng.choice((0, 1, 2, 2, 3))]
        )

    for _ in range(num_examples):
        text, spans = sample_context(), []
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice(
                [
                    *_ENTITY_TEMPLATES,
                    "card",
                    "email",
                    "phone",
                    "phone",
                    "secret",
                    *[None] * 9,
                ]
            )
            templates, prefixes = _ENTITY_TEMPLATES.get(
                kind, (_HARD_NEGATIVE_TEMPLATES, ("",))
            )
            template = rng.choice(templates)
            prefix = rng.choice(prefixes)
            if kind == "secret" and rng.random() < 0.3:
                template, prefix = _BARE_SECRET, ""
            open_delim, close_delim = (
                rng.choice(["()", "<>", '""'])
                if not prefix and rng.random() < 0.1
                else ("", "")
            )
            text += filler.fill(prefix) + open_delim
            value = filler.fill(template)
            if kind:
                spans.append(Span(len(text), len(text) + len(value), kind))
            quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            right_context = (
                sample_context().lower() if kind == "person" else sample_context()
            )
            text += f"{value}{quote}{close_delim}{rng.choice(('', '', '', '.', ',', '!'))} {right_context}"
        yield text, spans


class _TemplateFiller:
    """Expands template placeholders with random values."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        username_templates = (
            "{word}",
            "{word}.{word}",
            "{Word}.{Word}",
            "{word}_{word}",
            "{word}##",
            "{word}.##",
            "{word}+{word}",
        )
        self._fields = {
            "#": lambda: rng.choice(string.digits),
            "^": lambda: rng.choice(string.ascii_uppercase),
            "word": lambda: self._drawn(string.ascii_lowercase, 3, 9),
            "Word": lambda: self.fill("{word}").title(),
            "user": lambda: self.fill(rng.choice(username_templates)),
            "ending": lambda: rng.choice(
                ("com", "org", "net", "edu", "de", "fr", "es")
            ),
            "domain": lambda: self.fill("{word}.{ending}"),
            "octet": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
            "number": lambda: self._drawn(string.digits, 1, 11),
            "group": lambda: self._drawn("0123456789abcdef", 3, 4),
            "hex": lambda: self._drawn("0123456789abcdef", 12, 64),
            "key": lambda: self._drawn(string.ascii_letters + string.digits, 8, 48),
            "capitals": lambda: self._drawn(
                string.ascii_uppercase + string.digits, 18, 26
            )
            + self.fill("^#"),
            "card": lambda: self._card_number(0),
            "order": lambda: self._card_number(rng.randint(1, 9)),
            "title": lambda: rng.choice(TITLES),
            "secret": lambda: rng.choice(SECRET_WORDS),
            "street": lambda: rng.choice(STREET_WORDS),
        }

    def fill(self, template: str) -> str:
        return re.sub(
            r"[#^]|\{(\w+)\}",
            lambda match: self._fields[match[1] or match[0]](),
            template,
        )

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _card_number(self, check_digit_offset: int) -> str:
        digits = self.fill("#" * self._random.choice((12, 14, 15, 15, 15, 18)))
        digits += str((check_digit_offset - luhn_sum(digits + "0")) % 10)
        return self._random.choice(("", " ", "-")).join(re.findall(".{1,4}", digits))
