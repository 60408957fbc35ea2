"""Configuration options for profiling."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_CLIP_LENGTH = 100
INFERENCE_MODES = ("strict", "lenient")
MAX_PRECISION = 30


@dataclass(frozen=True)
class ProfileOptions:
    """Options that control profile output and column type inference.

    Attributes:
        max_char_length: Listed values and patterns are clipped to this many characters.
            Counts, lengths and statistics always use the full value.
        max_modes: Number of most frequent values to list.
        max_patterns: Number of patterns in each of the most frequent and least frequent lists.
        precision: Number of decimal places in the fill rate, means and standard deviation.
        inference: ``strict`` infers a numeric or timestamp type only if every row matches it.
            ``lenient`` ignores nulls and empty strings, and also accepts date-only values, a ``T``
            separator and fractional seconds in timestamps.
        collation: Spark collation, such as ``UNICODE_CI_AI``, used for cardinality, modes and
            patterns. The bytewise smallest variant is reported. Defaults to binary comparison.
        exact_statistics: Return the seven numeric statistics as full-precision decimal strings
            instead of doubles. They are omitted for columns with a number longer than 1,000 characters.
        version: Label stored in the ``ver`` field.
    """

    max_char_length: int = DEFAULT_CLIP_LENGTH
    max_modes: int = 5
    max_patterns: int = 5
    precision: int = 4
    inference: str = "strict"
    collation: str | None = None
    exact_statistics: bool = False
    version: str = "1.0.0"

    def __post_init__(self) -> None:
        for name in ("max_char_length", "max_modes", "max_patterns", "precision"):
            value = getattr(self, name)
            if type(value) is not int or value < 0:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value!r}"
                )
        if self.precision > MAX_PRECISION:
            raise ValueError(f"precision must be at most {MAX_PRECISION}")
        if self.inference not in INFERENCE_MODES:
            raise ValueError(
                f"inference must be one of {INFERENCE_MODES}, not {self.inference!r}"
            )

    @property
    def lenient(self) -> bool:
        return self.inference == "lenient"
