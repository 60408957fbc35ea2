"""Byte-pair encoding (BPE) and decoding of a corpus, using a memory-mapped lexicon of its frequent words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from colcensus.functions.names import quoted
from colcensus.llm.arrays import RaggedArray
from colcensus.llm.bpe import Vocabulary
from colcensus.llm.frequent_words import find_frequent_words
from colcensus.llm.shipping import MappedFile, serialize_batch
from colcensus.llm.tables import clean_text_column, with_computed_columns
from colcensus.llm.transducer import compile_lexicon, transduce


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary plus a transducer that looks up the token ids of frequent words, skipping BPE merges."""

    vocabulary: Vocabulary
    transducer: MappedFile

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        words: int = 100_000,
        *,
        text_col: str = "text",
    ) -> Lexicon:
        """Build a lexicon from the ``words`` most frequent pre-tokens in ``docs``. It can be reused on any corpus."""
        frequent_words = find_frequent_words(docs, vocabulary, words, text_col)
        ids = map(tuple, vocabulary.merge(frequent_words).to_lists().to_pylist())
        arcs = compile_lexicon(dict(zip(frequent_words.to_pylist(), ids)))
        return cls(
            vocabulary, MappedFile.publish(docs.sparkSession, serialize_batch(arcs))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        words, occurrences = self.vocabulary.split(texts)
        in_lexicon, lexicon_ids = transduce(self.transducer.open(), words)
        fallback_ids = self.vocabulary.merge(words.filter(~in_lexicon))
        ids = RaggedArray.interleave(
            (np.flatnonzero(in_lexicon), lexicon_ids),
            (np.flatnonzero(~in_lexicon), fallback_ids),
        )
        return ids.expand(occurrences)


def encode_texts(
    docs: DataFrame, lexicon: Lexicon, *, text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Add each text's token ``ids`` and, optionally, their ``decoded`` text, replacing columns with those names.

    The ids match the ``tokenizers`` library with no added special tokens, truncation or padding; a
    special token string in the text is encoded as that token. Null or empty text has no ids and decodes
    to an empty string. Very long texts and words are encoded in full. All rows are returned, including
    duplicates, and empty input returns an empty result.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids = lexicon.encode(texts)
        return (
            (ids.to_lists(), lexicon.vocabulary.decode(ids))
            if decoded
            else (ids.to_lists(),)
        )

    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return with_computed_columns(
        docs, [clean_text_column(text_col)], schema, encode_batch
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode a column of token ids into a ``decoded`` column, replacing any column with that name.

    Special tokens are kept. Nulls and invalid ids are skipped; a null array decodes to an empty string.
    """
    ids = array_compact(col(quoted(ids_col)).cast("array<long>"))
    return with_computed_columns(
        df,
        [ids],
        "decoded string",
        lambda id_lists: [vocabulary.decode(RaggedArray.of_lists(id_lists))],
    )
