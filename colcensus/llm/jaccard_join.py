"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Links between distinct sets are found by searching an R-tree of count vectors and verifying the
candidate pairs that pass its bound. High-dimensional bounding boxes overlap too much for one tree to
index a whole corpus, so the sets are first assigned to blocks, each with its own trees. The blocking
never misses a similar pair:

1. A document with too few shingles that occur elsewhere cannot have a link and is filtered out.
2. Documents with identical sets are deduplicated into one node.
3. Prefix filtering: with shingles ordered from rare to common, two similar sets share a shingle in
   their prefixes. For each prefix shingle, a node is assigned to the block keyed by that shingle's
   ``leader``, the smallest node id that contains it.
4. For the smaller set, the shared shingle must fall within an even shorter prefix. Two nodes that both
   have it outside that prefix, such as pages generated from the same template, are not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, greatest, inline, lit, nvl

from colcensus.functions import named
from colcensus.llm import graph
from colcensus.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    to_numpy,
)
from colcensus.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from colcensus.llm.sieve import KeyBatch, SharedKeyFinder, TagAggregation
from colcensus.llm.tables import (
    cast_id_column,
    select_texts_with_id,
    keeps_only_result,
    deduplicate_by_id,
    checkpoint_to_folder,
    clean_text_column,
    make_temp_column_name,
    with_computed_columns,
)
from colcensus.llm.words import Words, hash_ngrams
from colcensus.operators.frames import broadcast_if_small, salted_join

_TILE_SHINGLES = 400_000
_GROUP_RANGE = (32, 1024)
_WORDS_PER_BATCH = 1 << 19


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = 512,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds the
    64-bit hashes of its distinct shingles; a document shorter than one shingle uses its whole word
    sequence. Two documents are linked if their Jaccard similarity is at least ``threshold`` (inclusive).
    ``n_links`` is the number of other documents linked directly, and ``component_id`` is the smallest
    id in the connected component. ``tile_rows`` controls task size and does not affect the result.

    Null or blank text has an empty set and no links. Very long text is compared in full. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id and any other columns are
    ignored. Empty input returns an empty result.
    """
    texts = deduplicate_by_id(
        select_texts_with_id(docs, id_col, text_col), "doc_id", col("text")
    )
    return _run_similarity_join(
        texts, threshold, shingle_words, tile_rows, graph.label_items
    ).fillna(0, ["n_links"])


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = 512,
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each connected component.

    All columns are preserved, as are rows with a null id. Links are not counted, which avoids
    all-pairs comparison within large clusters of near-duplicates.
    """
    docs = deduplicate_by_id(docs, id_col, clean_text_column(text_col))
    join_key = make_temp_column_name()
    labels = _run_similarity_join(
        select_texts_with_id(docs, id_col, text_col),
        threshold,
        shingle_words,
        tile_rows,
        graph.connect_items,
    )
    duplicate_ids = labels.where("doc_id != component_id").select(
        col("doc_id").alias(join_key)
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        cast_id_column(id_col) == col(join_key),
        "left_anti",
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.names()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingles = RaggedArray(
        np.empty(len(starts), np.int64), lengths_to_offsets(shingle_counts)
    )
    for length in np.unique(shingle_lengths):
        length_mask = np.repeat(shingle_lengths == length, shingle_counts)
        shingles.values[length_mask] = hash_ngrams(
            word_hashes, starts[length_mask], length
        ).view(np.int64)
    for row in shingles:
        row.sort()
    distinct_indices = find_run_starts(shingles.owners, shingles.values)
    return RaggedArray(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.offsets),
    )


@keeps_only_result
def _run_similarity_join(
    texts: DataFrame,
    similarity: float,
    shingle_words: int,
    tile_rows: int,
    label: Callable,
) -> DataFrame:
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle has at least one word"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    shingle_sets = _build_document_sets(texts, threshold, shingle_words)
    candidates = shingle_sets.where("digest IS NOT NULL")
    duplicate_groups = graph.group_exact_duplicates(candidates, ["digest"])
    nodes = candidates.join(duplicate_groups.where("id = node"), "id").select(
        "node", "copies", "n_shingles", "shingles"
    )
    blocks = _assign_blocks(nodes, threshold)
    load_expr = greatest(col("n_shingles") / _TILE_SHINGLES, lit(1 / tile_rows))
    members = blocks.select(inline("blocks"), "node", load_expr.alias("load"))
    contents = nodes.join(blocks.drop("n_shingles"), "node")
    labels = label(duplicate_groups, members, contents, partial(_find_edges, threshold))
    labelled = shingle_sets.select("id", "n_shingles").join(labels, "id", "left")
    return labelled.withColumn(
        "component_id", nvl("component_id", "id")
    ).withColumnRenamed("id", "doc_id")


@keeps_only_result
def _build_document_sets(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each document's shingle count, plus its set and digest if it may share enough shingles for a link."""

    def extract_keys(batch: pa.RecordBatch) -> KeyBatch:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return KeyBatch(
            shingle_sets.owners,
            shingle_sets.values.view(np.uint64)[:, None],
            np.zeros_like(shingle_sets.values),
        )

    def compute_set_columns(batch: pa.Array, shared_counts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        is_candidate = (
            to_numpy(shared_counts.fill_null(0)) * threshold.denominator
            >= shingle_sets.lengths * threshold.numerator
        )
        candidate_sets = shingle_sets.keep(is_candidate[shingle_sets.owners])
        return (
            shingle_sets.lengths,
            candidate_sets.to_lists(),
            [
                hashlib.sha256(row).digest() if len(row) else None
                for row in candidate_sets
            ],
        )

    count_agg = TagAggregation("shared long", lambda tags: tags.lengths)
    shared_counts_df = checkpoint_to_folder(
        SharedKeyFinder.sized_for(texts).possibly_shared(texts, extract_keys, count_agg)
    )
    with_counts = texts.join(broadcast_if_small(shared_counts_df), "doc_id", "left")
    schema = "n_shingles long, shingles array<long>, digest binary"
    with_sets = with_computed_columns(
        with_counts, [col("text"), col("shared")], schema, compute_set_columns
    )
    return with_sets.selectExpr("doc_id AS id", "n_shingles", "shingles", "digest")


@keeps_only_result
def _assign_blocks(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each candidate node to its ``blocks`` by prefix filtering, with an ``open`` flag for each block."""
    node_shingles = nodes.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("leader")
    )
    shared_shingles = salted_join(
        node_shingles,
        checkpoint_to_folder(shingle_stats.where("holders > 1")),
        ["shingle"],
        "inner",
        rows_per_key="holders",
    )
    # In descending frequency order, the rarest shingle that two sets share has a rank of at least their
    # overlap. At threshold t, the overlap is at least t of either set and 2t / (1 + t) of the smaller one.
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("leader")
    )
    ranked = shared_shingles.groupBy("node", "n_shingles", "holders", "leader").count()
    ranked = ranked.withColumn("rank", F.sum("count").over(frequency_window))
    numerator, denominator = threshold.as_integer_ratio()
    prefix_groups = ranked.where(
        f"rank * {denominator} >= n_shingles * {numerator}"
    ).groupBy("node", "n_shingles", "leader")
    memberships = prefix_groups.agg(
        *named(
            open=f"max(rank) * {numerator + denominator} >= n_shingles * {2 * numerator}"
        )
    )
    return memberships.groupBy("node", "n_shingles").agg(
        *named(blocks="collect_list(struct(leader AS block, open))")
    )


def _find_edges(
    threshold: Fraction, rows: pa.Table, first: np.ndarray, second: np.ndarray
) -> Iterator[tuple]:
    shingle_sets = RaggedArray.of_lists(rows["shingles"])
    sizes = shingle_sets.lengths
    # The bound is tight when there are about as many groups as elements.
    count_vectors = build_count_vectors(
        shingle_sets, int(np.clip(sizes.mean(), *_GROUP_RANGE))
    )
    query_indices, match_indices = CountTree(count_vectors[second]).search(
        count_vectors[first], threshold
    )
    left = first[query_indices]
    right = second[match_indices]
    if first[0] == second[0]:
        left, right = left[left < right], right[left < right]

    is_first_comparison = ~_shares_earlier_block(rows, left, right)
    left = left[is_first_comparison]
    right = right[is_first_comparison]
    is_linked = meets_jaccard_threshold(
        _compute_intersection_sizes(shingle_sets, left, right),
        sizes[left] + sizes[right],
        threshold,
    )
    yield left[is_linked], right[is_linked]


def _shares_earlier_block(
    rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs also compared in a block with a smaller id, where their link is counted instead."""
    block_ids, is_open = map(to_numpy, pc.list_flatten(rows["blocks"]).flatten())
    memberships = RaggedArray(
        block_ids, lengths_to_offsets(to_numpy(pc.list_value_length(rows["blocks"])))
    )
    is_earlier = block_ids < rows["block"][0].as_py()
    return _compute_intersection_sizes(
        memberships.keep(is_earlier), left, right
    ) > _compute_intersection_sizes(
        memberships.keep(is_earlier & ~is_open), left, right
    )


def _compute_intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets, using bitmaps of the elements in multiple sets."""
    overlaps = np.zeros(len(left), np.int64)
    if not len(left) or not len(sets.values):
        return overlaps
    _, codes, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    code_to_bit = np.cumsum(frequencies > 1)
    bits = RaggedArray(code_to_bit[codes], sets.offsets).keep(frequencies[codes] > 1)
    bitmaps = np.zeros((len(sets), code_to_bit[-1] // 64 + 1), np.uint64)
    word_indices, bit_offsets = np.divmod(bits.values, 64)
    np.add.at(
        bitmaps.ravel(),
        bits.owners * bitmaps.shape[1] + word_indices,
        1 << bit_offsets.view(np.uint64),
    )
    batch_size = _WORDS_PER_BATCH // bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    return overlaps
