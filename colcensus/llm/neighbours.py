"""Approximate nearest neighbour search using multi-probe LSH, ranked by exact Euclidean distance.

Vectors are hash-partitioned by id into shards of bounded size, so bucket skew cannot overload a task.
Each shard builds all hash tables for its own vectors and is searched by blocks of queries. It returns
its top k results per query, which Spark merges into the global top k.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from colcensus.functions.names import quoted
from colcensus.llm.arrays import to_numpy
from colcensus.llm.multiprobe import HashFamily, LSHParams, HashTables
from colcensus.llm.tables import (
    cast_id_column,
    keeps_only_result,
    map_groups,
    deduplicate_by_id,
    checkpoint_to_folder,
)
from colcensus.llm.vectors import is_valid_vector, to_matrix

log = logging.getLogger(__name__)

# Config key for the maximum number of vector components per shard and per query block.
SHARD_VALUES = "spark.colcensus.llm.shardValues"

_MAX_PROBES = 256
_WIDTH_PER_DISTANCE = 2.5
_WIDTH_GROWTH_FACTOR = 1.25
# Per-vector overhead of a shard's hash tables, measured in vector components.
_INDEX_VALUES = 64


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.97,
    sample_queries: int = 128,
    hashing: LSHParams | None = None,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance in double precision, with ties broken by the smaller id. A query
    never matches the row with its own id. If ``hashing`` is omitted, LSH parameters are tuned to reach
    the target ``recall`` for up to ``sample_queries`` queries, measured against all rows.
    Queries with fewer than ``k`` LSH candidates fall back to a full scan.

    Rows are dropped if the id is null or the vector is null, empty, zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored. If ``rows`` or ``queries`` is empty,
    the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall must lie in (0, 1]")
    corpus_df, queries_df = (
        _select_valid_vectors(df, id_col, vector_col) for df in (rows, queries)
    )
    return _search_with_fallback(
        corpus_df, queries_df, k, recall, sample_queries, hashing
    )


def find_exact_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return exact neighbours by full scan, as ground truth for the recall of ``find_nearest_neighbours``."""
    return _search(
        _select_valid_vectors(rows, id_col, vector_col),
        _select_valid_vectors(queries, id_col, vector_col),
        k,
        None,
    )


def compute_recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    hits_df = results_df.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
        .selectExpr("nvl(avg(nvl(hit, 0)), 1)")
        .first()[0]
    )


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = rows.select(
        cast_id_column(id_col).alias("id"), col(quoted(vector_col)).alias("vector")
    )
    return deduplicate_by_id(
        vectors_df.where("id IS NOT NULL"), "id", col("vector")
    ).where(is_valid_vector("vector"))


@keeps_only_result
def _search_with_fallback(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int,
    hashing: LSHParams | None,
) -> DataFrame:
    queries = checkpoint_to_folder(queries)
    hashing = hashing or _tune_lsh_params(
        corpus,
        checkpoint_to_folder(queries.orderBy(xxhash64("id")).limit(sample_queries)),
        k,
        recall,
    )
    results_df = checkpoint_to_folder(_search(corpus, queries, k, hashing))
    fallback_queries_df = checkpoint_to_folder(
        queries.join(
            results_df.where(col("rank") == k), expr("id = query_id"), "left_anti"
        )
    )
    if fallback_queries_df.isEmpty():
        return results_df
    return results_df.join(
        fallback_queries_df, expr("id = query_id"), "left_anti"
    ).union(_search(corpus, fallback_queries_df, k, None))


def _tune_lsh_params(
    corpus: DataFrame, sample_df: DataFrame, k: int, recall: float
) -> LSHParams:
    """Find the smallest slot width, then the fewest probes, that reach the target recall on the sampled queries."""
    # The broadcast and the collect are both bounded by k rows per sampled query.
    ground_truth_df = corpus.join(
        broadcast(checkpoint_to_folder(_search(corpus, sample_df, k, None))),
        expr("id = vec_id"),
    )
    ground_truth_df = ground_truth_df.groupBy("query_id").agg(
        collect_list("vector").alias("nearest"), F.max("score").alias("reach")
    )
    query_rows = ground_truth_df.join(sample_df, expr("id = query_id")).collect()
    max_distances = [row.reach for row in query_rows if 0 < row.reach < math.inf]
    hashing = LSHParams(
        _WIDTH_PER_DISTANCE * float(np.median(max_distances or [1.0])), _MAX_PROBES
    )
    while query_rows:
        required_probes = np.concatenate(
            [
                _count_required_probes(hashing, row.vector, row.nearest)
                for row in query_rows
            ]
        )
        num_probes = np.quantile(required_probes, recall, method="higher")
        if num_probes <= _MAX_PROBES:
            log.info(
                "recall on the sample is %.3f with %d probes a table",
                np.mean(required_probes <= num_probes),
                num_probes,
            )
            return replace(hashing, probes=int(num_probes))
        hashing = replace(hashing, width=hashing.width * _WIDTH_GROWTH_FACTOR)
    return hashing


def _count_required_probes(
    hashing: LSHParams, query: list[float], neighbours: list[list[float]]
) -> np.ndarray:
    """Return the probes per table needed to retrieve each neighbour, or ``hashing.probes + 1`` if it is missed."""
    family = HashFamily(hashing, len(query))
    is_hit = (
        family.buckets(np.array(neighbours, float))[:, None]
        == family.probes(np.array(query, float))
    ).any(axis=2)
    return np.where(is_hit.any(axis=1), is_hit.argmax(axis=1), hashing.probes) + 1


def _search(
    corpus: DataFrame, queries: DataFrame, k: int, hashing: LSHParams | None
) -> DataFrame:
    num_shards = _estimate_num_partitions(corpus)
    num_blocks = _estimate_num_partitions(queries)
    corpus_shards_df = corpus.selectExpr(
        "*",
        "false AS asks",
        f"pmod(hash(id), {num_shards}) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    query_blocks_df = queries.selectExpr(
        "*",
        "true AS asks",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"pmod(hash(id), {num_blocks}) AS block",
    )
    shard_results_df = map_groups(
        corpus_shards_df.union(query_blocks_df).withColumn("length", size("vector")),
        ["shard", "block", "length"],
        partial(_search_shard, k, hashing),
        "query_id long, vec_id long, score double",
        num_shards * num_blocks,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _estimate_num_partitions(vectors_df: DataFrame) -> int:
    values_per_partition = int(
        vectors_df.sparkSession.conf.get(SHARD_VALUES, str(1 << 21))
    )
    return (
        vectors_df.select(F.sum(size("vector") + _INDEX_VALUES)).first()[0] or 0
    ) // values_per_partition + 1


def _search_shard(k: int, hashing: LSHParams | None, rows: pa.Table) -> tuple:
    is_query = to_numpy(rows["asks"])
    if is_query.all() or not is_query.any():
        return [], [], []
    shard = rows.filter(~is_query).sort_by("id")
    query_block = rows.filter(is_query)
    ids = to_numpy(shard["id"])
    vectors = to_matrix(shard["vector"])
    lsh_index = HashTables(hashing, vectors) if hashing else None
    results = []
    for query_id, query in zip(
        to_numpy(query_block["id"]), to_matrix(query_block["vector"])
    ):
        candidates = lsh_index.candidates(query) if lsh_index else np.arange(len(ids))
        candidates = candidates[ids[candidates] != query_id]
        differences = vectors.take(candidates, axis=0)
        differences -= query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        top_k = _argsort_k_smallest(distances, k)
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _argsort_k_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by the lower index."""
    candidates = (
        np.flatnonzero(values <= np.partition(values, k)[k])
        if len(values) > k
        else np.arange(len(values))
    )
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]
