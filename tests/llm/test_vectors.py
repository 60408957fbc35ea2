from itertools import combinations

import numpy as np
import pytest

from colcensus.llm import jobs, jobs_sql
from colcensus.llm.embedding_dedup import (
    find_embedding_components,
    iter_candidate_tile_pairs,
    compute_principal_axes,
)
from colcensus.llm.multiprobe import LSHParams, HashTables, perturbation_order
from colcensus.llm.neighbours import (
    find_exact_neighbours,
    compute_recall,
    find_nearest_neighbours,
)
from tests.llm.support import reference_connected_components
from tests.support import assert_matches_sql, assert_same_rows, rows_of, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_clustered_vectors(num_vectors, cluster_std, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(25, 24))[rng.integers(25, size=num_vectors)]
    return centroids + cluster_std * rng.normal(size=centroids.shape)


def create_embeddings_df(spark, vectors):
    return table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)],
    )


def reference_nearest_neighbours(ids, vectors, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1)
        nearest = sorted(
            (distance, vec_id)
            for distance, vec_id in zip(distances.tolist(), ids)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        )


def test_components_with_many_tiles_and_duplicates_match_brute_force(spark, cramped):
    vectors = generate_clustered_vectors(450, 0.3) * np.linspace(2, 0.2, 24)
    vectors[::3] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    edges = [
        (i, j)
        for i, j in combinations(range(450), 2)
        if i % 2 == j % 2 and similarities[i, j] >= 0.93
    ]
    expected = [
        (i, count, root, i == root)
        for i, (count, root) in reference_connected_components(
            range(450), edges
        ).items()
    ]
    components_df = find_embedding_components(
        create_embeddings_df(spark, vectors), group_col="label", tile_rows=40
    )
    assert_same_rows(rows_of(components_df), expected)


def test_components_stay_connected_across_tiles_and_panels(spark):
    steps = np.random.default_rng(0).permutation(
        [step for step in range(600) if step % 200 < 190]
    )
    vectors = np.column_stack([np.cos(steps / 100), np.sin(steps / 100)])
    edges = [
        (i, j)
        for i, j in combinations(range(len(steps)), 2)
        if abs(steps[i] - steps[j]) <= 2
    ]
    expected = [
        (i, count, root, i == root)
        for i, (count, root) in reference_connected_components(
            range(len(steps)), edges
        ).items()
    ]
    assert_same_rows(
        rows_of(
            find_embedding_components(
                create_embeddings_df(spark, vectors), np.cos(0.025), tile_rows=8
            )
        ),
        expected,
    )


@pytest.mark.parametrize("second", [range(100), range(100, 200)])
def test_prunes_distant_tiles_without_missing_close_pairs(second):
    projections = np.random.default_rng(0).random(200)
    tile_pairs = list(
        iter_candidate_tile_pairs(
            projections, np.arange(100), np.array(second), tile_rows=10, reach=0.05
        )
    )
    candidates = {
        frozenset((i, j))
        for left_tile, right_tile in tile_pairs
        for i in left_tile
        for j in right_tile
    }
    assert {
        frozenset((i, j))
        for i in range(100)
        for j in second
        if abs(projections[i] - projections[j]) <= 0.05
    } <= candidates
    assert len(tile_pairs) < 35


def test_deduplication_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_rows = [(10 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2)]
    isolated_rows = [
        (1, [3.0, 4.0], None),
        (2, [3.0, 4.0], None),
        (3, [3.0, 4.0], 2),
        (4, [3.0, 4.0, 0.0], 1),
    ]
    # The cosine similarity of the first two vectors is exactly the threshold; 1e300 overflows when squared.
    connected_rows = [
        (5, [1.0, 0.0], 1),
        (6, [3.0, 4.0], 1),
        (6, [3.0, 4.0], 1),
        (7, [0.0, 1e300], 1),
        (None, [1.0, 0.0], 1),
    ]
    vectors_df = table(
        spark, EMBEDDINGS_SCHEMA, invalid_rows + isolated_rows + connected_rows
    ).selectExpr("*", "0 AS id", "0 AS vector", "0 AS kept")
    expected = [(row[0], 0, row[0], True) for row in invalid_rows + isolated_rows]
    expected += [(5, 1, 5, True), (6, 2, 5, False), (7, 1, 5, False)]
    assert_same_rows(
        rows_of(find_embedding_components(vectors_df, 0.6, group_col="label")), expected
    )
    assert find_embedding_components(vectors_df.limit(0)).isEmpty()


def test_principal_axes_are_sorted_by_descending_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 3)) * [1, 30, 5]
    axes = compute_principal_axes(
        create_embeddings_df(spark, vectors).selectExpr("embedding AS vector")
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0] and np.allclose(
        axes.T @ axes, np.eye(3)
    )


def test_deduplication_job_matches_reference_sql(spark, duck, data_dir):
    result = jobs.near_duplicate_embeddings(spark, data_dir).toArrow()
    assert_matches_sql(result, duck, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS)


def test_probes_start_at_nearest_boundaries_and_visit_each_adjacent_bucket_once():
    order = [tuple(np.flatnonzero(row)) for row in perturbation_order(3, 100)]
    assert (
        order[:4] == [(), (0,), (1,), (0, 1)] and len(set(order)) == len(order) == 3**3
    )


def test_more_probes_expand_candidate_set_without_full_scan():
    vectors = generate_clustered_vectors(2000, 0.15)
    single_probe_ids, multi_probe_ids = (
        set(
            HashTables(LSHParams(2.5, probes, tables=8), vectors).candidates(vectors[0])
        )
        for probes in (1, 200)
    )
    assert single_probe_ids < multi_probe_ids and len(multi_probe_ids) < 200


def test_recall_across_multiple_shards(spark, cramped):
    vectors = generate_clustered_vectors(1200, 0.8)
    vectors[::3] = vectors[0]
    vectors_df = create_embeddings_df(spark, vectors)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    exact_df = find_exact_neighbours(vectors_df, queries_df)
    assert_same_rows(
        rows_of(exact_df),
        reference_nearest_neighbours(list(range(1200)), vectors, range(0, 1200, 5), 10),
    )
    approximate_df = find_nearest_neighbours(vectors_df, queries_df, sample_queries=60)
    assert (
        compute_recall(approximate_df, exact_df) >= 0.9
        and approximate_df.count() == 2400
    )
    for query_id, _, neighbour_id, distance in rows_of(approximate_df):
        assert distance == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[neighbour_id]), rel=1e-12
        )


def test_search_handles_invalid_vectors_ties_and_few_candidates(spark):
    rows = [(10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (0, [1.0, 1.0], None),
        (3, [1.0, 2.0], 0),
        (3, [1.0, 2.0], 0),
        (2, [2.0, 1.0], 0),
        (4, [1.0, 1e6], 0),
    ]
    rows += [(5, [1.0], 0), (None, [1.0, 1.0], 0)]
    vectors_df = table(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "0 AS id", "0 AS rank", "0 AS score"
    )
    queries_df = vectors_df.where("vec_id = 0 OR vec_id >= 5")
    for lsh_params in (None, LSHParams(width=0.01, probes=1)):
        neighbours_df = find_nearest_neighbours(
            vectors_df, queries_df, hashing=lsh_params
        )
        assert sorted(rows_of(neighbours_df)) == [
            (0, 1, 2, 1.0),
            (0, 2, 3, 1.0),
            (0, 3, 4, 999_999.0),
        ]
    assert find_nearest_neighbours(vectors_df.limit(0), queries_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, queries_df.limit(0)).isEmpty()


def test_search_job_meets_recall_target(spark, duck, data_dir):
    ids, vectors = zip(
        *duck.sql(
            "SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL"
        ).fetchall()
    )
    expected = {
        (row[0], row[2])
        for row in reference_nearest_neighbours(
            ids, np.array(vectors), [i for i in ids if i % 100 == 0], 10
        )
    }
    actual = {
        (row[0], row[2]) for row in rows_of(jobs.embedding_neighbours(spark, data_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
