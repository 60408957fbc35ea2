from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from colcensus.llm import graph, jobs, jobs_sql
from colcensus.llm.count_tree import CountTree, meets_jaccard_threshold
from colcensus.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_connected_components,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, rows_of, table


def reference_jaccard_groups(texts, threshold="0.8", shingle_size=5):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    return [
        (i, len(shingle_sets[i]), root, degree)
        for i, (degree, root) in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def generate_near_duplicate_chains(seed, num_clusters, num_variants):
    """Generate texts by slightly editing earlier ones, so clusters resemble chains rather than cliques."""
    rng, texts = Random(seed), []
    for _ in range(num_clusters):
        cluster = [[f"w{rng.randrange(30)}" for _ in range(rng.randint(3, 120))]]
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = [
                f"W{rng.randrange(30)}"
            ] * rng.randint(0, 2)
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = rng.poisson(2, (30, 32))[rng.integers(30, size=700)] + (
        rng.random((700, 32)) < 0.3
    )
    query_indices, match_indices = CountTree(points[100:]).search(
        points[:100], Fraction(4, 5)
    )
    overlaps = np.minimum(points[:100, None], points[100:]).sum(axis=2)
    expected_mask = meets_jaccard_threshold(
        overlaps,
        points[:100].sum(axis=1)[:, None] + points[100:].sum(axis=1),
        Fraction(4, 5),
    )
    assert sorted(zip(query_indices, match_indices)) == list(
        zip(*np.nonzero(expected_mask))
    )
    assert 0 < expected_mask.mean() < 0.05


@pytest.mark.parametrize("threshold, size", [("0.8", 5), ("0.55", 1)])
def test_near_duplicate_chains_across_tiles_match_brute_force(
    spark, cramped, threshold, size
):
    texts = [
        *generate_near_duplicate_chains(size, 6, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÀB c",
        "àb C",
        "Àb\nC",
    ]
    texts += [texts[0]] * 100
    components_df = find_jaccard_components(
        create_documents_df(spark, texts), float(threshold), size, tile_rows=12
    )
    assert_same_rows(
        rows_of(components_df), reference_jaccard_groups(texts, threshold, size)
    )


def test_deduplication_keeps_first_document_in_dense_and_chained_components(spark):
    base_words = [f"w{index}" for index in range(150)]
    texts = generate_near_duplicate_chains(3, 3, 60) + [
        " ".join([*base_words[: n % 150], f"x{n}", *base_words[n % 150 :]])
        for n in range(700)
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts), tile_rows=8
    )
    assert sorted(rows_of(deduplicated_df)) == [
        (i, texts[i]) for i, _, root, _ in reference_jaccard_groups(texts) if i == root
    ]


def test_pages_sharing_a_template_are_not_compared_pairwise(spark, monkeypatch):
    template = " ".join(f"t{index}" for index in range(89))
    texts = [
        f"{template} " + " ".join(f"own{page}-{word}" for word in range(15))
        for page in range(300)
    ]
    row_counts = []
    original_map_groups = graph.map_groups
    monkeypatch.setattr(
        graph,
        "map_groups",
        lambda df, *args: row_counts.append(df.count())
        or original_map_groups(df, *args),
    )
    components_df = find_jaccard_components(
        create_documents_df(spark, [*texts, template]), tile_rows=10
    )
    assert_same_rows(
        rows_of(components_df), reference_jaccard_groups([*texts, template])
    )
    assert sum(row_counts) < 1.2 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{index}" for index in range(300_000)]
    short_texts = [" ".join(words[:count]) for count in (24, 20, 16)]
    long_texts = [
        " ".join(part)
        for part in (words, words[30_000:], words[:200_000] + words[:200_000:-1])
    ]
    actual = rows_of(
        find_jaccard_components(create_documents_df(spark, short_texts + long_texts))
    )
    assert_same_rows(actual, reference_jaccard_groups(short_texts + long_texts))
    assert [root for _, _, root, _ in sorted(actual)] == [0, 0, 2, 3, 3, 5]


def test_handles_duplicate_and_null_ids_and_preserves_extra_columns(spark):
    rows = [
        (1, "a b", 1),
        (1, "a b", 1),
        (2, "A B", 2),
        (3, None, 3),
        (4, "", 4),
        (5, "z", 5),
        (5, "a b", 6),
    ]
    docs = table(spark, "id long, text string, doc_id int", [*rows, (None, "a b", 7)])
    expected_rows = [
        (1, "a b", 1),
        (3, None, 3),
        (4, "", 4),
        (5, "z", 5),
        (None, "a b", 7),
    ]
    assert_same_rows(rows_of(drop_near_duplicates(docs, id_col="id")), expected_rows)
    expected_components = [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 1, 5, 0),
    ]
    assert_same_rows(
        rows_of(find_jaccard_components(docs, id_col="id")), expected_components
    )


def test_empty_input_returns_empty_result(spark):
    assert find_jaccard_components(create_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_connected_components_on_long_path_with_shuffled_ids(spark):
    path = Random(0).sample(range(-100, 200), 300)
    edges_df = table(spark, "a long, b long", [*pairwise(path), (500, 501), (7, 7)])
    expected = [(node, -100) for node in path if node != -100] + [(501, 500)]
    assert_same_rows(rows_of(graph.connected_components(edges_df)), expected)


def test_near_duplicate_job_matches_reference_sql(spark, duck, data_dir):
    result = jobs.near_duplicate_documents(spark, data_dir).toArrow()
    assert_matches_sql(result, duck, jobs_sql.NEAR_DUPLICATE_DOCUMENTS)
