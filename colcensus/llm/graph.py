"""Compute link counts and connected components from blocks of candidate duplicates.

The full edge list is never materialized. Each block is split into tiles of bounded size, and each
tile pair is compared in one call that returns only each item's link count and the smallest item
connected to it. Even a skewed block with a third of all items is thus distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, nvl

from colcensus.functions import named
from colcensus.llm.arrays import to_numpy
from colcensus.llm.tables import keeps_only_result, map_groups, checkpoint_to_folder
from colcensus.operators.frames import lookup_join

# Takes the rows of two tiles and each tile's row indices; yields the indices of linked rows in any
# number of batches. A tile is also compared with itself, in which case each pair must be yielded once.
EdgeFinder = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

_TILE_PAIRS_PER_TASK = 64


def group_exact_duplicates(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group items by ``keys`` and map each ``id`` to its group's smallest id (``node``) and size (``copies``)."""
    items = items.select("id", *keys)
    groups = items.groupBy(*keys).agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    joined = lookup_join(items, checkpoint_to_folder(groups.where("copies > 1")), keys)
    return checkpoint_to_folder(
        joined.selectExpr("id", "nvl(node, id) AS node", "nvl(copies, 1) AS copies")
    )


def label_items(
    classes: DataFrame,
    members: DataFrame,
    contents: DataFrame,
    find_links: EdgeFinder,
    pairs_per_task: int = _TILE_PAIRS_PER_TASK,
) -> DataFrame:
    """Return ``id``, ``component_id`` and ``n_links`` for each item in ``classes``.

    ``classes`` is the output of :func:`group_exact_duplicates`. ``members`` has the columns ``block``,
    ``node``, ``load`` (the fraction of a tile that the node occupies) and ``open``. Two members of a
    block are compared if either has ``open`` set. ``contents`` has ``node``, ``copies`` and any columns
    required by ``find_links``. Each task processes about ``pairs_per_task`` pairs of full tiles.
    """
    tile_results = _compare_in_tiles(members, contents, find_links, pairs_per_task)
    components = connected_components(tile_results.select("node", "root"))
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = lookup_join(
        classes,
        checkpoint_to_folder(link_counts.join(components, "node", "left")),
        ["node"],
    )
    return labelled.selectExpr(
        "id", "nvl(root, node) AS component_id", "nvl(links, 0) + copies - 1 AS n_links"
    )


def connect_items(
    classes: DataFrame, members: DataFrame, contents: DataFrame, find_links: EdgeFinder
) -> DataFrame:
    """Return the same components as :func:`label_items`, without link counts.

    Runs in linear time on a large cluster of near-duplicates. The first pass compares a block's nodes
    with a single tile of ``open`` nodes. The second pass can then skip pairs within the block's
    largest component; all other pairs are still compared.
    """
    large_blocks = checkpoint_to_folder(
        members.where("open")
        .groupBy("block")
        .agg(*named(tiles="ceil(sum(load))"))
        .where("tiles > 1")
    )
    with_tile_counts = lookup_join(members, large_blocks, ["block"])
    in_first_tile = expr("open AND pmod(hash(node), nvl(tiles, 1)) = 0")
    tile_results = _compare_in_tiles(
        with_tile_counts.withColumn("open", in_first_tile), contents, find_links
    )
    components = connected_components(tile_results.select("node", "root"))
    if not large_blocks.isEmpty():
        remaining_members = with_tile_counts.where(
            col("tiles").isNotNull() & ~in_first_tile
        )
        tile_results = _compare_in_tiles(
            _minimize_open_members(remaining_members, components), contents, find_links
        )
        components = connected_components(
            components.union(tile_results.select("node", "root"))
        )
    return lookup_join(classes, components, ["node"]).selectExpr(
        "id", "nvl(root, node) AS component_id"
    )


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest id (``root``), omitting the roots.

    Each iteration makes every node's smallest neighbour its parent, halves the tree heights and moves
    the other edges to their endpoints' parents (Liu and Tarjan, 2019), until every tree is a star.
    """
    edges = links.toDF("one", "other")
    while True:
        edges = edges.where("one != other").selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
        edges = checkpoint_to_folder(edges.distinct())
        parents = checkpoint_to_folder(
            edges.groupBy("high").agg(F.min("low").alias("above_high"))
        )
        edges_with_parents = lookup_join(
            lookup_join(edges, parents, ["high"]),
            parents.toDF("low", "above_low"),
            ["low"],
        )
        if edges_with_parents.where(
            "low != above_high OR above_low IS NOT NULL"
        ).isEmpty():
            return parents.toDF("node", "root")
        edges = edges_with_parents.selectExpr(
            "if(low = above_high, high, above_high) AS one",
            "nvl(above_low, low) AS other",
        )


def _minimize_open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``open`` only on members outside their block's largest component, if that leaves fewer members open."""
    with_roots = members.join(components, "node", "left").withColumn(
        "root", nvl("root", "node")
    )
    component_sizes = with_roots.groupBy("block", "root").agg(
        *named(nodes="count(1)", opened="count_if(open)")
    )
    largest_component_agg = named(
        largest="if(sum(nodes) - max(nodes) < sum(opened), max_by(root, nodes), NULL)"
    )
    with_largest = lookup_join(
        with_roots,
        checkpoint_to_folder(
            component_sizes.groupBy("block").agg(*largest_component_agg)
        ),
        ["block"],
    )
    return with_largest.selectExpr(
        "block", "node", "load", "nvl(root != largest, open) AS open"
    )


def _compare_in_tiles(
    members: DataFrame,
    contents: DataFrame,
    find_links: EdgeFinder,
    pairs_per_task: int = _TILE_PAIRS_PER_TASK,
) -> DataFrame:
    """Compare each ``open`` member with the rest of its block, returning ``node``, ``root`` and ``links`` rows.

    ``root`` is a node in the same component. Each link is weighted by the ``copies`` of its other endpoint.
    """
    block_sizes = members.groupBy("block").agg(
        *named(
            nodes="count(1)",
            total="sum(load)",
            open_tiles="least(ceil(sum(if(open, load, 0))), count_if(open))",
            other_tiles="least(ceil(sum(if(open, 0, load))), count_if(NOT open))",
        )
    )
    block_sizes = checkpoint_to_folder(
        block_sizes.where("nodes > 1 AND open_tiles > 0").drop("nodes")
    )
    full_tile_pairs = block_sizes.selectExpr("nvl(sum(total * open_tiles), 0)").first()[
        0
    ]
    with_contents = lookup_join(
        members, block_sizes.drop("total"), ["block"], "inner"
    ).join(contents, "node")
    tile_expr = "if(open, pmod(xxhash64(node), open_tiles), open_tiles + pmod(xxhash64(node), other_tiles))"
    tile_pair_rows = (
        with_contents.withColumn("tile", expr(tile_expr))
        .withColumn(
            "partner",
            expr("explode(sequence(0, open_tiles + if(open, other_tiles, 0) - 1))"),
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select("block", "low", "high", "tile", *contents.columns)
    )
    compare = partial(_compare_tiles, find_links)
    schema = "node long, root long, links long"
    return checkpoint_to_folder(
        map_groups(
            tile_pair_rows,
            ["block", "low", "high"],
            compare,
            schema,
            full_tile_pairs / pairs_per_task,
        )
    )


def _compare_tiles(find_links: EdgeFinder, rows: pa.Table) -> tuple:
    rows = rows.sort_by("node")
    nodes, tiles, copies = (to_numpy(rows[name]) for name in ("node", "tile", "copies"))
    first, second = (
        np.flatnonzero(tiles == rows[side][0].as_py()) for side in ("low", "high")
    )
    if not len(first) or not len(second):
        return [], [], []
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in find_links(rows, first, second):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _merge_components(roots, left, right)
    has_links = link_counts > 0
    return nodes[has_links], nodes[roots[has_links]], link_counts[has_links]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find array ``roots`` and return the smallest index in each row's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
