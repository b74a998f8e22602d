"""Jaccard similarity self-join on word shingles, returning each document's cluster and link count.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH forest branch are grouped into
blocks of bounded size, and a pair of blocks (a *tile*) is compared only if they share a branch. Each tile finds and
verifies candidate pairs but emits only link counts and a spanning forest, so a large cluster of near-duplicates is
spread over many tasks and its pairs are never materialised as rows.

Jaccard distance satisfies the triangle inequality, so all nodes within half the maximum distance of a large group's
consensus shingle set (its *circle*) form a clique. Their links are counted directly, without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlode.llm.arrays import iter_slices, text_batches
from starlode.llm.lsh_forest import LSHForest
from starlode.llm.tables import (
    KEY,
    key_columns,
    nulls_last,
    select_distinct_by_key,
    stage,
    text_or_empty,
)
from starlode.operators.components import connected_components, find_component_roots
from starlode.operators.joins import lookup_join
from starlode.operators.matrices import as_lists, as_matrix, as_vectors

# A node uses one unit of block capacity (`places`), plus one for every this many shingles.
_SHINGLES_PER_PLACE = 2048
# For groups with at most this many blocks, pairwise comparison is cheaper than computing the circle.
_FEW_PARTS = 8
_NO_CIRCLE = -1


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        shingle_sets = forest.shingle_sets(batch["text"])
        columns = {
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "places": np.array(
                [1 + len(shingles) // _SHINGLES_PER_PLACE for shingles in shingle_sets]
            ),
            "labels": as_vectors(forest.labels(shingle_sets)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *KEY)} | columns
        )


def _build_sketches_and_nodes(
    docs: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(
        F.col("doc_id").cast("long"), *key_columns(), text_or_empty().alias("text")
    )
    schema = "doc_id long, row_id long, row_digest long, fingerprint binary, places long, labels array<long>"
    sketches = stage(
        texts.mapInArrow(partial(_compute_sketches, forest=forest), schema), "sketches"
    )
    nodes = sketches.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(nulls_last("doc_id").alias("id_order"), *KEY, "doc_id")).alias(
            "first"
        ),
        F.first("places").alias("places"),
        F.first("labels").alias("labels"),
    )
    return sketches, stage(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _find_shared_branches(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per ``node`` and shared ``branch``, with the branch's minimum node id as ``leader``."""
    branches = F.transform(
        "labels", lambda label: F.shiftright(label, forest.shifts()[-1])
    )
    node_branches = nodes.select("node", "places", F.explode(branches).alias("branch"))
    branch_bounds = node_branches.groupBy("branch").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return stage(
        lookup_join(
            node_branches, branch_bounds.filter("leader < last").drop("last"), "branch"
        ),
        "branches",
    )


def _attach_shingles(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    forest: LSHForest,
    block_size: int,
) -> DataFrame:
    """Return the nodes on shared branches with their ``shingles``, group key (``home``) and hash bucket (``part``).

    ``home`` is the minimum node id across a node's branches, so near-duplicates usually get the same key.
    Each group is split into ``parts`` buckets.
    """

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles
            for rows in iter_slices(texts)
            for shingles in forest.shingle_sets(texts[rows])
        ]
        return as_lists(
            np.concatenate(shingle_sets), [len(shingles) for shingles in shingle_sets]
        )

    node_groups = members.groupBy("node").agg(
        F.min("leader").alias("home"), F.first("places").alias("places")
    )
    bucket_counts = node_groups.groupBy("home").agg(
        F.ceil(F.sum("places") / block_size).alias("parts")
    )
    candidates = nodes.select(
        "node", "first.row_id", "first.row_digest", "copies", "labels"
    )
    candidates = candidates.join(
        lookup_join(node_groups, bucket_counts, "home"), "node"
    )
    texts = lookup_join(
        docs.select(*key_columns(), text_or_empty().alias("text")), candidates, KEY
    ).dropDuplicates(["node"])
    shingled_nodes = texts.withColumns(
        {
            "shingles": compute_shingles("text"),
            "part": F.pmod(F.xxhash64("node"), "parts"),
        }
    )
    return stage(shingled_nodes.drop("text", *KEY), "shingles")


def _blocks(shingled_nodes: DataFrame, threshold: float) -> DataFrame:
    """Assign each node a ``block`` and ``circle``. A large group's consensus is a majority vote of its first bucket."""
    large_groups = shingled_nodes.filter(F.col("parts") > _FEW_PARTS)
    small_groups = shingled_nodes.filter(F.col("parts") <= _FEW_PARTS).withColumn(
        "circle", F.lit(_NO_CIRCLE).cast("long")
    )
    columns = ["node", "copies", "circle", "xxhash64(home, circle, part) AS block"]
    if large_groups.isEmpty():
        return small_groups.selectExpr(*columns)
    sample = large_groups.filter("part = 0").withColumn(
        "voters", F.count("*").over(Window.partitionBy("home"))
    )
    votes = sample.selectExpr("home", "voters", "explode(shingles) AS shingle").groupBy(
        "home", "voters", "shingle"
    )
    consensus = (
        votes.count()
        .filter("2 * count > voters")
        .groupBy("home")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    overlap = F.array_size(F.array_intersect("shingles", "centre"))
    is_close = (
        overlap / (F.array_size("shingles") + F.array_size("centre") - overlap)
        > (1 + threshold) / 2 + 1e-12
    )
    circle_id = F.when(is_close, F.col("home")).otherwise(_NO_CIRCLE)
    with_circles = lookup_join(large_groups, consensus, "home", "left").withColumn(
        "circle", circle_id
    )
    return stage(with_circles.selectExpr(*columns), "circles").union(
        small_groups.selectExpr(*columns)
    )


def _assign_block_partners(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``block`` and the blocks it must be compared against (``partners``)."""
    branch_blocks = lookup_join(members, blocks, "node").groupBy(
        "branch", "circle", "block"
    )
    branch_blocks = stage(
        branch_blocks.agg(F.collect_list("node").alias("nodes")), "branch-blocks"
    )
    partners = branch_blocks.selectExpr("branch", "circle AS other", "block AS partner")
    circle_pairs = lookup_join(
        branch_blocks, partners.drop("partner").distinct(), "branch"
    )
    block_pairs = lookup_join(
        circle_pairs.filter(f"other <> circle OR other = {_NO_CIRCLE}"),
        partners,
        ["branch", "other"],
    )
    tiles = block_pairs.filter("block <> partner OR size(nodes) > 1").groupBy(
        "block", "partner"
    )
    tile_nodes = tiles.agg(
        F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes")
    )
    tile_nodes = tile_nodes.select("block", "partner", F.explode("nodes").alias("node"))
    return tile_nodes.groupBy("node").agg(
        F.first("block").alias("block"), F.collect_list("partner").alias("partners")
    )


def _link_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Return each linked node's number of matching documents and its component root within the tile."""
    nodes, blocks, doc_counts = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    labels = as_matrix(tile["labels"])
    shingle_sets = tile["shingles"].to_numpy()
    adjacency = forest.candidates(labels[left], labels[right]) & forest.verify(
        shingle_sets[left], shingle_sets[right]
    )
    src, dst = np.nonzero(
        np.triu(adjacency, 1) if len(left) == len(nodes) else adjacency
    )
    src, dst = left[src], right[dst]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, doc_counts[dst])
    np.add.at(link_counts, dst, doc_counts[src])
    has_links = link_counts > 0
    roots = nodes[find_component_roots(src, dst, len(nodes))]
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": roots[has_links],
        }
    )


def _find_links(
    docs: DataFrame, nodes: DataFrame, forest: LSHForest, block_size: int
) -> DataFrame:
    """Return the link count (``links``) and local component ``root`` of each linked ``node``, per tile or circle."""
    members = _find_shared_branches(nodes, forest)
    shingled_nodes = _attach_shingles(docs, nodes, members, forest, block_size)
    blocks = _blocks(shingled_nodes, forest.threshold)

    tile_nodes = shingled_nodes.join(
        _assign_block_partners(members, blocks), "node"
    ).withColumn("partner", F.explode("partners"))
    tile_key = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    tiles = tile_nodes.select(
        *tile_key, "block", "node", "copies", "labels", "shingles"
    ).groupBy("low", "high")
    tile_links = tiles.applyInArrow(
        lambda tile: _link_tile(tile, forest), "node long, links long, root long"
    )

    circle_nodes = blocks.filter(F.col("circle") != _NO_CIRCLE)
    circles = circle_nodes.groupBy("circle").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    circle_links = lookup_join(circle_nodes, circles, "circle").selectExpr(
        "node", "size - copies AS links", "root"
    )
    return stage(tile_links.union(circle_links), "links")


def _cluster_documents(
    docs: DataFrame, forest: LSHForest, block_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sketches, the nodes with ``component`` and ``links``, and each cluster's first document and size."""
    sketches, nodes = _build_sketches_and_nodes(docs, forest)
    links = _find_links(docs, nodes, forest, block_size)
    # Per-tile spanning trees that share a node belong to the same connected component.
    roots = F.sort_array(F.collect_set("root")).alias("roots")
    node_links = links.groupBy("node").agg(F.sum("links").alias("links"), roots)
    components = connected_components(
        node_links.selectExpr("roots[0] AS a", "explode(roots) AS b")
    ).toDF("root", "component")
    with_roots = (
        nodes.drop("labels")
        .join(node_links, "node", "left")
        .withColumn("root", F.expr("coalesce(roots[0], node)"))
    )
    nodes = lookup_join(with_roots, components, "root", "left").withColumn(
        "component", F.coalesce("component", "root")
    )
    nodes = stage(nodes.drop("roots", "root"), "classified")
    return (
        sketches,
        nodes,
        nodes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("copies").alias("size")
        ),
    )


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), *, block_size: int = 512
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

    ``n_links`` counts the other rows that meet the forest's similarity threshold, including exact duplicates. A
    cluster is a connected component of these links; ``class_id`` is its smallest ``doc_id``, or null if all its ids
    are null. Repeated rows count as duplicates of each other, as do all texts with no words. The result does not
    depend on ``block_size``.
    """
    sketches, nodes, clusters = _cluster_documents(docs, forest, block_size)
    assignments = lookup_join(nodes.drop("first"), clusters, "component").selectExpr(
        "fingerprint",
        "first.doc_id AS class_id",
        "size AS class_size",
        "copies - 1 + nvl(links, 0) AS n_links",
    )
    return lookup_join(
        sketches.select("doc_id", "fingerprint"), assignments, "fingerprint"
    ).drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), *, block_size: int = 512
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` cluster, choosing the smallest id and preserving all columns."""
    _, _, clusters = _cluster_documents(docs, forest, block_size)
    return select_distinct_by_key(docs, clusters.select("first.*"))
