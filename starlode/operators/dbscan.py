"""Exact DBSCAN clustering without materializing all neighbour pairs.

In a dense region nearly all pairs are neighbours. Blocks therefore return only neighbour counts in the first pass,
and in the second just enough edges to keep their core points connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.blocks import meet
from starlode.operators.cells import CellTree
from starlode.operators.components import connected_components, find_component_roots
from starlode.operators.joins import lookup_join
from starlode.operators.matrices import (
    as_matrix,
    iter_distance_blocks,
    distance_error_bound,
)
from starlode.operators.patches import PointGroups
from starlode.operators.ranking import rank_all
from starlode.session import materialize

NOISE = -1

_MAX_PENDING_LINKS = 500_000


def _adjacency(
    radius: float, visitors: pa.Table, residents: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (``visitors`` indices, ``residents`` indices, adjacency mask) blocks covering each neighbour pair once."""
    queries = as_matrix(visitors["vector"])
    points = as_matrix(residents["vector"])
    for query_idx, point_idx in PointGroups(points).within(queries, radius):
        group_queries = queries.take(query_idx, axis=0)
        group_points = points.take(point_idx, axis=0)
        threshold = radius**2 + distance_error_bound(group_queries, group_points)
        for rows, squared in iter_distance_blocks(group_queries, group_points):
            adjacent = squared <= threshold
            has_neighbour = adjacent.any(axis=1)
            yield query_idx[rows][has_neighbour], point_idx, adjacent[has_neighbour]


def _count_neighbours(
    radius: float, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    counts = np.zeros(len(visitors), np.int64)
    weights = residents["copies"].to_numpy()
    for query_idx, point_idx, adjacent in _adjacency(radius, visitors, residents):
        counts[query_idx] += np.einsum("ij,j->i", adjacent, weights[point_idx])
    return pa.table(
        {"id": visitors["id"], "cell": visitors["cell"], "neighbours": counts}
    ).filter(counts > 0)


def _merge_roots(roots: np.ndarray, links: list[np.ndarray]) -> np.ndarray:
    """Return each vertex's root after merging the roots connected by ``links``."""
    return (
        find_component_roots(*np.hstack(links), len(roots))[roots] if links else roots
    )


def _link_to_cores(radius: float, visitors: pa.Table, cores: pa.Table) -> pa.Table:
    """Link each query point and local core point to one ``anchor`` in every adjacent component of core points."""
    cores, is_core = cores.sort_by("id"), visitors["core"].to_numpy()
    # Local core points come first, so a component's root is its local core point with the smallest id.
    all_points = pa.concat_tables(
        [side.select(["id", "core"]) for side in (cores, visitors)],
        promote_options="default",
    )
    roots = np.arange(len(all_points))
    core_links = []
    num_pending = 0
    border_links = []
    for query_idx, core_idx, adjacent in _adjacency(radius, visitors, cores):
        vertices = query_idx + len(cores)
        rows, columns = np.nonzero(
            adjacent & (roots[vertices, None] != roots[core_idx])
        )
        pairs = roots[np.stack([vertices[rows], core_idx[columns]])]
        is_core_link = is_core[query_idx[rows]]
        core_links.append(pairs[:, is_core_link])
        border_links.append(pairs[:, ~is_core_link])
        if (num_pending := num_pending + len(rows)) > _MAX_PENDING_LINKS:
            roots = _merge_roots(roots, core_links)
            core_links = []
            num_pending = 0
    roots = _merge_roots(roots, core_links)
    connected_idx = np.flatnonzero(roots < len(cores))
    src, dst = np.hstack([np.stack([connected_idx, connected_idx]), *border_links])
    src, anchors = np.divmod(np.unique(src * len(cores) + roots[dst]), len(cores))
    return all_points.take(src).append_column("anchor", cores["id"].take(anchors))


def _find_core_and_border_points(
    points: DataFrame, count: int, radius: float, min_neighbours: int
) -> DataFrame:
    """Return the core and border points: ``id``, ``core`` and the ``anchors`` of adjacent core components."""
    tree = CellTree.for_search(points, count)
    queries = tree.within(
        points.select("id", "vector", F.lit(float(radius)).alias("reach"))
    ).drop("reach")
    neighbourhoods = (
        meet(
            queries,
            tree.residents,
            partial(_count_neighbours, radius),
            "id string, cell bigint, neighbours bigint",
        )
        .groupBy("id")
        .agg(
            (F.sum("neighbours") >= min_neighbours).alias("core"),
            F.collect_set("cell").alias("cells"),
        )
    )
    classified = materialize(tree.residents.join(neighbourhoods, "id"))
    cores = classified.filter("core").drop("cells")
    schema = "id string, core boolean, anchor string"
    links = meet(
        classified.drop("cell"), cores, partial(_link_to_cores, radius), schema
    )
    return materialize(
        links.groupBy("id", "core").agg(
            F.sort_array(F.collect_set("anchor")).alias("anchors")
        )
    )


def dbscan(points: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """Return each point's ``id``, ``cluster`` and ``role``: 'core', 'border' or 'noise' (cluster -1).

    A point counts as its own neighbour. Clusters are numbered from 0 by their smallest core id, and a border
    point is assigned to the lowest-numbered adjacent cluster, so the result does not depend on row order.
    """
    # Deduplicate identical vectors and cluster each once, weighted by its number of occurrences.
    unique_points = materialize(
        points.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    count = unique_points.count()
    if not count:
        return points.selectExpr("id", f"{NOISE} AS cluster", "'noise' AS role")
    non_noise = _find_core_and_border_points(
        unique_points, count, radius, min_neighbours
    )

    anchor_edges = non_noise.filter("core").selectExpr(
        "anchors[0] AS a", "explode(anchors) AS b"
    )
    point_anchors = non_noise.selectExpr(
        "id", "core", "explode(IF(core, slice(anchors, 1, 1), anchors)) AS node"
    )
    members = materialize(
        lookup_join(
            point_anchors, connected_components(anchor_edges), "node", "left"
        ).selectExpr("id", "core", "coalesce(component, node) AS component")
    )
    min_core_ids = (
        members.filter("core").groupBy("component").agg(F.min("id").alias("founder"))
    )
    clustered = (
        lookup_join(members, rank_all(min_core_ids, [], ["founder"]), "component")
        .groupBy("id", F.expr("IF(core, 'core', 'border') AS role"))
        .agg(F.expr("min(rank) - 1 AS cluster"))
    )
    assignments = unique_points.join(clustered, "id").select(
        "vector", "cluster", "role"
    )
    return lookup_join(points, assignments, "vector", "left").selectExpr(
        "id",
        f"coalesce(cluster, {NOISE}) AS cluster",
        "coalesce(role, 'noise') AS role",
    )
