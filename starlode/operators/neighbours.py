"""Exact and approximate nearest neighbours by Euclidean distance.

Queries and points have a unique string ``id`` and a ``vector``. Results have ``id``, ``neighbour_id``,
``distance`` and a 1-based ``rank`` by distance, with ties broken by neighbour id.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.operators.blocks import meet
from starlode.operators.cells import FANOUT, CellTree, reachable
from starlode.operators.joins import lookup_join
from starlode.operators.matrices import (
    RadiusPrefilter,
    as_matrix,
    as_vectors,
    iter_distance_blocks,
    distance_error_bound,
    sample_matrix,
    squared_norms,
)
from starlode.operators.patches import PointGroups
from starlode.operators.ranking import top_per_group
from starlode.operators.sampling import SEED
from starlode.session import materialize

log = logging.getLogger(__name__)

TARGET_RECALL = 0.96

_CALIBRATION_QUERIES = 600
# Use a separate seed for calibration: the samples used to fit the cells would be unusually easy queries.
_CALIBRATION_SEED_OFFSET = 1_000
_CANDIDATE_SCHEMA = "id string, neighbour_id string, distance double"
_TRACED_CANDIDATE_SCHEMA = f"{_CANDIDATE_SCHEMA}, cell bigint, patch_rank bigint"
_CANDIDATES_PER_NEIGHBOUR = 3

# Query indices, point indices and the distance for each pair.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _keep_nearest(candidates: list[_Pairs], count: int, reach: np.ndarray) -> _Pairs:
    """Return the ``count`` nearest pairs for each query.

    For queries with that many pairs, the search radius ``reach`` is tightened in place to the farthest one's distance.
    """
    query_idx, point_idx, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((point_idx, distances, query_idx))
    sizes = np.bincount(query_idx)
    ranks = np.arange(len(order)) - np.repeat(sizes.cumsum() - sizes, sizes)
    kth = order[ranks == count - 1]
    top_k = order[ranks < count]
    reach[query_idx[kth]] = distances[kth]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


def _nearest_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    count: int,
    limits: np.ndarray,
    probes: np.ndarray | None,
    traced: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the nearest points within each query's distance limit.

    Each query searches its ``probes`` closest patches (sub-clusters of the points), or all patches within its search
    radius if ``probes`` is None. With ``traced``, each pair also has its patch's rank by distance from the query.
    """
    patches = PointGroups(points, count)
    prefilter = RadiusPrefilter(queries, points)
    kth = min(count, len(points)) - 1
    tolerance = distance_error_bound(queries, points)
    for batch_idx, centre_dists in patches.parties(queries):
        batch = queries[batch_idx]
        radii = limits[batch_idx]
        for query_idx, members in patches.visits(
            centre_dists == centre_dists.min(axis=1, keepdims=True)
        ):
            for rows, sq_dists in iter_distance_blocks(
                batch[query_idx], points[members]
            ):
                bound = np.sqrt(np.partition(sq_dists, kth)[:, kth] + tolerance)
                radii[query_idx[rows]] = np.minimum(radii[query_idx[rows]], bound)
        if probes is None:
            probe_mask = reachable(
                batch, radii, patches.centres, patches.radii, centre_dists
            )
        else:
            last_probe = probes[batch_idx, None].clip(1, len(patches.centres)) - 1
            probe_mask = centre_dists <= np.take_along_axis(
                np.sort(centre_dists), last_probe, 1
            )
        candidates = [(batch_idx[:0], batch_idx[:0], radii[:0])]
        num_buffered = 0
        for query_idx, members in patches.visits(probe_mask):
            for rows, columns in prefilter.pairs(
                batch_idx[query_idx], members, radii[query_idx]
            ):
                rows = query_idx[rows]
                point_idx = members[columns]
                distances = np.sqrt(
                    squared_norms(
                        batch.take(rows, axis=0) - points.take(point_idx, axis=0)
                    )
                )
                in_radius = distances <= radii[rows]
                candidates.append(
                    (rows[in_radius], point_idx[in_radius], distances[in_radius])
                )
                if (
                    num_buffered := num_buffered + in_radius.sum()
                ) > _CANDIDATES_PER_NEIGHBOUR * count * len(batch_idx):
                    candidates = [_keep_nearest(candidates, count, radii)]
                    num_buffered = 0
        rows, point_idx, distances = _keep_nearest(candidates, count, radii)
        ranks = (
            [
                (
                    centre_dists[rows]
                    <= centre_dists[rows, patches.homes[point_idx], None]
                ).sum(axis=1)
            ]
            if traced
            else []
        )
        yield batch_idx[rows], point_idx, distances, *ranks


def _closest_in_block(
    count: int, traced: bool, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Return each query's ``count`` nearest points within its ``reach`` radius, breaking ties by id.

    ``visitors`` holds the queries and ``residents`` the block's points. A query with an ``effort`` probes that many
    patches in its closest cell, half as many in the second, and so on. ``passed`` is the number of closer cells
    that precede its current cell list.
    """
    residents, probes = residents.sort_by("id"), None
    if "effort" in visitors.column_names:
        probes = visitors["effort"].to_numpy() // (
            visitors["passed"].to_numpy() + visitors["turn"].to_numpy() + 1
        )
    queries = as_matrix(visitors["vector"])
    points = as_matrix(residents["vector"])
    pair_batches = _nearest_pairs(
        queries, points, count, visitors["reach"].to_numpy(), probes, traced
    )
    query_idx, point_idx, distances, *ranks = map(np.concatenate, zip(*pair_batches))
    pairs = {
        "id": visitors["id"].take(query_idx),
        "neighbour_id": residents["id"].take(point_idx),
        "distance": distances,
    }
    return pa.table(
        pairs | {"cell": residents["cell"].take(point_idx), "patch_rank": ranks[0]}
        if traced
        else pairs
    )


def _search(
    cells: CellTree,
    count: int,
    initial_df: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    traced: bool = False,
) -> DataFrame:
    """Search each query's initial cells to bound its radius, then the additional cells returned by ``expand``."""

    def find_candidates(visitors: DataFrame) -> DataFrame:
        schema = _TRACED_CANDIDATE_SCHEMA if traced else _CANDIDATE_SCHEMA
        return meet(
            visitors, cells.hosts, partial(_closest_in_block, count, traced), schema
        )

    def select_nearest(candidates_df: DataFrame) -> DataFrame:
        return top_per_group(candidates_df, ["id"], ["distance", "neighbour_id"], count)

    nearest_df = select_nearest(
        find_candidates(initial_df.withColumn("reach", F.lit(math.inf)))
    )
    if cells.is_single:
        return nearest_df
    nearest_df = materialize(nearest_df.drop("rank"))
    radii_df = nearest_df.groupBy("id").agg(F.expr("max(distance) AS reach"))
    return select_nearest(
        nearest_df.union(find_candidates(expand(radii_df).filter("size(cells) > 0")))
    )


def _limit_duplicate_vectors(points: DataFrame, count: int) -> DataFrame:
    """Keep the first ``count`` points by id for each vector, since further duplicates can never be neighbours."""
    dedup_keys = [F.xxhash64("vector"), "vector"]
    return materialize(
        top_per_group(points.select("id", "vector"), dedup_keys, ["id"], count).drop(
            "rank"
        )
    )


def _empty_neighbours(queries: DataFrame) -> DataFrame:
    return queries.limit(0).selectExpr(
        "id", "id AS neighbour_id", "0D AS distance", "0 AS rank"
    )


def _search_distinct_vectors(
    queries: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate queries by vector, run the search, and join the results back to all queries."""
    keyed_df = queries.selectExpr(
        "id AS query_id", "md5(to_json(vector)) AS id", "vector"
    )
    result_df = search(materialize(keyed_df.drop("query_id").dropDuplicates(["id"])))
    return lookup_join(keyed_df.drop("vector"), result_df, "id").selectExpr(
        "query_id AS id", "neighbour_id", "distance", "rank"
    )


def _exact_search(
    cells: CellTree, count: int, queries: DataFrame, traced: bool = False
) -> DataFrame:
    initial_df = cells.closest(queries, cells.fewest_holding(count))

    def expand(radii_df: DataFrame) -> DataFrame:
        bounded_df = cells.within(
            initial_df.withColumnRenamed("cells", "seen").join(radii_df, "id")
        )
        return bounded_df.withColumn("cells", F.array_except("cells", "seen")).drop(
            "seen"
        )

    return _search(cells, count, initial_df, expand, traced)


def _probing_search(
    cells: CellTree, count: int, visited: int, effort: int, queries: DataFrame
) -> DataFrame:
    num_initial = cells.fewest_holding(count)
    routed_df = cells.closest(queries, visited).withColumn("effort", F.lit(effort))

    def slice_cells(offset: int, length: int) -> DataFrame:
        return routed_df.withColumns(
            {"cells": F.slice("cells", offset + 1, length), "passed": F.lit(offset)}
        )

    return _search(
        cells,
        count,
        slice_cells(0, num_initial),
        lambda radii_df: slice_cells(num_initial, visited).join(radii_df, "id"),
    )


def nearest_neighbours(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Return the exact ``count`` nearest points for each query, including self-matches.

    The first pass searches the query's closest cells to bound the distance to its farthest neighbour. The second
    pass searches only the remaining cells within that bound.
    """
    points = _limit_duplicate_vectors(points, count)
    num_points = points.count()
    if not num_points:
        return _empty_neighbours(queries)
    return _search_distinct_vectors(
        queries, partial(_exact_search, CellTree.for_search(points, num_points), count)
    )


def _as_queries(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {"id": list(map(str, range(len(vectors)))), "vector": as_vectors(vectors)}
        )
    )


def _calibrate_probes(
    cells: CellTree, sample_df: DataFrame, count: int, recall: float
) -> tuple[int, int]:
    """Return the number of cells and the patch probe budget that the sample queries need to reach ``recall``."""
    ground_truth = (
        _exact_search(cells, count, sample_df, traced=True)
        .select("id", "cell", "patch_rank")
        .collect()
    )

    def get_cell_ranks(beam_width: int) -> np.ndarray:
        routes = dict(
            cells.closest(sample_df, beam_width).select("id", "cells").collect()
        )
        return np.array(
            [
                routes[key].index(cell) + 1 if cell in routes[key] else math.inf
                for key, cell, _ in ground_truth
            ]
        )

    def get_required_cells(cell_ranks: np.ndarray) -> float:
        # Split the allowed recall loss evenly between skipped cells and skipped patches.
        return np.quantile(cell_ranks, (1 + recall) / 2, method="higher")

    beam_width = FANOUT
    while math.isinf(required_cells := get_required_cells(get_cell_ranks(beam_width))):
        beam_width *= 4
    num_cells = max(int(required_cells), cells.fewest_holding(count))
    # At an upper tree level, a narrow beam can prune a cell that a wider beam ranks highly.
    while math.isinf(get_required_cells(cell_ranks := get_cell_ranks(num_cells))):
        num_cells += 1 + num_cells // 2
    probe_budget = int(
        np.quantile(
            cell_ranks * [row.patch_rank for row in ground_truth],
            recall,
            method="higher",
        )
    )
    log.info(
        "Each query visits %d cells, and %d patches of the first",
        num_cells,
        probe_budget,
    )
    return num_cells, probe_budget


def approximate_neighbours(
    queries: DataFrame,
    points: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours for each query, targeting the given ``recall``.

    Queries probe only their closest cells and patches. Probe counts are calibrated by an exact search on a small
    query sample, so clustered vectors are searched cheaply and unclustered ones still reach the target recall.
    Distances are always exact.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must be above 0 and at most 1, not {recall}.")
    queries = queries.select("id", "vector")
    points = _limit_duplicate_vectors(points, count)
    num_queries = queries.count()
    num_points = points.count()
    if not (num_queries and num_points):
        return _empty_neighbours(queries)
    sample = sample_matrix(
        queries, num_queries, _CALIBRATION_QUERIES, seed + _CALIBRATION_SEED_OFFSET
    )
    cells = CellTree.for_search(points, num_points, seed)
    num_cells, probe_budget = _calibrate_probes(
        cells, _as_queries(queries.sparkSession, sample), count, recall
    )
    return _search_distinct_vectors(
        queries, partial(_probing_search, cells, count, num_cells, probe_budget)
    )
