"""Tests for data replication and results of nearest neighbour searches on unclustered random points."""

import numpy as np
import pytest

from starlode.operators import blocks, cells, neighbours
from tests import brute_force
from tests.builders import make_points_df
from tests.support import measure_shuffle_bytes

POINTS = np.random.default_rng(0).normal(size=(6_000, 16))


def _record_visits(monkeypatch, operator):
    replica_counts = []

    def meet_spy(queries_df, *args):
        replica_counts.append(queries_df.selectExpr("explode(cells)").count())
        return blocks.meet(queries_df, *args)

    monkeypatch.setattr(operator, "meet", meet_spy)
    return replica_counts


def test_approximate_search_does_not_replicate_queries_per_probe(spark, monkeypatch):
    points_df = make_points_df(spark, POINTS)
    replica_counts = _record_visits(monkeypatch, neighbours)
    assert neighbours.approximate_neighbours(
        points_df, points_df, 5
    ).count() == 5 * len(POINTS)
    assert sum(replica_counts) < 2 * len(POINTS)


@pytest.mark.parametrize(
    ("unit", "offset"), [(1, 0), (1e-30, 0), (1e30, 0), (1e-3, 1e4)]
)
def test_single_precision_search_finds_exact_neighbours(unit, offset):
    points = POINTS[:1_000, :4] * unit + offset * (np.arange(1_000)[:, None] % 2)
    pair_batches = neighbours._nearest_pairs(
        points, points, 5, np.full(len(points), np.inf), None, False
    )
    query_indices, neighbour_indices, _ = map(np.concatenate, zip(*pair_batches))
    expected = brute_force.distances(points, points).argsort(kind="stable")[:, :5]
    assert (
        neighbour_indices[query_indices.argsort(kind="stable")].tolist()
        == expected.ravel().tolist()
    )


def test_exact_search_does_not_replicate_queries_per_candidate_cell(spark, monkeypatch):
    points_df = make_points_df(spark, POINTS)
    replica_counts = _record_visits(monkeypatch, neighbours)
    actual = (
        neighbours.nearest_neighbours(points_df, points_df, 5)
        .where("rank = 5")
        .toPandas()
        .sort_values("id")
    )
    assert actual.distance[:200].tolist() == pytest.approx(
        np.sort(brute_force.distances(POINTS[:200], POINTS))[:, 4]
    )
    assert sum(replica_counts) < 2 * len(POINTS)


def test_approximate_search_reuses_shuffled_points_across_passes(spark, monkeypatch):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 8)
    queries, matrix = np.split(np.random.default_rng(0).normal(size=(4_100, 96)), [100])
    input_dfs = make_points_df(spark, queries), make_points_df(spark, matrix)
    assert (
        measure_shuffle_bytes(
            spark, lambda: neighbours.approximate_neighbours(*input_dfs, 5).collect()
        )
        < 3 * matrix.nbytes
    )
