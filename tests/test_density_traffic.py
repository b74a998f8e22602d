"""Tests for DBSCAN point replication and shuffle volume when cells contain many subcells."""

import numpy as np
import pyarrow as pa

from starlode.operators import blocks, cells, dbscan
from starlode.operators.matrices import as_vectors
from tests import brute_force
from tests.builders import point_id, make_points_df
from tests.support import measure_shuffle_bytes


def test_points_are_not_replicated_per_subcell_within_radius(spark, monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(3_000, 6))
    replica_counts = []

    def meet_spy(queries_df, *args):
        replica_counts.append(queries_df.selectExpr("explode(cells)").count())
        return blocks.meet(queries_df, *args)

    monkeypatch.setattr(dbscan, "meet", meet_spy)
    actual = (
        dbscan.dbscan(make_points_df(spark, matrix), 0.9, 5)
        .toPandas()
        .sort_values("id")
    )
    assert (actual.cluster.tolist(), actual.role.tolist()) == tuple(
        brute_force.dbscan(matrix, 0.9, 5)
    )
    assert replica_counts == [len(matrix)] * 2


def test_dense_block_returns_one_link_per_point(monkeypatch):
    monkeypatch.setattr(dbscan, "_MAX_PENDING_LINKS", 1_000)
    indices = np.arange(2_000)
    matrix = np.random.default_rng(0).uniform(size=(len(indices), 2)) + 5 * (
        indices[:, None] % 2
    )
    block = pa.table(
        {
            "id": list(map(point_id, indices)),
            "vector": as_vectors(matrix),
            "core": indices >= 0,
        }
    )
    assert (
        dbscan._link_to_cores(0.3, block, block)["anchor"].to_pylist()
        == list(map(point_id, indices % 2)) * 2
    )


def test_shuffle_bytes_per_point_do_not_grow_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 8)
    monkeypatch.setattr(cells, "FANOUT", 32)

    def measure_bytes_per_point(num_points):
        points_df = make_points_df(
            spark, np.random.default_rng(0).normal(size=(num_points, 48))
        )
        return (
            measure_shuffle_bytes(
                spark, lambda: dbscan.dbscan(points_df, 7.0, 5).collect()
            )
            / num_points
        )

    assert measure_bytes_per_point(4_000) < 1.2 * measure_bytes_per_point(1_000)
