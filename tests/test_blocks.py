"""Test that the block join pairs each query with each candidate exactly once, without replicating rows per cell."""

import numpy as np
import pytest

from starlode.operators import blocks, cells
from starlode.operators.neighbours import nearest_neighbours
from starlode.session import materialize, create_small_dataframe
from tests.builders import make_points_df
from tests.support import measure_shuffle_bytes


@pytest.mark.parametrize("max_stored_bytes", [0, 1 << 20], ids=["copied", "stored"])
def test_query_joins_each_candidate_in_probed_cells_once(
    spark, monkeypatch, max_stored_bytes
):
    monkeypatch.setattr(blocks, "MAX_STORED_BYTES", max_stored_bytes)
    query_rows = [
        ("a", [7, -2, 9]),
        ("b", []),
        ("c", None),
        ("d", [5, 7]),
        ("e", [-2]),
        ("f", [9, 7]),
    ]
    candidate_rows = [
        (str(i), cell) for i, cell in enumerate([7, 7, 7, 7, 7, -2, 9, 11])
    ]

    def join_on_cell(query_block, candidate_block):
        candidates = candidate_block.select(["cell", "id"]).rename_columns(
            ["cell", "host"]
        )
        return query_block.select(["id", "turn", "cell"]).join(candidates, "cell")

    queries_df = create_small_dataframe(
        spark, query_rows, "id string, cells array<bigint>"
    )
    candidates_df = materialize(
        create_small_dataframe(spark, candidate_rows, "id string, cell bigint")
    )
    joined_df = blocks.meet(
        queries_df,
        candidates_df,
        join_on_cell,
        "id string, turn int, cell bigint, host string",
        2,
        2,
    )
    assert sorted(joined_df.collect()) == [
        (query_id, probe_index, cell, candidate_id)
        for query_id, probed_cells in query_rows
        for probe_index, cell in enumerate(probed_cells or [])
        for candidate_id, candidate_cell in candidate_rows
        if candidate_cell == cell
    ]


def test_exact_search_shuffle_bytes_per_point_do_not_grow_with_cell_count(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 8)
    monkeypatch.setattr(cells, "FANOUT", 32)

    def measure_shuffle_bytes_per_point(n_points):
        points_df = make_points_df(
            spark, np.random.default_rng(0).normal(size=(n_points, 48))
        )
        return (
            measure_shuffle_bytes(
                spark, lambda: nearest_neighbours(points_df, points_df, 5).collect()
            )
            / n_points
        )

    assert measure_shuffle_bytes_per_point(
        4_000
    ) < 1.2 * measure_shuffle_bytes_per_point(1_000)
