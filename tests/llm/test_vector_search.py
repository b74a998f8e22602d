"""Test inner-product search against brute-force results."""

import itertools

import numpy as np
import pytest

from starlode.llm.multiprobe import MultiProbeLSH, perturbations
from starlode.llm.vector_search import SearchConfig, nearest_by_inner_product
from starlode.session import create_small_dataframe


def _make_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS id", "2 AS key")


def test_perturbations_list_every_neighbouring_bucket_once():
    perturbation_sets = list(perturbations(4))
    assert len(set(perturbation_sets)) == len(perturbation_sets) == 3**4
    assert perturbation_sets[:3] == [(), (0,), (1,)]


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(500, 16)) / 4
    lsh = MultiProbeLSH(16, tables=2, hashes=12, reach=64, seed=1)
    neighbour_keys = lsh.keys(queries + rng.normal(size=queries.shape) / 8)
    hits = (lsh.probes(queries)[:, :, None] == neighbour_keys[:, None, :]).sum(
        axis=(0, 2)
    )
    assert all(
        earlier > later
        for earlier, later in itertools.pairwise(hits.reshape(4, -1).sum(axis=1))
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, (3_000, 1))
    embeddings[::3] = 2 * embeddings[0]
    embeddings_df = _make_embeddings_df(spark, enumerate(embeddings.tolist()))
    neighbours = nearest_by_inner_product(
        embeddings_df.where("vec_id % 5 = 0"),
        embeddings_df,
        SearchConfig(trial_queries=100, cell_rows=400),
    )
    neighbours = neighbours.orderBy("query_id", "rank").toPandas()

    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    assert neighbours["rank"].tolist() == list(range(1, 21)) * 600
    assert neighbours.score.to_numpy() == pytest.approx(
        scores[neighbours.query_id, neighbours.vec_id], rel=1e-12
    )
    assert neighbours.equals(
        neighbours.sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
    )
    assert (
        neighbours.score >= np.sort(scores)[neighbours.query_id, -20] - 1e-9
    ).mean() >= 0.9
    assert neighbours.vec_id[:20].tolist() == list(range(3, 63, 3))


def test_small_input_with_invalid_vectors_returns_all_valid_candidates(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, [0.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = _make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    neighbours = (
        nearest_by_inner_product(embeddings_df, embeddings_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert neighbours[:3] == [(1, 1, 3, 2.0), (1, 2, 4, 0.0), (1, 3, 2, -1.0)]
    assert [row.vec_id for row in neighbours[9:]] == [1, 2, 3]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert (
        nearest_by_inner_product(
            _make_embeddings_df(spark, rows), _make_embeddings_df(spark, rows)
        ).collect()
        == []
    )
