"""Tests for saved segments, segmentation comparison and the user embedding against exact NumPy computations."""

import itertools

import numpy as np
import pandas as pd
import pytest

from starlode.operators import cells
from starlode.operators.neighbour_map import compute_neighbour_embedding
from starlode.plans import segment_studies
from starlode.session import create_small_dataframe
from tests import brute_force
from tests.builders import make_points_df, read_table
from tests.support import read_csv, run_job_sql


def _index_by_user(rows):
    return pd.DataFrame(rows).set_index("user_id").sort_index()


def _is_outlier(features):
    return ((features - features.mean()).abs() / features.std() >= 3).any(axis=1)


def _compute_neighbour_preservation(points, embedding):
    ranks = brute_force.distances(points, points).argsort(kind="stable").argsort()
    return (
        np.take_along_axis(
            ranks, brute_force.distances(embedding, embedding).argsort()[:, 1:11], 1
        )
        <= 35
    ).mean()


def _compute_adjusted_rand_index(labels_a, labels_b):
    same_cluster_a, same_cluster_b = (
        np.equal.outer(*[np.asarray(labels)] * 2)[np.triu_indices(len(labels), 1)]
        for labels in (labels_a, labels_b)
    )
    expected_index = same_cluster_a.sum() * same_cluster_b.mean()
    return ((same_cluster_a & same_cluster_b).sum() - expected_index) / (
        (same_cluster_a.sum() + same_cluster_b.sum()) / 2 - expected_index
    )


def test_every_user_is_assigned_an_engagement_segment(spark, small_dir, tmp_path):
    features = _index_by_user(run_job_sql("user_engagement", small_dir)).astype(float)
    result = _index_by_user(
        segment_studies.user_engagement_segments(
            spark, small_dir, str(tmp_path), max_k=4
        ).toPandas()
    )
    roles = (
        _is_outlier(features.dropna())
        .map({True: "outlier", False: "fitted"})
        .reindex(features.index)
    )
    assert result.role.tolist() == roles.fillna("incomplete").tolist()

    is_fitted = result.role == "fitted"
    points = (
        (features - features[is_fitted].mean()) / features[is_fitted].std(ddof=0)
    ).fillna(0)
    distances = brute_force.distances(
        points.to_numpy(), points[is_fitted].groupby(result.cluster).mean().to_numpy()
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(features)), result.cluster]
    )
    is_nearest = result.cluster == distances.argmin(axis=1)
    assert is_nearest[is_fitted].mean() >= 0.98 and is_nearest[~is_fitted].all()
    expected_silhouette = brute_force.silhouettes(
        points[is_fitted].to_numpy(), result.cluster[is_fitted]
    ).mean()
    assert result.silhouettes.iloc[0][result.k.iloc[0] - 2] == pytest.approx(
        expected_silhouette, abs=0.005
    )
    assert (
        len(read_csv(tmp_path / "reports/segment_profile.csv")) == 8 * result.k.iloc[0]
    )


@pytest.mark.parametrize("values", [[None], [1, 1, 1, None]])
def test_segments_are_null_with_too_few_distinct_users(spark, tmp_path, values):
    users_df = create_small_dataframe(
        spark,
        [(str(key), value) for key, value in enumerate(values)],
        "user_id string, x int",
    )
    assignments = segment_studies.segment_users(
        users_df, ["x"], str(tmp_path), range(2, 3)
    ).collect()
    assert [row[2:] for row in assignments] == [(None, None, None, [None])] * len(
        values
    )


def test_segmentation_comparison_metrics_match_brute_force(spark, small_dir):
    users = _index_by_user(run_job_sql("user_features", small_dir)).drop(
        columns="label"
    )
    result = _index_by_user(
        segment_studies.segmentation_comparison(spark, small_dir).toPandas()
    )
    assert (result.kmeans_cluster == -1).tolist() == _is_outlier(users).tolist()
    assert (
        result.density_cluster.tolist()
        == _index_by_user(run_job_sql("user_dbscan", small_dir)).cluster.tolist()
    )

    points = brute_force.standardized(users.to_numpy())
    labels_by_method = result.iloc[:, :3].to_numpy().T
    metrics = result.iloc[0]
    assert metrics.coverage == pytest.approx((labels_by_method >= 0).mean(axis=1))
    expected_silhouettes = [
        brute_force.silhouettes(points[labels >= 0], labels[labels >= 0]).mean()
        for labels in labels_by_method
    ]
    assert metrics.silhouettes == pytest.approx(expected_silhouettes, abs=1e-6)
    pairs = [
        pair[:, (pair >= 0).all(axis=0)]
        for pair in map(np.array, itertools.combinations(labels_by_method, 2))
    ]
    assert metrics.agreement == pytest.approx(
        [_compute_adjusted_rand_index(*pair) for pair in pairs]
    )


def test_user_embedding_preserves_neighbours(spark, small_dir, tmp_path):
    users = _index_by_user(run_job_sql("user_features", small_dir)).drop(
        columns="label"
    )
    users = users[~_is_outlier(users)]
    result = _index_by_user(
        segment_studies.user_neighbour_map(spark, small_dir, str(tmp_path)).toPandas()
    )
    assert list(result.index) == list(users.index)
    assert (
        _compute_neighbour_preservation(users.to_numpy(), result[["x", "y"]].to_numpy())
        >= 0.9
    )
    assert list(read_table(tmp_path, "user_map")[0]) == [
        "user_id",
        "label",
        "x",
        "y",
        "cluster",
    ]


def test_3d_embedding_with_nested_cells_preserves_neighbours(spark, monkeypatch):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 60)
    monkeypatch.setattr(cells, "FANOUT", 3)
    matrix = np.random.default_rng(0).normal(size=(1_000, 4))
    embedding_df = compute_neighbour_embedding(
        make_points_df(spark, np.vstack([matrix, matrix[[0] * 500]])), dimensions=3
    ).orderBy("id")
    embedding = np.array([row.place for row in embedding_df.collect()])
    assert (embedding[1_000:] == embedding[0]).all() and (
        (0 < embedding) & (embedding < 1)
    ).all()
    assert _compute_neighbour_preservation(matrix, embedding[:1_000]) >= 0.85
