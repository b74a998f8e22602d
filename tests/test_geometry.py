"""Tests comparing neighbour search and clustering with brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlode.operators import blocks, cells, components, kmeans
from starlode.operators.components import connected_components
from starlode.operators.dbscan import dbscan
from starlode.operators.hierarchy import Hierarchy
from starlode.operators.kmeans import fit_best_kmeans
from starlode.operators.neighbours import approximate_neighbours, nearest_neighbours
from starlode.operators.silhouette import silhouettes
from starlode.session import create_small_dataframe
from tests import brute_force
from tests.builders import point_id, make_points_df


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower size limits so a few hundred points exercise the large-input paths: a cell tree and block splitting."""
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 20)
    monkeypatch.setattr(cells, "FANOUT", 4)
    monkeypatch.setattr(blocks, "MAX_RESIDENTS", 25)
    monkeypatch.setattr(blocks, "MAX_VISITORS", 100)


def _make_grid_points_with_duplicates(num_points=600):
    """Generate integer grid points with many tied distances. A third of the points are identical."""
    matrix = np.random.default_rng(3).integers(0, 12, (num_points, 3))
    matrix[1::3] = matrix[1]
    return matrix


def test_exact_neighbours_break_ties_by_id(spark, small_blocks):
    matrix = _make_grid_points_with_duplicates()
    queries = np.vstack([matrix[:200], [[500, -500, 0]]])
    neighbours_df = nearest_neighbours(
        make_points_df(spark, queries), make_points_df(spark, matrix), 5
    )
    distances = brute_force.distances(queries, matrix)
    expected = [
        (
            point_id(query_idx),
            point_id(point_idx),
            distances[query_idx, point_idx],
            rank,
        )
        for query_idx, sorted_indices in enumerate(distances.argsort(kind="stable"))
        for rank, point_idx in enumerate(sorted_indices[:5], 1)
    ]
    assert neighbours_df.orderBy("id", "rank").collect() == expected


@pytest.mark.parametrize("search", [nearest_neighbours, approximate_neighbours])
@pytest.mark.parametrize("points", [0, 2])
def test_search_handles_fewer_than_k_points(spark, search, points):
    matrix = np.eye(3)
    assert (
        search(
            make_points_df(spark, matrix), make_points_df(spark, matrix[:points]), 5
        ).count()
        == 3 * points
    )


@pytest.mark.parametrize(
    ("dimensions", "fanout"), [(24, 128), (8, 3)], ids=["one level", "several levels"]
)
def test_approximate_search_meets_recall_target_on_unclustered_data(
    spark, monkeypatch, dimensions, fanout
):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 60)
    monkeypatch.setattr(cells, "FANOUT", fanout)
    queries, matrix = np.split(
        np.random.default_rng(0).normal(size=(4_000, dimensions)), [1_000]
    )
    neighbours_df = approximate_neighbours(
        make_points_df(spark, queries), make_points_df(spark, matrix), 5
    )
    distances = np.array(
        [row.distance for row in neighbours_df.orderBy("id", "rank").collect()]
    ).reshape(-1, 5)
    kth_distances = np.sort(brute_force.distances(queries, matrix))[:, [4]]
    assert 0.93 < (distances <= kth_distances + 1e-9).mean() < 1


def test_distance_computations_scale_linearly(spark, monkeypatch):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", 25)
    monkeypatch.setattr(cells, "FANOUT", 32)

    def count_computations(num_points):
        rng = np.random.default_rng(num_points)
        points_df = make_points_df(
            spark,
            rng.normal(rng.uniform(0, 1_000, (num_points // 20, 8)).repeat(20, axis=0)),
        )
        index = cells.CellTree(points_df, num_points)
        probes_df = index.within(points_df.withColumn("reach", F.lit(4.0))).select(
            F.explode("cells").alias("cell")
        )
        # Probing a cell also requires comparing the query with one list of centroids per tree level.
        return (
            probes_df.join(index.residents, "cell").count()
            + probes_df.count() * len(index.levels) * cells.FANOUT
        )

    small, medium, large = map(count_computations, (2_000, 8_000, 32_000))
    assert medium < 4 * 1.5 * small and large < 16 * 1.5 * small


@pytest.mark.parametrize(
    ("radius", "min_neighbours"), [(1.0, 3), (1.5, 6), (0.0, 2), (50.0, 5)]
)
def test_dbscan_matches_brute_force(spark, small_blocks, radius, min_neighbours):
    matrix = _make_grid_points_with_duplicates()
    actual = (
        dbscan(make_points_df(spark, matrix), radius, min_neighbours)
        .orderBy("id")
        .collect()
    )
    expected_clusters, expected_roles = brute_force.dbscan(
        matrix, radius, min_neighbours
    )
    assert [row.role for row in actual] == expected_roles
    assert [row.cluster for row in actual] == expected_clusters


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_of_long_chains(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    edges_df = (
        spark.range(1_000).filter("id <> 499").selectExpr("id AS a", "id + 1 AS b")
    )
    summary_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in summary_df.collect()) == [
        (0, 499, 500),
        (500, 1_000, 501),
    ]


def _compute_silhouettes(spark, matrix, clusters, **options):
    rows = [
        (point_id(i), vector, int(c))
        for i, (vector, c) in enumerate(zip(matrix.tolist(), clusters))
    ]
    df = create_small_dataframe(spark, rows, "id string, vector array<double>, c int")
    return [
        row.silhouette
        for row in silhouettes(df, ["c"], **options).orderBy("cluster").collect()
    ]


def test_silhouettes_of_small_clusters_are_exact(spark):
    matrix = np.array([[0.0], [1.0], [1.0], [8.0], [8.0], [30.0]])
    clusters = np.array([0, 0, 0, 1, 1, 2])
    expected = brute_force.silhouettes(matrix, clusters)
    assert _compute_silhouettes(spark, matrix, clusters) == pytest.approx(
        [expected[clusters == c].mean() for c in range(3)]
    )
    assert _compute_silhouettes(spark, matrix, clusters * 0) == [None]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sampled_silhouettes_are_accurate_with_long_tails_and_duplicates(spark, seed):
    rng = np.random.default_rng(seed)
    clusters = np.arange(6_000) % 3
    matrix = rng.lognormal(clusters[:, None], 1.5, (6_000, 4))
    matrix[clusters == 2] = 40
    expected = brute_force.silhouettes(matrix, clusters)
    actual = _compute_silhouettes(spark, matrix, clusters, seed=seed)
    assert actual == pytest.approx(
        [expected[clusters == c].mean() for c in range(3)], abs=0.02
    )


def test_kmeans_recovers_true_cluster_count(spark):
    true_labels = np.arange(300) % 3
    matrix = np.random.default_rng(0).normal(np.eye(3)[true_labels] * 20)
    segmentation = fit_best_kmeans(make_points_df(spark, matrix), range(2, 6))
    assert segmentation.k == 3
    assert (
        len(
            set(
                zip(
                    true_labels,
                    (
                        row.cluster
                        for row in segmentation.points.orderBy("id").collect()
                    ),
                )
            )
        )
        == 3
    )


def test_silhouette_for_each_k_is_within_default_tolerance(spark, monkeypatch):
    labels_per_k = []

    def silhouettes_spy(points_df, label_cols, *args):
        labels_per_k.extend(
            np.array(points_df.orderBy("id").select(label_cols).collect()).T
        )
        return silhouettes(points_df, label_cols, *args)

    monkeypatch.setattr(kmeans, "silhouettes", silhouettes_spy)
    matrix = np.random.default_rng(0).lognormal(0, 1, (5_000, 3))
    actual = fit_best_kmeans(make_points_df(spark, matrix), range(2, 9)).silhouettes
    assert actual == pytest.approx(
        [brute_force.silhouettes(matrix, labels).mean() for labels in labels_per_k],
        abs=0.02,
    )


def test_kmeans_skips_k_above_distinct_point_count(spark):
    segmentation = fit_best_kmeans(
        make_points_df(spark, np.array([[0], [0], [5], [5]])), range(2, 5)
    )
    assert (segmentation.k, segmentation.silhouettes) == (2, [1.0, None, None])


def _cut_hierarchy(hierarchy, *cluster_counts):
    return np.array(
        hierarchy.points.orderBy("id")
        .select(*map(hierarchy.cut, cluster_counts))
        .collect()
    ).T


def test_hierarchy_matches_ward_linkage_on_small_input(spark):
    matrix = np.random.default_rng(0).normal(size=(60, 3))
    matrix[:10] = matrix[0]
    hierarchy = Hierarchy(make_points_df(spark, matrix))
    (clusters,) = _cut_hierarchy(hierarchy, 5)
    assert len(set(zip(clusters, brute_force.ward_clusters(matrix, 5)))) == 5
    tree = hierarchy.tree(5).collect()
    assert [node.size for node in tree[:5]] == np.bincount(clusters).tolist()
    assert all(
        node.size == tree[node.left_child].size + tree[node.right_child].size
        for node in tree[5:]
    )
    assert [node.height for node in tree] == sorted(node.height for node in tree)


def test_hierarchy_inertia_is_close_to_ward_linkage_on_large_input(spark):
    matrix = np.random.default_rng(0).lognormal(size=(1_200, 5))
    clusters, leaves = _cut_hierarchy(
        Hierarchy(make_points_df(spark, matrix), groups=64), 5, 30
    )
    assert len(set(zip(clusters, leaves))) == 30
    ward_inertia = brute_force.sum_of_squares(
        matrix, brute_force.ward_clusters(matrix, 5)
    )
    assert brute_force.sum_of_squares(matrix, clusters) < 1.1 * ward_inertia
