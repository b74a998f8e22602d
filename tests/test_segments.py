"""Tests for clustering and neighbour jobs with no fixed expected output, checked against exact NumPy computations."""

import numpy as np
import pandas as pd
import pytest

from starlode.plans import segments
from starlode.plans.businesses import BUSINESS_FEATURES
from tests import brute_force
from tests.builders import read_table
from tests.support import read_csv, run_job_sql


@pytest.fixture(scope="module")
def users(small_dir):
    return (
        pd.DataFrame(run_job_sql("user_features", small_dir))
        .set_index("user_id")
        .sort_index()
    )


def _remove_outliers(features):
    return features[
        ~((features - features.mean()).abs() / features.std() >= 3).any(axis=1)
    ]


def _check_kmeans(result, features):
    assert list(result.index) == list(features.index)
    k = result.k.iloc[0]
    scores = result.silhouettes.iloc[0]
    points = features.to_numpy(float)
    assert k == np.argmax(scores) + 2
    assert set(result.cluster) == set(range(k))
    assert scores[k - 2] == pytest.approx(
        brute_force.silhouettes(points, result.cluster).mean(), abs=0.005
    )
    centroids = features.groupby(result.cluster).mean().to_numpy()
    assert (
        brute_force.distances(points, centroids).argmin(axis=1) == result.cluster
    ).mean() >= 0.98


def test_user_kmeans(spark, small_dir, users, tmp_path):
    result = (
        segments.user_kmeans(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    inliers = _remove_outliers(users.drop(columns="label"))
    _check_kmeans(result, inliers)

    centred = (inliers - inliers.mean()).to_numpy()
    for name, component in zip(
        ("pc1", "pc2"), np.linalg.svd(centred, full_matrices=False)[2]
    ):
        assert result[name].to_numpy() == pytest.approx(
            centred @ component * np.sign(component[np.abs(component).argmax()])
        )
    assert int(read_csv(tmp_path / "reports/outliers.csv")[0]["outliers"]) == len(
        users
    ) - len(inliers)
    means = inliers.groupby(result.cluster).mean()
    for row in read_csv(tmp_path / "reports/user_cluster_profile.csv"):
        assert float(row["mean"]) == pytest.approx(
            means.loc[int(row["cluster"]), row["feature"]], abs=1e-4
        )


def test_user_cluster_drivers_reports_feature_statistics_and_importance(
    spark, small_dir, users, tmp_path
):
    feature_stats = segments.user_cluster_drivers(
        spark, small_dir, str(tmp_path), max_k=3
    ).collect()
    inliers = _remove_outliers(users.drop(columns="label"))
    assignments = pd.DataFrame(read_table(tmp_path, "user_clusters")).set_index(
        "user_id"
    )
    assert list(assignments.columns) == ["cluster", "pc1", "pc2", "pc3"]
    assert {row.feature for row in feature_stats} == set(inliers.columns)
    for row in feature_stats:
        values = inliers[row.feature]
        groups = values.groupby(assignments.cluster)
        between_variance = (
            groups.size() * (groups.mean() - values.mean()) ** 2
        ).sum() / (groups.ngroups - 1)
        assert row.cluster_sizes == groups.size().tolist()
        assert row.cluster_variances == pytest.approx(groups.var().tolist())
        assert (row.overall_mean, row.f_score) == pytest.approx(
            (values.mean(), between_variance / groups.var().mean())
        )
    assert sum(row.importance for row in feature_stats) == pytest.approx(1)
    top_features = read_csv(tmp_path / "reports/features_by_importance.csv")
    assert (
        top_features[0]["feature"]
        == max(feature_stats, key=lambda row: row.importance).feature
    )


def test_business_kmeans(spark, small_dir, tmp_path):
    features = (
        pd.DataFrame(run_job_sql("business_features", small_dir))
        .set_index("business_id")
        .sort_index()
    )
    category_flags = features.top_categories.str.join("|").str.get_dummies()
    result = segments.business_kmeans(
        spark, small_dir, str(tmp_path), max_k=4
    ).toPandas()
    _check_kmeans(
        result.set_index("business_id").sort_index(),
        _remove_outliers(features[list(BUSINESS_FEATURES)]).join(category_flags),
    )
    assert (
        len(read_csv(tmp_path / "reports/business_cluster_profile.csv"))
        == result.k[0] * 61
    )


def test_user_taste_kmeans(spark, small_dir):
    engagement = pd.DataFrame(run_job_sql("user_category_engagement", small_dir))
    category_shares = engagement.pivot(
        index="user_id", columns="category", values="share"
    ).fillna(0)
    result = segments.user_taste_kmeans(spark, small_dir, max_k=4).toPandas()
    _check_kmeans(result.set_index("user_id").sort_index(), category_shares)


def test_user_hierarchical_clusters(spark, small_dir, users, tmp_path):
    result = (
        segments.user_hierarchical_clusters(spark, small_dir, str(tmp_path))
        .orderBy("user_id")
        .toPandas()
    )
    assert (set(result.cluster), set(result.leaf)) == (set(range(5)), set(range(30)))
    assert len(set(zip(result.cluster, result.leaf))) == 30
    points = brute_force.standardized(users.to_numpy())
    ward_inertia = brute_force.sum_of_squares(
        points, brute_force.ward_clusters(points, 5)
    )
    assert brute_force.sum_of_squares(points, result.cluster) <= 1.1 * ward_inertia
    tree = read_csv(tmp_path / "reports/hierarchy_tree.csv")
    assert (len(tree), int(tree[-1]["size"])) == (59, len(users))


def test_dbscan_core_points_match_k_distance_threshold(spark, tiny_dir, tmp_path):
    assignments = segments.user_dbscan(
        spark, tiny_dir, str(tmp_path), radius=3.0, min_neighbours=4
    ).collect()
    segments.user_k_distance(spark, tiny_dir, str(tmp_path), min_neighbours=4)
    curve = read_table(tmp_path, "k_distance_curve")
    assert curve == sorted(curve, key=lambda row: row["k_distance"])
    core_ids = {row.user_id for row in assignments if row.role == "core"}
    assert core_ids and core_ids == {
        row["user_id"] for row in curve if row["k_distance"] <= 3
    }
    cluster_sizes = read_csv(tmp_path / "reports/density_cluster_sizes.csv")
    assert (
        cluster_sizes[0]["cluster"],
        sum(int(row["users"]) for row in cluster_sizes),
    ) == ("-1", len(assignments))


def test_approx_silhouette_by_elite_status_matches_brute_force(spark, data_root):
    columns = ["review_count", "useful", "funny", "cool", "fans", "average_stars"]
    reviewers = pd.DataFrame(read_table(data_root / "sf0.1", "reviewers")).dropna(
        subset=columns
    )
    is_elite = (reviewers.elite.fillna("") != "").to_numpy()
    silhouettes = brute_force.silhouettes(
        brute_force.standardized(reviewers[columns].to_numpy()), is_elite
    )
    scores_by_segment = {
        "all": silhouettes,
        "elite": silhouettes[is_elite],
        "regular": silhouettes[~is_elite],
    }
    actual = {
        row.segment: row[1:]
        for row in segments.approx_silhouette(spark, str(data_root / "sf0.1")).collect()
    }
    assert actual == {
        segment: (len(scores), pytest.approx(scores.mean(), abs=0.01))
        for segment, scores in scores_by_segment.items()
    }
