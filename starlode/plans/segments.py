"""User and business segmentation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.columns import string_array_literal
from starlode.functions.vectors import assemble, constant, one_hot
from starlode.operators.dbscan import dbscan
from starlode.operators.hierarchy import GROUPS, Hierarchy
from starlode.operators.importances import forest_importances
from starlode.operators.kmeans import Segmentation, fit_best_kmeans
from starlode.operators.neighbours import nearest_neighbours
from starlode.operators.sampling import SEED
from starlode.operators.scaling import principal_coordinates, standardize
from starlode.operators.silhouette import SILHOUETTE_ERROR, silhouettes
from starlode.operators.statistics import (
    OUTLIER_Z,
    f_scores,
    group_moments,
    add_outlier_scores,
)
from starlode.plans.businesses import BUSINESS_FEATURES, build_business_features
from starlode.plans.categories import FEATURE_CATEGORIES
from starlode.plans.engagement import category_shares
from starlode.plans.features import (
    FEATURES,
    VOTES,
    get_category_vocabulary,
    build_user_features,
)
from starlode.session import materialize, create_small_dataframe, repartition_small_scan
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_report, write_table

MIN_K = 2
MAX_K = 8
RADIUS = 1.5
MIN_NEIGHBOURS = 5
HIERARCHY_CLUSTERS = 5
LEADING_FEATURES = 10

# DBSCAN and hierarchical clustering include the helpfulness label as a feature; k-means does not.
_STANDARDISED_COLUMNS = (*FEATURES, "label")


def _remove_outliers(
    df: DataFrame,
    id_col: str,
    outlier_cols: Sequence[str],
    vector: Column,
    outlier_z: float,
    folder: str,
) -> DataFrame:
    """Return points from a materialized DataFrame, dropping outliers in any of ``outlier_cols``. Reports their count."""
    scored = add_outlier_scores(df, outlier_cols, outlier_z)
    write_report(
        scored.selectExpr("count(*) AS rows", "count_if(is_outlier) AS outliers"),
        folder,
        "outliers",
    )
    return scored.filter("NOT is_outlier").select(
        F.col(id_col).alias("id"), vector.alias("vector")
    )


def remove_user_outliers(users: DataFrame, outlier_z: float, folder: str) -> DataFrame:
    """Return unscaled inlier points from materialized ``build_user_features`` output and report the outlier count."""
    return _remove_outliers(
        users, "user_id", FEATURES, assemble(FEATURES), outlier_z, folder
    )


def standardised_users(
    users: DataFrame, features: Sequence[str] = _STANDARDISED_COLUMNS
) -> DataFrame:
    return standardize(
        materialize(
            users.select(
                F.col("user_id").alias("id"), assemble(features).alias("vector")
            )
        )
    )


def _cluster_moments(points: DataFrame, features: Sequence[str]) -> DataFrame:
    values = points.select(
        "cluster",
        F.inline(F.arrays_zip(string_array_literal(features), "vector")).alias(
            "feature", "value"
        ),
    )
    return group_moments(values, "cluster")


def cluster_profile(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the mean of each feature per cluster, rounded to four decimals."""
    means = _cluster_moments(points, features).selectExpr(
        "cluster", "size", "feature", "bround(mean, 4) AS mean"
    )
    return means.orderBy(
        "cluster", F.array_position(string_array_literal(features), F.col("feature"))
    )


def _cluster_assignments(
    segmentation: Segmentation, id_col: str, axes: int = 0
) -> DataFrame:
    coordinates = principal_coordinates(segmentation.points, axes) if axes else {}
    return segmentation.points.select(
        F.col("id").alias(id_col),
        "cluster",
        F.lit(segmentation.k).alias("k"),
        F.lit(segmentation.silhouettes).cast("array<double>").alias("silhouettes"),
        *(coordinate.alias(name) for name, coordinate in coordinates.items()),
    )


def _fit_user_segments(
    data: Dataset,
    folder: str,
    k_values: range,
    outlier_z: float,
    silhouette_error: float,
    seed: int,
) -> Segmentation:
    points = remove_user_outliers(
        materialize(build_user_features(data)), outlier_z, folder
    )
    segmentation = fit_best_kmeans(points, k_values, seed, silhouette_error)
    write_report(
        cluster_profile(segmentation.points, FEATURES), folder, "user_cluster_profile"
    )
    return segmentation


def user_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
    silhouette_error: float = SILHOUETTE_ERROR,
    outlier_z: float = OUTLIER_Z,
    seed: int = SEED,
) -> DataFrame:
    """Segment users by their unscaled mean features, choosing k by silhouette score, and project them to 2-D.

    Outliers are removed first. Reports the outlier count and feature means per cluster.
    """
    folder = output_folder(spark, output_dir, data_dir)
    segmentation = _fit_user_segments(
        Dataset(spark, data_dir),
        folder,
        range(min_k, max_k + 1),
        outlier_z,
        silhouette_error,
        seed,
    )
    return _cluster_assignments(segmentation, "user_id", axes=2)


def _forest_importances(
    segmentation: Segmentation, trees: int, depth: int, seed: int
) -> list[float]:
    if segmentation.k < 2:
        return [0.0] * len(FEATURES)
    return forest_importances(
        segmentation.points.selectExpr("id", "vector", "cluster AS label"),
        segmentation.k,
        trees,
        depth,
        seed,
    )


def user_cluster_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
    silhouette_error: float = SILHOUETTE_ERROR,
    outlier_z: float = OUTLIER_Z,
    trees: int = 200,
    depth: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Explain the user segments with each feature's per-cluster moments, F-score and random forest importance.

    Saves each user's cluster with three principal coordinates and reports the top ten features by each score.
    """
    folder = output_folder(spark, output_dir, data_dir)
    segmentation = _fit_user_segments(
        Dataset(spark, data_dir),
        folder,
        range(min_k, max_k + 1),
        outlier_z,
        silhouette_error,
        seed,
    )
    moments = materialize(_cluster_moments(segmentation.points, FEATURES))
    sorted_moments = F.expr(
        "sort_array(collect_list(struct(cluster, size, mean, variance))) AS clusters"
    )
    importance = F.map_from_arrays(
        string_array_literal(FEATURES),
        constant(_forest_importances(segmentation, trees, depth, seed)),
    )
    feature_stats = f_scores(moments).join(
        moments.groupBy("feature").agg(sorted_moments), "feature"
    )
    feature_stats = feature_stats.select(
        "feature",
        "overall_mean",
        *(
            F.col(f"clusters.{moment}").alias(f"cluster_{moment}s")
            for moment in ("size", "mean", "variance")
        ),
        "f_score",
        importance[F.col("feature")].alias("importance"),
    )
    write_table(
        _cluster_assignments(segmentation, "user_id", axes=3).drop("k", "silhouettes"),
        folder,
        "user_clusters",
    )
    for score in ("f_score", "importance"):
        top_features = feature_stats.orderBy(F.desc(score), "feature").limit(
            LEADING_FEATURES
        )
        write_report(
            top_features.select("feature", score), folder, f"features_by_{score}"
        )
    return feature_stats


def business_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = FEATURE_CATEGORIES,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
    silhouette_error: float = SILHOUETTE_ERROR,
    outlier_z: float = OUTLIER_Z,
    seed: int = SEED,
) -> DataFrame:
    """Segment businesses by rating, traffic, opening hours and categories, choosing k by silhouette score.

    Outliers are removed first, using only the numeric columns so that rare categories are not flagged. Reports
    the outlier count and feature means per cluster.
    """
    folder = output_folder(spark, output_dir, data_dir)
    businesses, vocabulary = build_business_features(
        Dataset(spark, data_dir), top_categories
    )
    vector = F.concat(
        assemble(BUSINESS_FEATURES), one_hot("top_categories", vocabulary)
    )
    points = _remove_outliers(
        materialize(businesses),
        "business_id",
        BUSINESS_FEATURES,
        vector,
        outlier_z,
        folder,
    )
    segmentation = fit_best_kmeans(
        points, range(min_k, max_k + 1), seed, silhouette_error
    )
    features = [*BUSINESS_FEATURES, *(f"category={name}" for name in vocabulary)]
    write_report(
        cluster_profile(segmentation.points, features),
        folder,
        "business_cluster_profile",
    )
    return _cluster_assignments(segmentation, "business_id")


def user_taste_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = FEATURE_CATEGORIES,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
    silhouette_error: float = SILHOUETTE_ERROR,
    seed: int = SEED,
) -> DataFrame:
    """Segment users by the share of their reviews in each top category, choosing k by silhouette score.

    Users with no reviews in a top category are excluded. Reports the mean shares per cluster.
    """
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    vocabulary = get_category_vocabulary(data, top_categories)
    shares = F.expr("map_from_entries(collect_list((category, share))) AS shares")
    vector = F.transform(
        string_array_literal(vocabulary),
        lambda name: F.coalesce(F.col("shares")[name], F.lit(0.0)),
    )
    user_shares = (
        category_shares(data, vocabulary)
        .groupBy(F.col("user_id").alias("id"))
        .agg(shares)
    )
    points = materialize(user_shares.select("id", vector.alias("vector")))
    segmentation = fit_best_kmeans(
        points, range(min_k, max_k + 1), seed, silhouette_error
    )
    write_report(
        cluster_profile(segmentation.points, vocabulary),
        folder,
        "taste_cluster_profile",
    )
    return _cluster_assignments(segmentation, "user_id")


def user_dbscan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Cluster users with DBSCAN on their standardised features, marking unassigned users as noise.

    Reports the size of every cluster, including noise.
    """
    folder = output_folder(spark, output_dir, data_dir)
    clustered = dbscan(
        standardised_users(build_user_features(Dataset(spark, data_dir))),
        radius,
        min_neighbours,
    )
    users = write_table(
        clustered.withColumnRenamed("id", "user_id"), folder, "density_clusters"
    )
    sizes = users.groupBy("cluster").agg(F.expr("count(*) AS users")).orderBy("cluster")
    write_report(sizes, folder, "density_cluster_sizes")
    return users


def user_k_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Compute each user's k-distance: the smallest radius that makes them a core point in ``user_dbscan``.

    Saves the distances in ascending order. The knee of this curve suggests a suitable radius.
    """
    folder = output_folder(spark, output_dir, data_dir)
    points = standardised_users(build_user_features(Dataset(spark, data_dir)))
    distances = (
        nearest_neighbours(points, points, min_neighbours)
        .groupBy(F.col("id").alias("user_id"))
        .agg(
            F.expr(f"max(IF(rank = {min_neighbours:d}, distance, NULL)) AS k_distance")
        )
    )
    distances = write_table(
        materialize(distances).orderBy("k_distance"), folder, "k_distance_curve"
    )
    return distances


def user_hierarchical_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = HIERARCHY_CLUSTERS,
    leaves: int = 30,
    groups: int = GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all users with Ward linkage and return their assignments at a coarse and a fine dendrogram cut.

    The hierarchy starts from ``groups`` k-means clusters. Reports the dendrogram above the leaves
    and the standardised feature means per cluster.
    """
    if not 1 <= clusters <= leaves <= groups:
        raise ValueError("The cuts must satisfy 1 <= clusters <= leaves <= groups.")
    folder = output_folder(spark, output_dir, data_dir)
    hierarchy = Hierarchy(
        standardised_users(build_user_features(Dataset(spark, data_dir))), groups, seed
    )
    users = hierarchy.points.withColumns(
        {"cluster": hierarchy.cut(clusters), "leaf": hierarchy.cut(leaves)}
    )
    write_report(hierarchy.tree(leaves), folder, "hierarchy_tree")
    write_report(
        cluster_profile(users, _STANDARDISED_COLUMNS), folder, "hierarchy_profile"
    )
    return users.selectExpr("id AS user_id", "cluster", "leaf")


def approx_silhouette(
    spark: SparkSession,
    data_dir: str,
    *,
    silhouette_error: float = SILHOUETTE_ERROR,
    seed: int = SEED,
) -> DataFrame:
    """Estimate silhouette scores for elite and regular users on their lifetime statistics, per segment and overall."""
    columns = ["review_count", *VOTES, "fans", "average_stars"]
    complete_users = repartition_small_scan(
        Dataset(spark, data_dir)["reviewers"].dropna(subset=columns), "user_id"
    )
    points = complete_users.select(
        F.col("user_id").alias("id"),
        assemble(columns).alias("vector"),
        F.expr("IF(elite <> '', 1, 0) AS is_elite"),
    )
    scores = silhouettes(
        standardize(materialize(points)), ["is_elite"], seed, silhouette_error
    ).selectExpr(
        "explode(array(IF(cluster = 1, 'elite', 'regular'), 'all')) AS segment",
        "points",
        "silhouette",
    )
    default_total = create_small_dataframe(
        spark, [("all", 0, None)], "segment string, points bigint, silhouette double"
    )
    weighted_mean = F.expr(
        "try_divide(sum(points * silhouette), sum(points)) AS silhouette"
    )
    return (
        scores.union(default_total)
        .groupBy("segment")
        .agg(F.expr("sum(points) AS users"), weighted_mean)
    )
