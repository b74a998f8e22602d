"""Persisted user segmentation models, a comparison of three clustering methods, and a user neighbour embedding."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.columns import numeric_columns, quoted
from starlode.functions.vectors import assemble, constant, dot
from starlode.operators.agreement import adjusted_rand_index, mean_silhouette
from starlode.operators.dbscan import dbscan
from starlode.operators.hierarchy import Hierarchy
from starlode.operators.kmeans import fit_best_kmeans
from starlode.operators.neighbour_map import NEIGHBOURHOOD, compute_neighbour_embedding
from starlode.operators.sampling import SEED
from starlode.operators.scaling import Moments, moments, moments_by, standardize
from starlode.operators.silhouette import SILHOUETTE_ERROR
from starlode.operators.statistics import OUTLIER_Z, add_outlier_scores
from starlode.plans import segments
from starlode.plans.engagement import user_engagement
from starlode.plans.features import FEATURES, build_user_features
from starlode.plans.segments import (
    MAX_K,
    MIN_K,
    cluster_profile,
    remove_user_outliers,
    standardised_users,
)
from starlode.session import run_concurrently, materialize
from starlode.sources import files
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_report, write_table

UNASSIGNED_CLUSTER = -1


def _numbers(values: Sequence[float | None]) -> Column:
    return F.lit(list(values)).cast("array<double>")


def assign_user_clusters(users: DataFrame, segment_dir: str) -> DataFrame:
    """Use a saved segmentation model to add each user's nearest ``cluster`` and ``distances`` to all centroids."""
    model = json.loads(
        files.read_text_file(users.sparkSession, f"{segment_dir}/segments.json")
        or "null"
    )
    if model is None:
        raise FileNotFoundError(f"{segment_dir} holds no saved segments.")
    scaled = users.withColumn("vector", assemble(model["features"]))
    scaled = scaled.withColumn("vector", Moments.from_json(model["scaling"]).z_scores())
    offsets = [
        F.zip_with("vector", constant(centroid), lambda value, mean: value - mean)
        for centroid in model["centres"]
    ]
    distances = F.array(*(F.sqrt(dot(offset, offset)) for offset in offsets)).cast(
        "array<double>"
    )
    nearest_cluster = F.expr("int(array_position(distances, array_min(distances)) - 1)")
    return (
        scaled.withColumn("distances", distances)
        .withColumn("cluster", nearest_cluster)
        .drop("vector")
    )


def segment_users(
    users: DataFrame,
    features: Sequence[str],
    folder: str,
    k_values: range = range(MIN_K, MAX_K + 1),
    seed: int = SEED,
) -> DataFrame:
    """Cluster a user DataFrame on the given features and return the assignments for all users.

    Fits k-means on standardised features, excluding 'incomplete' and 'outlier' users. Saves the feature names,
    scaling parameters and centroids for ``assign_user_clusters``, which assigns the excluded users. Reports user
    counts per ``role`` and unscaled feature means per cluster.
    """
    users = materialize(users.select("user_id", *map(quoted, features)))
    is_complete = F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in features)
    )
    scored = add_outlier_scores(users.filter(is_complete), features)
    inliers = scored.filter("NOT is_outlier").select(
        F.col("user_id").alias("id"), assemble(features).alias("vector")
    )
    scaling = moments(inliers) or Moments.of_nothing(len(features))
    points = inliers.withColumns(
        {"unscaled": F.col("vector"), "vector": scaling.z_scores()}
    )
    segmentation = fit_best_kmeans(points, k_values, seed)

    cluster_stats = (
        sorted(moments_by(segmentation.points, F.col("cluster")).items())
        if segmentation.k > 1
        else []
    )
    centroids = [stats.mean.tolist() for _, stats in cluster_stats]
    model = {
        "features": list(features),
        "scaling": scaling.as_json(),
        "centres": centroids,
    }
    files.write_text_file(
        users.sparkSession, f"{folder}/segments.json", json.dumps(model)
    )

    fitted = segmentation.points.selectExpr(
        "id AS user_id", "cluster AS fitted_cluster"
    )
    role = (
        F.when(~is_complete, "incomplete")
        .when(F.isnull("fitted_cluster"), "outlier")
        .otherwise("fitted")
    )
    cluster = F.expr("IF(cluster IS NULL, NULL, coalesce(fitted_cluster, cluster))")
    assignments = assign_user_clusters(
        users.join(fitted, "user_id", "left").withColumn("role", role), folder
    ).select(
        "user_id",
        "role",
        cluster.alias("cluster"),
        F.get("distances", cluster).alias("distance"),
        F.lit(len(centroids) or None).cast("int").alias("k"),
        _numbers(segmentation.silhouettes).alias("silhouettes"),
    )
    assignments = write_table(assignments, folder, "user_segments")
    write_report(
        assignments.groupBy("role").count().orderBy("role"), folder, "user_roles"
    )
    unscaled = segmentation.points.withColumn("vector", F.col("unscaled"))
    write_report(cluster_profile(unscaled, features), folder, "segment_profile")
    return assignments


def user_engagement_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: Sequence[str] = (),
    min_k: int = MIN_K,
    max_k: int = MAX_K,
    seed: int = SEED,
) -> DataFrame:
    """Segment users on ``user_engagement`` features (all numeric columns by default) and save the model."""
    users = user_engagement(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    return segment_users(
        users, features or numeric_columns(users), folder, range(min_k, max_k + 1), seed
    )


def segmentation_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    silhouette_error: float = SILHOUETTE_ERROR,
    seed: int = SEED,
) -> DataFrame:
    """Compare k-means, hierarchical clustering and DBSCAN on the same users by coverage, silhouette and agreement.

    Outliers and noise are unassigned (cluster -1). All silhouette scores are computed on the standardised features,
    excluding the label. ``agreement`` is the adjusted Rand index of each pair of methods over the users assigned by
    both. Reports the size and feature means of every cluster.
    """
    folder = output_folder(spark, output_dir, data_dir)
    users = write_table(
        build_user_features(Dataset(spark, data_dir)), folder, "user_features"
    )
    scaled_with_label = standardised_users(users)

    def run_kmeans() -> DataFrame:
        points = remove_user_outliers(users, OUTLIER_Z, folder)
        return fit_best_kmeans(
            points, range(MIN_K, MAX_K + 1), seed, silhouette_error
        ).points

    def run_hierarchical() -> DataFrame:
        hierarchy = Hierarchy(scaled_with_label, seed=seed)
        return hierarchy.points.withColumn(
            "cluster", hierarchy.cut(segments.HIERARCHY_CLUSTERS)
        )

    def run_dbscan() -> DataFrame:
        return dbscan(scaled_with_label, segments.RADIUS, segments.MIN_NEIGHBOURS)

    methods = {
        "kmeans_cluster": run_kmeans,
        "hierarchy_cluster": run_hierarchical,
        "density_cluster": run_dbscan,
    }
    assignments = run_concurrently(
        spark,
        lambda name: methods[name]().select("id", F.col("cluster").alias(name)),
        methods,
    )
    points = users.select(
        F.col("user_id").alias("id"), assemble(FEATURES).alias("vector")
    )
    points = materialize(
        reduce(lambda acc, df: acc.join(df, "id", "left"), assignments, points).fillna(
            UNASSIGNED_CLUSTER
        )
    )
    scaled = standardize(points)

    def filter_assigned(df: DataFrame, *cluster_cols: str) -> DataFrame:
        assigned_by_all = " AND ".join(
            f"{name} <> {UNASSIGNED_CLUSTER}" for name in cluster_cols
        )
        return df.filter(assigned_by_all).withColumn("cluster", F.col(cluster_cols[0]))

    def evaluate_method(name: str) -> float | None:
        write_report(
            cluster_profile(filter_assigned(points, name), FEATURES),
            folder,
            f"{name}_profile",
        )
        return mean_silhouette(filter_assigned(scaled, name), seed, silhouette_error)

    pairs = itertools.combinations(methods, 2)
    metrics = {
        "coverage": points.selectExpr(
            *(f"avg(int({name} <> {UNASSIGNED_CLUSTER}))" for name in methods)
        ).first(),
        "silhouettes": run_concurrently(spark, evaluate_method, methods),
        "agreement": run_concurrently(
            spark,
            lambda pair: adjusted_rand_index(filter_assigned(points, *pair), *pair),
            pairs,
        ),
    }
    return points.selectExpr("id AS user_id", *methods).withColumns(
        {name: _numbers(v) for name, v in metrics.items()}
    )


def user_neighbour_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    neighbourhood: int = NEIGHBOURHOOD,
    dimensions: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Embed the users from ``user_kmeans`` in two or three dimensions, preserving local neighbourhoods.

    Distances between widely separated clusters are not meaningful. Saves the embedding with each user's cluster
    and reports the outlier count.
    """
    if dimensions not in (2, 3):
        raise ValueError(f"A map has two or three dimensions, not {dimensions}.")
    folder = output_folder(spark, output_dir, data_dir)
    users = materialize(build_user_features(Dataset(spark, data_dir)))
    clustered = fit_best_kmeans(
        remove_user_outliers(users, OUTLIER_Z, folder), range(MIN_K, MAX_K + 1), seed
    ).points
    embedding = compute_neighbour_embedding(
        clustered, neighbourhood, dimensions, seed
    ).join(clustered.select("id", "cluster"), "id")
    axes = [
        F.col("place")[axis].alias(name) for axis, name in enumerate("xyz"[:dimensions])
    ]
    embedded_users = users.select("user_id", "label").join(
        embedding.withColumnRenamed("id", "user_id"), "user_id"
    )
    return write_table(
        embedded_users.select("user_id", "label", *axes, "cluster"), folder, "user_map"
    ).drop("cluster")
