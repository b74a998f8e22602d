"""K-means with the number of clusters chosen by silhouette score."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.sampling import SEED
from starlode.operators.scaling import moments
from starlode.operators.silhouette import SILHOUETTE_ERROR, silhouettes
from starlode.operators.training import CHEAP_MIN_ROWS_PER_TASK, training_layout
from starlode.session import run_concurrently

MAX_ITERATIONS = 300
# A fit has converged when no centre moves by more than this fraction of the features' RMS standard deviation.
TOLERANCE = 0.01

_MAX_FIT_ATTEMPTS = 3


class Segmentation(NamedTuple):
    """The points with their ``cluster``, the selected k, and the mean silhouette score of each candidate k."""

    points: DataFrame
    k: int
    silhouettes: list[float | None]


def laid_out(
    points: DataFrame, min_rows_per_task: int = CHEAP_MIN_ROWS_PER_TASK
) -> tuple[DataFrame, int, float]:
    """Return the materialized points with an MLlib ``features`` column, the row count and the convergence tolerance."""
    stats = moments(points)
    num_rows, tolerance = (
        (stats.rows, TOLERANCE * math.sqrt((stats.deviation**2).mean()))
        if stats
        else (0, 0)
    )
    training_data = training_layout(
        points.selectExpr("*", "id AS _key"), "_key", num_rows, min_rows_per_task
    )
    return (
        training_data.withColumn("features", array_to_vector(F.col("vector"))),
        num_rows,
        tolerance,
    )


def _fit(
    features: DataFrame, k: int, tolerance: float, seed: int
) -> KMeansModel | None:
    """Fit a model with k non-empty clusters, retrying with new seeds. Return None if no attempt yields that many."""
    estimator = KMeans(
        k=k, maxIter=MAX_ITERATIONS, tol=tolerance, predictionCol=f"of_{k}"
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    return None


def fit_best_kmeans(
    points: DataFrame,
    k_range: range,
    seed: int = SEED,
    silhouette_error: float = SILHOUETTE_ERROR,
) -> Segmentation:
    """Cluster points (``id``, ``vector``) for each k and select the best by silhouette, the smaller k on ties.

    Each k requires more than k points, at least k of them distinct; otherwise its silhouette is None. If no
    k qualifies, all points are assigned to one cluster.
    """
    if not k_range or min(k_range) < 2:
        raise ValueError("The range of k must not be empty or start below 2.")
    labelled, num_rows, tolerance = laid_out(points)
    valid_ks = [k for k in k_range if k < num_rows]
    fits = run_concurrently(
        points.sparkSession,
        lambda k: _fit(labelled.select("features"), k, tolerance, seed),
        valid_ks,
    )
    models = {k: model for k, model in zip(valid_ks, fits) if model}
    if not models:
        return Segmentation(
            points.withColumn("cluster", F.lit(0)), 1, [None] * len(k_range)
        )

    for model in models.values():
        labelled = model.transform(labelled)
    cluster_scores = silhouettes(
        labelled, [f"of_{k}" for k in models], seed, silhouette_error
    )
    means = dict(
        cluster_scores.groupBy("labelling")
        .agg(F.expr("sum(points * silhouette) / sum(points)"))
        .collect()
    )
    scores = {k: means[index] for index, k in enumerate(models)}
    best_k = max(scores, key=lambda k: (scores[k], -k))
    clustered = labelled.select(*points.columns, F.col(f"of_{best_k}").alias("cluster"))
    return Segmentation(clustered, best_k, [scores.get(k) for k in k_range])
