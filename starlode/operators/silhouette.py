"""Approximate Euclidean silhouette scores in time linear in the number of points.

MLlib's Euclidean silhouette uses squared distances, which gives a different score. Here every point is
scored, but its mean distance to a cluster is estimated from a bounded weighted sample of that cluster,
following Altieri, Pietracaprina, Pucci and Vandin (2021). Clusters smaller than half the sample size are
included in full, so the result is exact for small inputs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators.matrices import (
    as_matrix,
    as_vectors,
    iter_distance_blocks,
    squared_distances,
)
from starlode.operators.sampling import SEED, lot
from starlode.operators.scaling import moments_by

SILHOUETTE_ERROR = 0.02

# Bound on a single sampled point's relative error in a mean distance after calibration, even for long-tailed data.
_RELATIVE_SPREAD = 1 / 3


class _ClusterStats:
    """Size, centroid and RMS radius of each cluster, indexed consecutively across all labellings."""

    def __init__(self, points: DataFrame, num_labellings: int):
        assignments = points.selectExpr(
            "vector", "posexplode(clusters) AS (labelling, cluster)"
        )
        stats = sorted(
            moments_by(assignments, F.struct("labelling", "cluster")).items()
        )
        self.labelling = np.array([labelling for (labelling, _), _ in stats])
        self.sizes = np.array([moments.rows for _, moments in stats])
        self.means = np.array([moments.mean for _, moments in stats])
        self.radii = np.array(
            [np.linalg.norm(moments.deviation) or 1.0 for _, moments in stats]
        )
        self._numbers = np.zeros(
            (num_labellings, max((key.cluster for key, _ in stats), default=0) + 1),
            dtype=int,
        )
        for index, (key, _) in enumerate(stats):
            self._numbers[key.labelling, key.cluster] = index

    def numbers(self, assignments: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return self._numbers[np.arange(len(self._numbers)), as_matrix(assignments)]


def _sampling_probability(stats: _ClusterStats, size: int) -> Column:
    """Return each point's inclusion probability.

    Points far from their centroid contribute most to a mean distance, so they are oversampled.
    """

    @F.arrow_udf("double")
    def inclusion_probability(vectors: pa.Array, assignments: pa.Array) -> pa.Array:
        cluster_idx = stats.numbers(assignments)
        distances = np.sqrt(
            np.take_along_axis(
                squared_distances(as_matrix(vectors), stats.means), cluster_idx, 1
            )
        )
        importance = (1 + distances / stats.radii[cluster_idx]) / (
            2 * stats.sizes[cluster_idx]
        )
        return pa.array(np.minimum(size * importance.max(axis=1), 1.0))

    # Mark the UDF nondeterministic, or Spark duplicates it in a downstream filter and runs two Python workers per task.
    return inclusion_probability.asNondeterministic()("vector", "clusters")


def _calibrated_weights(stats: _ClusterStats, sample: pa.Table) -> np.ndarray:
    """Return one column of sample weights per cluster, calibrated to the cluster's true size and moments.

    A mean distance depends mostly on these, so matching them removes most of the sampling error
    (Deville and Särndal, 1992). Points with an inclusion probability of 1 keep a weight of 1.
    """
    vectors = as_matrix(sample["vector"])
    cluster_idx = stats.numbers(sample["clusters"])
    weights = np.zeros((len(sample), len(stats.sizes)))
    for index, (labelling, size) in enumerate(zip(stats.labelling, stats.sizes)):
        in_cluster = cluster_idx[:, labelling] == index
        design_weights = 1 / sample["chance"].to_numpy()[in_cluster]
        offsets = (vectors[in_cluster] - stats.means[index]) / stats.radii[index]
        aux_vars = np.column_stack(
            [np.ones(len(offsets)), np.square(offsets).sum(axis=1), offsets]
        )
        totals = np.concatenate(
            [[size, size * offsets.any()], np.zeros(offsets.shape[1])]
        )
        weighted_aux = aux_vars * (design_weights - 1)[:, None]
        multipliers = np.linalg.lstsq(
            weighted_aux.T @ aux_vars, totals - design_weights @ aux_vars, rcond=1e-6
        )[0]
        weights[in_cluster, index] = design_weights + weighted_aux @ multipliers
    return weights


def _point_scores(points: DataFrame, stats: _ClusterStats, sample: pa.Table) -> Column:
    """Return each point's silhouette score per labelling, or NaN for a labelling with only one cluster."""
    sc = points.sparkSession.sparkContext
    broadcast_sample = sc.broadcast(
        (as_matrix(sample["vector"]), _calibrated_weights(stats, sample))
    )

    @F.arrow_udf("array<double>")
    def score_points(vectors: pa.Array, assignments: pa.Array) -> pa.Array:
        sampled, weights = broadcast_sample.value
        cluster_idx = stats.numbers(assignments)
        sums = np.vstack(
            [
                np.sqrt(s, out=s) @ weights
                for _, s in iter_distance_blocks(as_matrix(vectors), sampled)
            ]
        )
        intra_dist = np.take_along_axis(sums, cluster_idx, 1) / np.maximum(
            stats.sizes[cluster_idx] - 1, 1
        )
        means = sums / stats.sizes
        np.put_along_axis(means, cluster_idx, np.inf, 1)
        inter_dist = np.column_stack(
            [
                means[:, stats.labelling == i].min(axis=1)
                for i in range(cluster_idx.shape[1])
            ]
        )
        max_dist = np.maximum(intra_dist, inter_dist)
        scores = np.where(np.isfinite(inter_dist), 0.0, np.nan)
        is_defined = (
            np.isfinite(inter_dist) & (max_dist > 0) & (stats.sizes[cluster_idx] > 1)
        )
        return as_vectors(
            np.divide(inter_dist - intra_dist, max_dist, out=scores, where=is_defined)
        )

    return score_points("vector", "clusters")


def silhouettes(
    points: DataFrame,
    cluster_cols: Sequence[str],
    seed: int = SEED,
    error_margin: float = SILHOUETTE_ERROR,
) -> DataFrame:
    """Return the number of ``points`` and the mean ``silhouette`` per ``labelling`` and ``cluster``.

    The input needs a unique ``id``, a ``vector`` and one low-cardinality column of small cluster IDs per
    labelling. In the output, ``labelling`` is an index into ``cluster_cols``. The input is scanned three
    times regardless of the number of labellings. Each cluster's sample is sized so that ``error_margin``
    is two standard errors: 1,112 points by default.
    """
    sample_size = math.ceil((2 * _RELATIVE_SPREAD / error_margin) ** 2)
    points = points.select("id", "vector", F.array(*cluster_cols).alias("clusters"))
    stats = _ClusterStats(points, len(cluster_cols))
    scores = F.expr("array(double(NULL))")
    if len(stats.sizes):
        is_sampled = lot("id", seed) <= F.col("chance")
        sample = (
            points.withColumn("chance", _sampling_probability(stats, sample_size))
            .filter(is_sampled)
            .toArrow()
        )
        scores = _point_scores(points, stats, sample.sort_by("id"))
    return (
        points.select("clusters", F.posexplode(scores).alias("labelling", "score"))
        .groupBy("labelling", F.expr("clusters[labelling] AS cluster"))
        .agg(
            F.expr("count(*) AS points"),
            F.expr("nanvl(avg(score), NULL) AS silhouette"),
        )
    )
