"""Scalable hierarchical clustering with Ward linkage.

Ward's method needs only the size and mean of the groups that it merges. Distributed k-means first
preclusters the points into a configurable number of compact groups, and only those are merged on the
driver. If there are no more distinct points than groups, each distinct point forms its own group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators.kmeans import MAX_ITERATIONS, laid_out
from starlode.operators.matrices import squared_distances, squared_norms
from starlode.operators.sampling import SEED
from starlode.operators.scaling import moments_by
from starlode.operators.training import EXPENSIVE_MIN_ROWS_PER_TASK
from starlode.session import create_small_dataframe

GROUPS = 256

# Each k-means|| initialization step samples points far from the current centres; this many steps cover outliers.
_SEEDING_PASSES = 6


class Merge(NamedTuple):
    """One merge step: group ``absorbed`` is merged into group ``kept``, which then has ``size`` points."""

    kept: int
    absorbed: int
    height: float
    size: int


def ward_merges(sizes: np.ndarray, means: np.ndarray) -> list[Merge]:
    """Repeatedly merge the two weighted groups that least increase the within-cluster sum of squares."""
    sizes = sizes.astype(float)
    means = means.copy()
    merges = []
    costs = (
        squared_distances(means, means)
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(sizes) - 1):
        pair = sorted(map(int, np.unravel_index(costs.argmin(), costs.shape)))
        dst, src = pair
        means[dst], sizes[dst] = (
            np.average(means[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        merges.append(
            Merge(dst, src, float(np.sqrt(2 * costs[dst, src])), int(sizes[dst]))
        )
        costs[src] = costs[:, src] = np.inf
        new_costs = (
            squared_norms(means - means[dst])
            * sizes
            * sizes[dst]
            / (sizes + sizes[dst])
        )
        costs[dst] = costs[:, dst] = np.where(
            np.isfinite(costs[dst]), new_costs, np.inf
        )
    return merges


def _precluster(points: DataFrame, groups: int, seed: int) -> DataFrame:
    """Add a ``group`` column with each point's k-means cluster index. Identical points share a group."""
    features, num_rows, tolerance = laid_out(points, EXPENSIVE_MIN_ROWS_PER_TASK)
    if not num_rows:
        return points.withColumn("group", F.lit(0))
    estimator = KMeans(
        k=groups,
        initSteps=_SEEDING_PASSES,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
        seed=seed,
    )
    return (
        estimator.setPredictionCol("group")
        .fit(features)
        .transform(features)
        .drop("features")
    )


class Hierarchy:
    """Ward clustering of points with a unique ``id`` and a ``vector``.

    The ``points`` attribute holds the input with an added ``group`` column.
    """

    def __init__(self, points: DataFrame, groups: int = GROUPS, seed: int = SEED):
        self.points = _precluster(points, groups, seed)
        stats = dict(sorted(moments_by(self.points, F.col("group")).items()))
        self._groups = list(stats)
        self._sizes = np.array(
            [moments.rows for moments in stats.values()], dtype=np.int64
        )
        self._merges = (
            ward_merges(self._sizes, np.array([m.mean for m in stats.values()]))
            if stats
            else []
        )

    def _steps_until(self, num_clusters: int) -> int:
        return max(len(self._groups) - num_clusters, 0)

    def _owners(self, num_clusters: int) -> np.ndarray:
        roots = np.arange(len(self._groups))
        for merge in self._merges[: self._steps_until(num_clusters)]:
            roots[roots == merge.absorbed] = merge.kept
        return roots

    def cut(self, num_clusters: int) -> Column:
        """Return each point's zero-based cluster label when the hierarchy is cut into ``num_clusters`` clusters."""
        labels = np.zeros(max(self._groups, default=0) + 1, dtype=np.int32)
        labels[self._groups] = np.unique(
            self._owners(num_clusters), return_inverse=True
        )[1]
        return F.lit(labels)[F.col("group")]

    def tree(self, num_leaves: int) -> DataFrame:
        """Return the dendrogram above a cut. Leaf IDs match the labels from ``cut``, and each merge adds a node."""
        roots = self._owners(num_leaves)
        nodes = {root: node for node, root in enumerate(np.unique(roots))}
        rows = [
            (node, None, None, 0.0, int(self._sizes[roots == root].sum()))
            for root, node in nodes.items()
        ]
        for merge in self._merges[self._steps_until(num_leaves) :]:
            rows.append(
                (
                    len(rows),
                    nodes[merge.kept],
                    nodes[merge.absorbed],
                    merge.height,
                    merge.size,
                )
            )
            nodes[merge.kept] = len(rows) - 1
        schema = "node int, left_child int, right_child int, height double, size bigint"
        return create_small_dataframe(self.points.sparkSession, rows, schema)
