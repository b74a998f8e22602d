"""The leaf level of the cell tree, built by each task over the points in its block.

A query is shuffled once to a large cell, then routed in memory to that cell's small sub-clusters (patches).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from starlode.operators import cells
from starlode.operators.matrices import squared_distances, squared_norms

_PATCHES_PER_CELL = 2
_ROUTING_BATCH_SIZE = 1 << 20


class PointGroups:
    """Clusters points into patches of at least ``min_size`` points, provided there are that many.

    ``members`` holds the row indices of the points in each patch.
    """

    def __init__(self, points: np.ndarray, min_size: int = 1):
        num_patches = math.ceil(len(points) * _PATCHES_PER_CELL / cells.POINTS_PER_CELL)
        sample_idx = np.random.default_rng(0).permutation(len(points))[
            : num_patches * cells.SAMPLE_PER_CELL
        ]
        centres = cells.fit_centres(points[sample_idx], num_patches)
        assignments = cells.nearest_centres(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        keep_mask = sizes >= min(min_size, sizes.max())
        self.centres = centres[keep_mask]
        self.homes = (keep_mask.cumsum() - 1)[assignments]
        if (reassign_mask := ~keep_mask[assignments]).any():
            self.homes[reassign_mask] = cells.nearest_centres(
                points[reassign_mask], self.centres
            )
        self.members = np.split(
            self.homes.argsort(kind="stable"), np.bincount(self.homes).cumsum()[:-1]
        )
        self.radii = np.sqrt(
            [
                squared_norms(points[idx] - centre).max()
                for idx, centre in zip(self.members, self.centres)
            ]
        )

    def parties(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of nearby queries as row indices and squared distances to the patch centres."""
        order = cells.nearest_centres(queries, self.centres).argsort(kind="stable")
        batch_size = max(
            _ROUTING_BATCH_SIZE // max(len(self.centres), queries.shape[1]), 1
        )
        for start in range(0, len(order), batch_size):
            batch_idx = order[start : start + batch_size]
            yield batch_idx, squared_distances(queries[batch_idx], self.centres)

    def visits(self, probe_mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and point indices for each patch that at least one query probes."""
        for patch in np.flatnonzero(probe_mask.any(axis=0)):
            yield np.flatnonzero(probe_mask[:, patch]), self.members[patch]

    def within(
        self, queries: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of query and point indices that cover every pair within ``radius`` exactly once."""
        for batch_idx, sq_dists in self.parties(queries):
            probe_mask = cells.reachable(
                queries[batch_idx],
                np.full(len(batch_idx), radius),
                self.centres,
                self.radii,
                sq_dists,
            )
            for query_idx, members in self.visits(probe_mask):
                yield batch_idx[query_idx], members
