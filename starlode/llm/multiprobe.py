"""Multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007) for unit vectors."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np

# Slot width in standard deviations of a unit vector's projection.
BUCKET_WIDTH = 3.0
_KEY_BITS = 40


def perturbations(hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield perturbation sets (slot boundaries to cross) in order of increasing expected squared distance.

    Boundaries are indexed nearest first.
    """
    ranks = np.arange(1, hashes + 1)
    sq_distances = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        [sq_distances, (1 - ranks / (hashes + 1) + sq_distances)[::-1]]
    ).tolist()
    yield ()
    heap = [(costs[0], (0,))] if hashes else []
    while heap:
        cost, boundaries = heapq.heappop(heap)
        last = boundaries[-1]
        is_valid = len(costs) - 1 - last not in boundaries
        if last + 1 < len(costs):
            heapq.heappush(
                heap,
                (cost - costs[last] + costs[last + 1], (*boundaries[:-1], last + 1)),
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
        if is_valid:
            yield boundaries


class MultiProbeLSH:
    """Hashes each vector to ``tables`` bucket keys, each built from ``hashes`` quantised random Gaussian projections.

    A key is a random linear combination of slot indices, so a neighbouring bucket's key takes one addition to
    compute. A query probes up to ``reach`` buckets per table.
    """

    def __init__(
        self, dimensions: int, tables: int, hashes: int, reach: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        self.tables, self.hashes = tables, hashes
        self._directions = rng.normal(size=(dimensions, tables * hashes)) / BUCKET_WIDTH
        self._shifts = rng.random(tables * hashes)
        self._factors = rng.integers(1 << _KEY_BITS, size=(tables, hashes)).astype(
            float
        )
        self._origins = rng.integers(1 << _KEY_BITS, size=tables).astype(float)
        perturbation_sets = list(itertools.islice(perturbations(hashes), reach))
        self._crossings = np.zeros((2 * hashes, len(perturbation_sets)))
        for column, boundaries in enumerate(perturbation_sets):
            self._crossings[list(boundaries), column] = 1

    def _project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = (vectors @ self._directions + self._shifts).reshape(
            len(vectors), self.tables, self.hashes
        )
        slots = np.floor(projected)
        return (
            np.einsum("vth,th->vt", slots, self._factors) + self._origins,
            projected - slots,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        return self._project(vectors)[0].astype(np.int64)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence: bucket keys from all tables, by increasing squared distance."""
        keys, slot_offsets = self._project(queries)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        order = distances.argsort(axis=2)
        key_deltas = np.take_along_axis(
            np.hstack([-self._factors, self._factors])[None], order, 2
        )
        costs = (
            np.take_along_axis(distances, order, 2) ** 2 @ self._crossings
        ).reshape(len(queries), -1)
        probe_keys = (keys[..., None] + key_deltas @ self._crossings).reshape(
            len(queries), -1
        )
        return np.take_along_axis(probe_keys, costs.argsort(axis=1), 1).astype(np.int64)
