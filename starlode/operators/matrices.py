"""NumPy helpers for the distance work that tasks do on bounded blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlode.operators.sampling import lot

# Distances are computed in slabs of about this many, which keeps them in the processor's cache.
_MAX_BLOCK_ENTRIES = 1 << 18


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector of a non-empty Arrow list column."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of the values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vstack([squared for _, squared in iter_distance_blocks(left, right)])


def iter_distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared Euclidean distances from successive slices of ``left`` to all of ``right``."""
    # |a|^2 + |b|^2 - 2ab as a single matrix product.
    rows = np.column_stack([left, squared_norms(left), np.ones(len(left))])
    columns = np.vstack([-2 * right.T, np.ones(len(right)), squared_norms(right)])
    step = max(_MAX_BLOCK_ENTRIES // len(right), 16)
    for start in range(0, len(left), step):
        squared = rows[start : start + step] @ columns
        yield slice(start, start + step), np.maximum(squared, 0, out=squared)


def distance_error_bound(*matrices: np.ndarray) -> float:
    """An upper bound for the floating-point error of squared distances among these vectors."""
    return 1e-13 * sum(squared_norms(matrix).max() for matrix in matrices)


class RadiusPrefilter:
    """Finds the pairs that may lie within a reach in single precision, with a margin so that none is missed."""

    def __init__(self, queries: np.ndarray, points: np.ndarray):
        self._origin = points.mean(axis=0)
        self._unit = (
            max(queries.max(), points.max()) - min(queries.min(), points.min()) or 1.0
        )
        self._queries, self._points = self._lifted(queries, 1, -2), self._lifted(
            points, -2, -1
        )

    def _lifted(self, matrix: np.ndarray, factor: int, norm_column: int) -> np.ndarray:
        """Rows whose products are |a|^2 + |b|^2 - 2ab, less more than the rounding error of that sum."""
        lifted = np.ones((len(matrix), matrix.shape[1] + 2), np.float32)
        margin = 2 * (lifted.shape[1] + 4) * float(np.finfo(np.float32).eps)
        step = _MAX_BLOCK_ENTRIES // 16
        for start in range(0, len(matrix), step):
            scaled = (matrix[start : start + step] - self._origin) / self._unit
            lifted[start : start + step, :-2] = factor * scaled
            lifted[start : start + step, norm_column] = squared_norms(scaled) * (
                1 - margin
            )
        return lifted

    def pairs(
        self, asking: np.ndarray, near: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Among some rows of the queries and of the points, the positions of such pairs, a slab at a time."""
        limits = (
            np.square(reach / self._unit).clip(max=1e30) * (1 + 1e-6) + 1e-30
        ).astype(np.float32)
        columns = self._points.take(near, axis=0).T
        step = max(_MAX_BLOCK_ENTRIES // 4 // len(near), 1)
        for start in range(0, len(asking), step):
            squared = self._queries.take(asking[start : start + step], axis=0) @ columns
            found = np.flatnonzero(squared <= limits[start : start + step, None])
            if len(found):
                yield found // len(near) + start, found % len(near)


def sample_matrix(points: DataFrame, rows: int, size: int, seed: int) -> np.ndarray:
    """About ``size`` random vectors, and never more, of the ``rows`` points (``id``, ``vector``)."""
    order = lot("id", seed)
    drawn = points.filter(order <= 2 * size / rows).orderBy(order).limit(size)
    return as_matrix(drawn.select("vector").toArrow()["vector"])
