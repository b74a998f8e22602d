"""A scalable neighbour-preserving embedding.

Each cell of nearby points is embedded with t-SNE (van der Maaten and Hinton, 2008) within a single task and placed
in its own bounding box. The boxes are nested to match the cell tree, and similar cells get adjacent boxes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.cells import CellTree
from starlode.operators.joins import lookup_join
from starlode.operators.matrices import (
    as_matrix,
    as_vectors,
    iter_distance_blocks,
    squared_norms,
)
from starlode.operators.sampling import SEED
from starlode.session import materialize, task_count

NEIGHBOURHOOD = 35

_MAX_POINTS_PER_TASK = 50_000
_STEPS = 600
_EARLY_EXAGGERATION_STEPS = 100
_EARLY_EXAGGERATION = 4
# Fraction of its bounding box that a cell's embedding spans; the margin separates points in different cells.
_BOX_FILL_RATIO = 0.8
_BOX_SCHEMA = "cell bigint, corner array<double>, sides array<double>"


def _project_pca(points: np.ndarray, num_components: int) -> np.ndarray:
    centred = points - points.mean(axis=0)
    projected = (
        centred @ np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :num_components]
    )
    return np.pad(projected, [(0, 0), (0, num_components - projected.shape[1])])


def _affinities(points: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return a symmetric, normalized affinity matrix whose weights decay with nearest-neighbour rank."""
    affinity = np.zeros((len(points), len(points)), np.float32)
    rank_weights = np.arange(num_neighbours + 1, 0, -1)[: len(points)] ** 2
    for rows, sq_dists in iter_distance_blocks(points, points):
        np.put_along_axis(
            affinity[rows],
            sq_dists.argsort(axis=1)[:, : len(rank_weights)],
            rank_weights,
            1,
        )
    np.fill_diagonal(affinity, 0)
    return (affinity + affinity.T) / max(2 * affinity.sum(), 1)


def _embed(
    points: np.ndarray, num_neighbours: int, dimensions: int, seed: int
) -> np.ndarray:
    """Return t-SNE coordinates scaled to [-0.5, 0.5]. All iterations reuse three pairwise float32 matrices."""
    affinity = _affinities(points, num_neighbours) * _EARLY_EXAGGERATION
    kernel = np.empty_like(affinity)
    forces = np.empty_like(affinity)

    pca_init = _project_pca(points, dimensions)
    coords = (
        pca_init / (pca_init.std() or 1)
        + np.random.default_rng(seed).normal(0, 0.01, pca_init.shape)
    ) / 100
    coords = coords.astype(np.float32)
    velocity = np.zeros(pca_init.shape)
    gains = np.ones(pca_init.shape)
    for step in range(_STEPS):
        if step == _EARLY_EXAGGERATION_STEPS:
            affinity /= _EARLY_EXAGGERATION
        norms = squared_norms(coords) + 0.5
        np.add(norms[:, None], norms, out=kernel)
        kernel -= np.matmul(2 * coords, coords.T, out=forces)
        np.divide(1, np.maximum(kernel, 1, out=kernel), out=kernel)
        np.divide(kernel, max(kernel.sum() - len(points), 1e-3), out=forces)
        np.subtract(affinity, forces, out=forces)
        forces *= kernel
        np.fill_diagonal(forces, 0)
        gradient = forces.sum(axis=1, keepdims=True) * coords - forces @ coords
        gains = np.where(
            gradient * velocity < 0, gains + 0.2, np.maximum(gains * 0.8, 0.01)
        )
        velocity = 0.8 * velocity - len(points) / _EARLY_EXAGGERATION * gains * gradient
        coords += velocity
    return (coords - (coords.min(axis=0) + coords.max(axis=0)) / 2).astype(float) / (
        np.ptp(coords, axis=0).max() or 1
    )


def _split_bounding_box(siblings: pa.Table, dimensions: int) -> pa.Table:
    """Repeatedly split the parent's box in two, dividing cells along the first principal component of their centres."""
    siblings = siblings.sort_by("id")
    centres = as_matrix(siblings["centre"])
    sizes = siblings["size"].to_numpy()
    corners = as_matrix(siblings["corner"]).copy()
    sides = as_matrix(siblings["sides"]).copy()
    groups = [np.arange(len(siblings))]
    while groups:
        group = groups.pop()
        if len(group) > 1:
            low, high = np.array_split(
                group[_project_pca(centres[group], 1)[:, 0].argsort()], 2
            )
            axis = sides[group[0]].argmax()
            fraction = sizes[low].sum() / sizes[group].sum()
            corners[high, axis] += sides[high, axis] * fraction
            sides[low, axis] *= fraction
            sides[high, axis] *= 1 - fraction
            groups += [low, high]
    return pa.table(
        {
            "cell": siblings["id"],
            "corner": as_vectors(corners),
            "sides": as_vectors(sides),
        }
    )


def compute_neighbour_embedding(
    points: DataFrame,
    num_neighbours: int = NEIGHBOURHOOD,
    dimensions: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Embed points (``id``, ``vector``) in the unit square or cube, returning their coordinates as ``place``.

    Identical vectors get the same coordinates.
    """
    distinct_points = materialize(points.groupBy("vector").agg(F.min("id").alias("id")))
    num_distinct = distinct_points.count()
    if not num_distinct:
        return points.selectExpr("id", "vector AS place")
    cell_tree = CellTree(distinct_points, num_distinct, seed)

    root_box = [
        "0L AS cell",
        f"array_repeat(0D, {dimensions:d}) AS corner",
        f"array_repeat(1D, {dimensions:d}) AS sides",
    ]
    boxes = [points.sparkSession.range(1).selectExpr(*root_box)]
    for level in cell_tree.levels:
        by_parent = level.children.join(boxes[-1], "cell").groupBy("cell")
        boxes.append(
            materialize(
                by_parent.applyInArrow(
                    lambda siblings: _split_bounding_box(siblings, dimensions),
                    _BOX_SCHEMA,
                )
            )
        )

    def embed_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        corner = as_matrix(cell["corner"])[0]
        sides = as_matrix(cell["sides"])[0]
        coords = (
            _embed(as_matrix(cell["vector"]), num_neighbours, dimensions, seed)
            * _BOX_FILL_RATIO
            * sides.min()
        )
        return pa.table(
            {"vector": cell["vector"], "place": as_vectors(corner + sides / 2 + coords)}
        )

    with_boxes = lookup_join(
        cell_tree.residents, reduce(DataFrame.union, boxes[1:]), "cell"
    )
    with_boxes = with_boxes.repartition(
        task_count(points.sparkSession, num_distinct, 1, _MAX_POINTS_PER_TASK), "cell"
    )
    embeddings = with_boxes.groupBy("cell").applyInArrow(
        embed_cell, "vector array<double>, place array<double>"
    )
    return lookup_join(points, embeddings, "vector").select("id", "place")
