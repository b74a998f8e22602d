"""Spatial partitioning that turns distance joins into equi-joins.

Cells form a tree. An oversized cell is split by k-means within a task, and its points are assigned to the child with
the nearest centre, until every cell is small. The root's children (at most ``FANOUT``) are shipped in the task closure.
All lower levels remain DataFrames, so the number of cells scales with the data. A query descends level by level and
probes only the cells that can contain a point within its search radius. Search trees omit the last level, which is
built locally in each task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.blocks import CellIndex, meet
from starlode.operators.joins import lookup_join
from starlode.operators.matrices import (
    as_lists,
    as_matrix,
    as_vectors,
    iter_distance_blocks,
    distance_error_bound,
    squared_distances,
)
from starlode.operators.sampling import SEED, lot
from starlode.session import materialize

POINTS_PER_CELL = 600
FANOUT = 128
SAMPLE_PER_CELL = 40

# A cell is split again if it exceeds its target size by this factor.
_OVERFLOW_FACTOR = 4
_MAX_DESCENDING = 20_000
_CENTRE_PASSES = 6
_STEPS_SCHEMA = "steps array<struct<distance: double, child: bigint, inner: boolean>>"
_INNER_CELLS = "filter(steps, s -> s.inner).child AS cells"

# Takes queries, one cell's children and their pairwise squared distances, and returns a mask of the children to visit.
ChildSelector = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [squared.argmin(axis=1) for _, squared in iter_distance_blocks(points, centres)]
    )


def fit_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Fit at most ``count`` k-means centres. The points must be in random order."""
    centres = np.unique(points[:count], axis=0)
    for _ in range(_CENTRE_PASSES):
        _, labels, sizes = np.unique(
            nearest_centres(points, centres), return_inverse=True, return_counts=True
        )
        centres = (
            np.column_stack([np.bincount(labels, values) for values in points.T])
            / sizes[:, None]
        )
    return centres


def _split_cell(key: tuple[pa.Scalar, pa.Scalar], sample: pa.Table) -> pa.Table:
    """Fit child centres to a cell's sample. They affect search speed, but never the result of an exact search."""
    centres = fit_centres(as_matrix(sample.sort_by("lot")["vector"]), key[1].as_py())
    parents = sample.select(["cell", "size"]).slice(0, len(centres))
    return parents.append_column("place", pa.array(range(len(centres)))).append_column(
        "centre", as_vectors(centres)
    )


def _select_nearest(
    count: int, queries: pa.Table, children: pa.Table, squared: np.ndarray
) -> np.ndarray:
    mask = np.zeros(squared.shape, bool)
    np.put_along_axis(
        mask,
        np.argpartition(squared, min(count, len(children)) - 1)[:, :count],
        True,
        1,
    )
    return mask


def reachable(
    queries: np.ndarray,
    reach: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    squared: np.ndarray,
) -> np.ndarray:
    """Return a mask of the children that may contain a point within each query's ``reach``.

    A child's points lie within its radius, and beyond the hyperplane bisecting its centre and the query's nearest one.
    """
    reach = reach[:, None]
    tolerance = distance_error_bound(queries, centres) + np.finfo(float).tiny
    centre_distances = np.sqrt(squared_distances(centres, centres) + tolerance)[
        squared.argmin(axis=1)
    ]
    reaches_bisector = (
        squared - squared.min(axis=1, keepdims=True)
        <= 2 * centre_distances * reach + 4 * tolerance
    )
    return reaches_bisector & (
        np.sqrt(squared) <= radii * (1 + 1e-9) + reach + 4 * math.sqrt(tolerance)
    )


def _select_reachable(
    queries: pa.Table, children: pa.Table, squared: np.ndarray
) -> np.ndarray:
    centres = as_matrix(children["centre"])
    radii = children["radius"].to_numpy()
    return reachable(
        as_matrix(queries["vector"]),
        queries["reach"].to_numpy(),
        centres,
        radii,
        squared,
    )


def _descend_level(
    selector: ChildSelector, queries: pa.Table, children: pa.Table
) -> pa.Table:
    children = children.sort_by("id").combine_chunks()
    squared = squared_distances(
        as_matrix(queries["vector"]), as_matrix(children["centre"])
    )
    mask = selector(queries, children, squared)
    child_fields = [
        children[name].chunk(0).take(mask.nonzero()[1]) for name in ("id", "inner")
    ]
    steps = pa.StructArray.from_arrays(
        [np.sqrt(squared[mask]), *child_fields], ["distance", "child", "inner"]
    )
    return queries.append_column("steps", as_lists(steps, mask.sum(axis=1)))


class _Level:
    """One tree level. Each child has a parent ``cell``, an ``id``, a ``centre`` and an ``inner`` (non-leaf) flag."""

    def __init__(self, children: DataFrame, is_root: bool):
        self.children = children
        self._held = children.toArrow() if is_root else None

    def descend(self, queries: DataFrame, selector: ChildSelector) -> DataFrame:
        """Add the selected children as ``steps``. Below the root, a query yields one row for each of its ``cells``."""
        base_df = queries.drop("cells")
        root_children = self._held
        columns = base_df.columns
        schema = f"{base_df.schema.toDDL()}, {_STEPS_SCHEMA}"

        def descend_batch(rows: pa.Table, children: pa.Table) -> pa.Table:
            return _descend_level(selector, rows.select(columns), children)

        def descend_from_root(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from descend_batch(pa.table(batch), root_children).to_batches()

        if root_children is None:
            return meet(
                queries,
                self.children,
                descend_batch,
                schema,
                max_residents=FANOUT,
                max_visitors=_MAX_DESCENDING,
            )
        return base_df.mapInArrow(descend_from_root, schema)


class CellTree:
    """A hierarchical k-means index over ``rows`` points (at least one), each with a unique ``id`` and a ``vector``.

    ``residents`` holds the points with their assigned ``cell``, and ``levels`` lists the tree levels from the root
    down. ``hosts`` indexes the points by cell, so that searches share one materialized copy.
    """

    def __init__(
        self,
        points: DataFrame,
        rows: int,
        seed: int = SEED,
        points_per_cell: int | None = None,
    ):
        self._points_per_cell = points_per_cell or POINTS_PER_CELL
        self.levels: list[_Level] = []
        leaf_dfs = []
        to_split = points.selectExpr("*", "0L AS cell", f"{rows:d}L AS size")
        while True:
            assigned = self._add_level(to_split, seed + len(self.levels))
            inner_cells = (
                self.levels[-1]
                .children.filter("inner")
                .selectExpr("id AS cell", "size")
            )
            if inner_cells.isEmpty():
                break
            leaf_dfs.append(
                materialize(lookup_join(assigned, inner_cells, "cell", "anti"))
            )
            to_split = materialize(lookup_join(assigned, inner_cells, "cell"))
        self.residents = reduce(DataFrame.unionByName, leaf_dfs, assigned)
        self.hosts = CellIndex(self.residents)

    @classmethod
    def for_search(cls, points: DataFrame, rows: int, seed: int = SEED) -> CellTree:
        """Build a tree without its last level to limit query replication. Tasks build that level as ``PointGroups``."""
        return cls(points, rows, seed, POINTS_PER_CELL * FANOUT)

    def _add_level(self, points: DataFrame, seed: int) -> DataFrame:
        """Split the cells given by the ``cell`` and ``size`` columns, and return the points with their new cells."""
        num_children = F.least(
            F.ceil(F.col("size") / self._points_per_cell), F.lit(FANOUT)
        )
        sample = points.select(
            "cell",
            "size",
            "vector",
            num_children.alias("parts"),
            lot("id", seed).alias("lot"),
        )
        centres = materialize(
            sample.filter(f"lot * size <= parts * {SAMPLE_PER_CELL}")
            .groupBy("cell", "parts")
            .applyInArrow(
                _split_cell,
                "cell bigint, size bigint, place bigint, centre array<double>",
            )
            .selectExpr(
                "cell",
                "xxhash64(cell, place) AS id",
                "centre",
                "size AS parent_size",
                "false AS inner",
            )
        )
        queries = points.withColumn("cells", F.array("cell")).drop("cell", "size")
        routed = _Level(centres, not self.levels).descend(
            queries, partial(_select_nearest, 1)
        )
        assigned = materialize(
            routed.selectExpr(
                "* EXCEPT (steps)", "steps[0].child AS cell", "steps[0].distance AS far"
            )
        )
        by_cell = assigned.groupBy(F.col("cell").alias("id"))
        stats = by_cell.agg(F.expr("count(*) AS size"), F.expr("max(far) AS radius"))
        # A cell with all of its parent's points stays a leaf, because k-means cannot separate them.
        is_inner = F.expr(
            f"size > {_OVERFLOW_FACTOR * self._points_per_cell} AND size < parent_size"
        )
        self.levels.append(
            _Level(
                materialize(centres.join(stats, "id").withColumn("inner", is_inner)),
                not self.levels,
            )
        )
        return assigned.drop("far")

    @cached_property
    def is_single(self) -> bool:
        """Whether one cell holds all points."""
        return len(self.levels) == 1 and self.levels[0].children.count() == 1

    def fewest_holding(self, num_points: int) -> int:
        """Return how many leaf cells are needed to cover ``num_points`` points in the worst case."""
        leaves = reduce(
            DataFrame.union,
            (
                level.children.filter("NOT inner").select("size")
                for level in self.levels
            ),
        )
        sizes = [size for (size,) in leaves.orderBy("size").limit(num_points).collect()]
        return int(np.searchsorted(np.cumsum(sizes), num_points)) + 1

    def closest(self, queries: DataFrame, count: int) -> DataFrame:
        """Find up to ``count`` nearby ``cells`` for each query (``id``, ``vector``), nearest first.

        Uses a beam search that keeps ``count`` candidates at every level.
        """
        selector = partial(_select_nearest, count)
        candidates = self.levels[0].descend(queries.select("id", "vector"), selector)
        for level in self.levels[1:]:
            candidates = materialize(candidates)
            expanded = level.descend(
                candidates.selectExpr("id", "vector", _INNER_CELLS), selector
            )
            nearest_steps = F.expr(
                f"slice(sort_array(flatten(collect_list(steps))), 1, {count:d}) AS steps"
            )
            leaves = candidates.withColumn(
                "steps", F.expr("filter(steps, s -> NOT s.inner)")
            )
            candidates = (
                leaves.unionByName(expanded)
                .groupBy("id")
                .agg(F.first("vector").alias("vector"), nearest_steps)
            )
        return candidates.selectExpr("id", "vector", "sort_array(steps).child AS cells")

    def within(self, queries: DataFrame) -> DataFrame:
        """Find all ``cells`` that may contain a point in range of each query (``id``, ``vector``, ``reach``).

        A query's cells may be spread over several rows, each with all of the query's columns.
        """
        columns = queries.columns
        leaf_dfs = []
        frontier = queries
        for level in self.levels:
            candidates = level.descend(frontier, _select_reachable)
            candidates = (
                candidates if level is self.levels[-1] else materialize(candidates)
            )
            leaf_dfs.append(
                candidates.selectExpr(
                    *columns, "filter(steps, s -> NOT s.inner).child AS cells"
                )
            )
            frontier = candidates.selectExpr(*columns, _INNER_CELLS)
        return reduce(DataFrame.union, leaf_dfs)
