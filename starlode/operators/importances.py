"""Feature importances for a random forest of deep trees, computed without storing the full forest.

A deep tree's node count grows with its row count, so it is too large to collect to the driver. As in PLANET (Panda et
al., 2009), only large nodes are split using histograms aggregated by Spark. The rows of each smaller node are shuffled
to one task, which grows the whole subtree and returns only the impurity reduction per feature. The trees follow MLlib:
a Poisson bootstrap of all rows, Gini impurity, 32 quantile bins, and sqrt(feature count) candidate features per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.matrices import as_matrix, sample_matrix
from starlode.operators.training import training_layout
from starlode.session import materialize, task_count

MAX_SUBTREE_ROWS = 200_000

_BINS = 32
_ROWS_FOR_BIN_EDGES = 10_000
_TREE_ROWS_PER_TASK = 4_000_000
# Binned row layout: one byte per feature, two for the class and, once sampled for a tree, one for the bootstrap weight.
_CLASS, _WEIGHT = slice(-3, -1), -1


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of approximately equal-frequency bins, excluding the last bin."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < _BINS:
        return distinct
    cumulative_counts = counts.cumsum()
    edge_indices = [-1]
    for i in range(1, _BINS):
        edge_indices.append(
            max(
                np.searchsorted(cumulative_counts, len(values) * i / _BINS),
                edge_indices[-1] + 1,
            )
        )
    return np.unique(distinct[np.minimum(edge_indices[1:], len(distinct) - 2)])


def _purity(counts: np.ndarray) -> np.ndarray:
    """Return each node's row count times (1 - Gini impurity). The first axis of ``counts`` is the class."""
    return np.square(counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)


def _find_best_splits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate feature index, the last bin of its left child, and the gain.

    ``counts`` is indexed by class, node, candidate feature and bin. Negligible gains are returned as 0.
    """
    left = counts.cumsum(axis=-1)
    total = left[..., -1:]
    gains = (_purity(left) + _purity(total - left) - _purity(total)).reshape(
        counts.shape[1], -1
    )
    best = gains.max(axis=1)
    return *np.divmod(gains.argmax(axis=1), _BINS), np.where(
        best > 1e-12 * total[:, :, 0, 0].sum(axis=0), best, 0
    )


@dataclass
class _Forest:
    """Forest parameters and large-node splits, keyed by (tree, node). The children of node n are 2n and 2n + 1."""

    trees: int
    depth: int
    features: int
    classes: int
    seed: int
    splits: dict[tuple[int, int], tuple[int, int] | None] = field(default_factory=dict)

    def tried(
        self, tree: int, node: int, level: int = 0, num_nodes: int = 1
    ) -> np.ndarray:
        """Sample candidate features for ``num_nodes`` nodes that are ``level`` levels below ``node``."""
        sort_keys = np.random.default_rng([self.seed, tree, node, level]).random(
            (num_nodes, self.features)
        )
        return sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(self.features))]

    def counts(
        self, rows: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        labels = rows[:, _CLASS].copy().view("<u2")[:, 0].astype(int)
        weights = rows[:, _WEIGHT].astype(float)
        offsets = (labels * len(candidates) + nodes) * _BINS
        starts = np.arange(len(rows)) * rows.shape[1]
        size = self.classes * len(candidates) * _BINS
        hists = [
            np.bincount(offsets + rows.take(starts + feature[nodes]), weights, size)
            for feature in candidates.T
        ]
        return np.stack(
            [hist.reshape(self.classes, -1, _BINS) for hist in hists], axis=2
        )

    def open_nodes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each block and tree, yield the bootstrapped rows of every node that is neither split nor a known leaf."""
        for block in (block for batch in batches for block in batch.to_pylist()):
            binned = np.frombuffer(block["rows"], np.uint8).reshape(
                -1, self.features + 2
            )
            rng = np.random.default_rng([self.seed, block["lot"] % 2**64])
            for tree in range(self.trees):
                weights = rng.poisson(size=len(binned)).astype(np.uint8)
                stack = [(1, np.column_stack([binned, weights])[weights > 0])]
                while stack:
                    node, rows = stack.pop()
                    if (tree, node) not in self.splits:
                        yield tree, node, rows
                    elif split := self.splits[tree, node]:
                        is_right = rows[:, split[0]] > split[1]
                        stack += [
                            (2 * node, rows[~is_right]),
                            (2 * node + 1, rows[is_right]),
                        ]

    def histograms(
        self, blocks: DataFrame, large_nodes: set[tuple[int, int]]
    ) -> DataFrame:
        """Aggregate the ``counts`` histogram of each large node across all blocks."""

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            candidates = {key: self.tried(*key) for key in large_nodes}
            for tree, node, rows in self.open_nodes(batches):
                if (key := (tree, node)) in large_nodes:
                    totals[key] = totals.get(key, 0.0) + self.counts(
                        rows, np.zeros(len(rows), int), candidates[key]
                    )
            for (tree, node), counts in totals.items():
                yield pa.record_batch(
                    {"tree": [tree], "node": [node], "counts": [counts.ravel()]}
                )

        def merge_histograms(partials: pa.Table) -> pa.Table:
            return partials.slice(0, 1).set_column(
                2, "counts", pa.array([as_matrix(partials["counts"]).sum(axis=0)])
            )

        schema = "tree bigint, node bigint, counts array<double>"
        return (
            blocks.mapInArrow(build_histograms, schema)
            .groupBy("tree", "node")
            .applyInArrow(merge_histograms, schema)
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, rows in self.open_nodes(batches):
            yield pa.record_batch(
                {"tree": [tree], "node": [node], "rows": [rows.tobytes()]}
            )

    def grow(self, node_blocks: pa.Table) -> pa.Table:
        """Grow one subtree level by level and return the total gain per feature."""
        tree = node_blocks["tree"][0].as_py()
        node = node_blocks["node"][0].as_py()
        rows = np.frombuffer(
            b"".join(node_blocks["rows"].to_pylist()), np.uint8
        ).reshape(-1, self.features + 3)
        nodes = np.zeros(len(rows), int)
        total_gain = np.zeros(self.features)
        for level in range(self.depth + 1 - node.bit_length()):
            if not len(rows):
                break
            candidates = self.tried(tree, node, level, nodes.max() + 1)
            best_indices, split_bins, gains = _find_best_splits(
                self.counts(rows, nodes, candidates)
            )
            features = candidates[np.arange(len(candidates)), best_indices]
            is_split = gains > 0
            total_gain += np.bincount(features, gains, self.features)
            rows = rows.compress(is_split[nodes], axis=0)
            nodes = nodes[is_split[nodes]]
            is_right = rows[np.arange(len(rows)), features[nodes]] > split_bins[nodes]
            nodes = 2 * (is_split.cumsum() - 1)[nodes] + is_right
        return pa.table(
            {
                "tree": np.full(self.features, tree),
                "feature": np.arange(self.features),
                "gain": total_gain,
            }
        )


def _build_binned_blocks(
    points: DataFrame, rows: int, edges: list[np.ndarray]
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.column_stack(
                list(map(np.searchsorted, edges, as_matrix(batch["vector"]).T))
            ).astype(np.uint8)
            labels = (
                batch["label"].to_numpy().astype("<u2").view(np.uint8).reshape(-1, 2)
            )
            yield pa.record_batch(
                {"lot": batch["lot"][:1], "rows": [np.hstack([bins, labels]).tobytes()]}
            )

    ordered = training_layout(
        points.selectExpr("id", "xxhash64(id) AS lot", "vector", "label"), "id", rows
    )
    return materialize(ordered.mapInArrow(encode_batches, "lot bigint, rows binary"))


def forest_importances(
    points: DataFrame, num_classes: int, trees: int, max_depth: int, seed: int
) -> list[float]:
    """Return each feature's normalized impurity reduction, averaged over the trees, or all zeros if no tree splits.

    ``points`` must be non-empty, with a unique ``id``, a ``vector`` and a ``label`` in ``[0, num_classes)``.
    """
    num_rows = points.count()
    edges = [
        _compute_bin_edges(values)
        for values in sample_matrix(points, num_rows, _ROWS_FOR_BIN_EDGES, seed).T
    ]
    blocks = _build_binned_blocks(points, num_rows, edges)
    forest = _Forest(trees, max_depth, len(edges), num_classes, seed % 2**32)
    gains, sizes = np.zeros((trees, len(edges))), {
        (tree, 1): num_rows for tree in range(trees)
    }
    while large_nodes := {
        key
        for key, size in sizes.items()
        if size > MAX_SUBTREE_ROWS and key[1].bit_length() <= max_depth
    }:
        sizes = {}
        for tree, node, counts in forest.histograms(blocks, large_nodes).collect():
            counts = np.reshape(counts, (num_classes, 1, -1, _BINS))
            best_index, split_bin, gain = (
                result.item() for result in _find_best_splits(counts)
            )
            feature = forest.tried(tree, node)[0, best_index].item()
            bin_counts = counts[:, 0, best_index].sum(axis=0)
            forest.splits[tree, node] = (feature, split_bin) if gain else None
            if gain:
                gains[tree, feature] += gain
                sizes[tree, 2 * node], sizes[tree, 2 * node + 1] = map(
                    np.sum, np.split(bin_counts, [split_bin + 1])
                )

    num_tasks = task_count(
        points.sparkSession, num_rows * trees, MAX_SUBTREE_ROWS, _TREE_ROWS_PER_TASK
    )
    node_blocks = blocks.mapInArrow(
        forest.deal, "tree bigint, node bigint, rows binary"
    ).repartition(num_tasks, "tree", "node")
    subtree_gains = node_blocks.groupBy("tree", "node").applyInArrow(
        lambda table: forest.grow(table), "tree bigint, feature bigint, gain double"
    )
    for tree, feature, gain in (
        subtree_gains.groupBy("tree", "feature").agg(F.sum("gain")).collect()
    ):
        gains[tree, feature] += gain
    nonzero_gains = gains[gains.any(axis=1)]
    return (
        (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(axis=0)
        / max(len(nonzero_gains), 1)
    ).tolist()
