"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.joins import lookup_join
from starlode.session import materialize

MAX_EDGES_PER_TASK = 100_000


def find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Map each of ``size`` vertices to the smallest vertex in its component, given edges from ``src`` to ``dst``."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in edges]
        ).dictionary_encode()
        roots = find_component_roots(
            *np.split(endpoints.indices.to_numpy(), 2), len(endpoints.dictionary)
        )
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "component": endpoints.dictionary.take(roots),
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, a representative node.

    Each iteration merges every node into the first of itself and its neighbours under a new random ordering.
    This removes a constant fraction of the nodes regardless of graph topology, so even a long chain takes a
    logarithmic number of iterations. Once the remaining edges fit in one task, a final pass merges them all.
    Nodes with only self-loops are omitted.
    """
    mappings = []
    for iteration in itertools.count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        if edges.count() <= MAX_EDGES_PER_TASK:
            break
        mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(other, (xxhash64({iteration}, other), other)) AS component"
                )
            )
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)

    components = edges.coalesce(1).mapInArrow(
        _contract_all, edges.toDF("node", "component").schema
    )
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components
