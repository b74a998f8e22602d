"""Approximate maximum inner product search (MIPS) using multi-probe LSH and exact reranking.

An extra coordinate gives all vectors the same norm, which reduces MIPS to nearest neighbour search
(Neyshabur and Srebro, 2015). Buckets are partitioned into cells of bounded size, and each query is routed only to
the cells of the buckets it probes. Bucket granularity and probe count are calibrated against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.llm.arrays import concat_ranges, run_starts
from starlode.llm.multiprobe import MultiProbeLSH
from starlode.llm.tables import stage
from starlode.operators.blocks import meet
from starlode.operators.matrices import as_lists, as_matrix, as_vectors, squared_norms
from starlode.operators.ranking import top_per_group

_HASHES_PER_TABLE = range(40, -1, -2)
_QUERY_BATCH_SIZE = 128
_VECTOR_BATCH_SIZE = 4096
# Scores are negated in ``hits``, so that ascending order puts the nearest first and breaks ties by id.
_HITS_SCHEMA = "id long, hits array<struct<distance: double, vec_id: long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: ``count`` neighbours per query, with a target ``recall`` measured on sampled queries.

    Up to ``trial_queries`` random queries are searched by brute force to calibrate the LSH. Every vector is indexed in
    ``tables`` hash tables, a query probes at most ``reach`` buckets per table, and a task holds about ``cell_rows`` rows.
    """

    count: int = 20
    recall: float = 0.96
    tables: int = 12
    reach: int = 384
    trial_queries: int = 256
    cell_rows: int = 1 << 15
    seed: int = 42


def _stage_valid_vectors(df: DataFrame, label: str) -> DataFrame:
    finite_nonzero = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    valid = df.filter(f"vec_id IS NOT NULL AND {finite_nonzero}").groupBy(
        F.col("vec_id").cast("long").alias("id")
    )
    return stage(valid.agg(F.max("embedding").alias("vector")), label)


def _as_float_matrix(vectors: pa.Array) -> np.ndarray:
    return as_matrix(vectors).astype(float, copy=False)


def _map_to_unit_sphere(
    vectors: np.ndarray, max_norm: float | None = None
) -> np.ndarray:
    """Scale indexed vectors by ``max_norm`` (queries by their own norm) and append a coordinate to reach unit norm."""
    scaled = vectors / (max_norm or np.sqrt(squared_norms(vectors))[:, None])
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - squared_norms(scaled), 0)) * bool(max_norm)]
    )


def _find_exact_neighbours(
    sample: pa.Table, index_df: DataFrame, count: int
) -> pa.Table:
    """Return the brute-force neighbours as pairs of ``query`` (row index in ``sample``) and neighbour ``vector``."""
    ids = sample["id"].to_numpy()
    queries = _as_float_matrix(sample["vector"])

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = []
        for batch in batches:
            rows = pa.concat_batches([*candidates, batch])
            scores = np.where(
                ids[:, None] == rows["id"].to_numpy(),
                -np.inf,
                queries @ _as_float_matrix(rows["vector"]).T,
            )
            top_k = np.argpartition(-scores, min(count, len(rows)) - 1)[:, :count]
            candidates = [rows.take(np.unique(top_k))]
        if candidates:
            query_idx = np.arange(len(ids)).repeat(top_k.shape[1])
            row_idx = top_k.ravel()
            yield rows.take(row_idx).append_column("query", query_idx).append_column(
                "score", scores[query_idx, row_idx]
            )

    scored = index_df.mapInArrow(
        find_partition_top_k, f"{index_df.schema.toDDL()}, query long, score double"
    )
    nearest = top_per_group(
        scored.filter(F.col("score") > -math.inf),
        ["query"],
        [F.desc("score"), "id"],
        count,
    )
    return nearest.select("query", "vector").toArrow()


def _calibrate(
    queries: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    config: SearchConfig,
) -> tuple[MultiProbeLSH, int]:
    """Return the most selective LSH that meets the target recall on the sampled queries, and its required probe count."""
    for num_hashes in _HASHES_PER_TABLE:
        lsh = MultiProbeLSH(
            queries.shape[1], config.tables, num_hashes, config.reach, config.seed
        )
        keys, required_probes = lsh.keys(neighbours), []
        for i, probes in enumerate(lsh.probes(queries)):
            target_keys = keys[query_idx == i]
            order = probes.argsort()
            probe_ranks = order.take(
                probes.searchsorted(target_keys, sorter=order), mode="clip"
            )
            required_probes.append(
                np.where(
                    probes[probe_ranks] == target_keys, probe_ranks + 1, np.inf
                ).min(axis=1)
            )
        probes = np.quantile(
            np.concatenate(required_probes), config.recall, method="higher"
        )
        if np.isfinite(probes):
            break
    logging.getLogger(__name__).info(
        "%d hashes per table and %d probes reach the recall", num_hashes, probes
    )
    return lsh, int(probes)


def _rerank(count: int, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Deduplicate each query's candidates within a cell and keep the top ``count`` by exact inner product."""
    keys = residents["key"].to_numpy()
    ids, first_idx, vector_idx = np.unique(
        residents["id"].to_numpy(), return_index=True, return_inverse=True
    )
    vectors = _as_float_matrix(residents["vector"].take(first_idx))
    vector_idx = vector_idx[keys.argsort()]
    keys = np.sort(keys)
    # Shortlist candidates in float32; the tolerance covers rounding error, so no top candidate is dropped.
    vectors_f32 = (vectors / math.sqrt(squared_norms(vectors).max())).astype(np.float32)
    queries = _as_float_matrix(visitors["vector"])
    tolerance = (vectors.shape[1] + 2) * np.finfo(np.float32).eps
    hits = []
    for query_id, query, probes in zip(
        visitors["id"].to_numpy(), queries, visitors["probes"].to_numpy()
    ):
        starts = keys.searchsorted(probes)
        candidates = np.sort(
            vector_idx.take(
                concat_ranges(starts, keys.searchsorted(probes, "right") - starts)
            )
        )
        candidates = candidates[
            run_starts(candidates) & (ids.take(candidates) != query_id)
        ]
        if len(candidates) > count:
            approx_scores = vectors_f32.take(candidates, axis=0) @ (
                query / math.sqrt(query @ query)
            ).astype(np.float32)
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -count)[-count] - tolerance
            ]
        # Sum from left to right so that identical vectors get identical scores in every block.
        distances = -np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_k = distances.argsort(kind="stable")[:count]
        hits.append((distances[top_k], ids[candidates[top_k]]))
    entries = pa.StructArray.from_arrays(
        [np.concatenate(column) for column in zip(*hits)], ["distance", "vec_id"]
    )
    return pa.table(
        {
            "id": visitors["id"],
            "hits": as_lists(entries, [len(distances) for distances, _ in hits]),
        }
    )


def _probe(
    queries: DataFrame,
    index_df: DataFrame,
    num_vectors: int,
    max_norm: float,
    lsh: MultiProbeLSH,
    num_probes: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top ``hits`` from its first ``num_probes`` buckets."""
    num_cells = math.ceil(num_vectors * lsh.tables / config.cell_rows)

    @F.arrow_udf("array<long>")
    def bucket_keys(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _map_to_unit_sphere(_as_float_matrix(vectors), max_norm),
            math.ceil(len(vectors) / _VECTOR_BATCH_SIZE),
        )
        return as_vectors(np.vstack([lsh.keys(chunk) for chunk in chunks]))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            keys = lsh.probes(_map_to_unit_sphere(_as_float_matrix(chunk["vector"])))[
                :, :num_probes
            ]
            keys = np.take_along_axis(keys, (keys % num_cells).argsort(axis=1), 1)
            query_idx = np.arange(len(chunk)).repeat(keys.shape[1])
            keys = keys.ravel()
            starts = np.flatnonzero(run_starts(query_idx, keys % num_cells))
            cell_queries = chunk.take(query_idx[starts]).append_column(
                "cells", as_vectors(keys[starts, None] % num_cells)
            )
            yield cell_queries.append_column(
                "probes", as_lists(keys, np.diff(starts, append=len(keys)))
            )

    entries = index_df.withColumn("key", F.explode(bucket_keys("vector")))
    index_rows = entries.withColumn("cell", F.pmod("key", F.lit(num_cells)))
    routed_queries = queries.mapInArrow(
        route_queries,
        f"{queries.schema.toDDL()}, cells array<long>, probes array<long>",
    )
    partial_hits = meet(
        routed_queries,
        index_rows,
        partial(_rerank, config.count),
        _HITS_SCHEMA,
        2 * config.cell_rows,
    )
    # A vector matches at most once per table, so the top distinct hits are within the first count * tables entries.
    top_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, config.count * lsh.tables
    )
    merged = F.slice(F.array_distinct(top_hits), 1, config.count)
    return stage(
        partial_hits.filter("size(hits) > 0").groupBy("id").agg(merged.alias("hits")),
        "hits",
    )


def nearest_by_inner_product(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id, and self-matches are excluded.
    Queries with too few hits are retried with coarser buckets, so each gets ``count`` neighbours, or all available.
    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    value. Rows are deduplicated by id, keeping the maximum vector, and shorter vectors are zero-padded.
    """
    index_df = _stage_valid_vectors(vectors, "vectors")
    pending = _stage_valid_vectors(queries, "queries")
    norm_expr = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    num_vectors, dim, max_norm = index_df.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    dim = max(dim or 0, pending.selectExpr("max(size(vector))").first()[0] or 0)
    padded = F.expr(f"concat(vector, array_repeat(0F, {dim:d} - size(vector)))")
    index_df = index_df.withColumn("vector", padded)
    pending = pending.withColumn("vector", padded)

    results = [queries.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)]
    sample = (
        pending.orderBy(F.xxhash64(F.lit(config.seed), "id"))
        .limit(config.trial_queries)
        .toArrow()
    )
    ground_truth = (
        _find_exact_neighbours(sample, index_df, config.count)
        if len(sample)
        else sample
    )
    if len(ground_truth):
        sample_vectors = _map_to_unit_sphere(_as_float_matrix(sample["vector"]))
        neighbours = _map_to_unit_sphere(
            _as_float_matrix(ground_truth["vector"]), max_norm
        )
        lsh, num_probes = _calibrate(
            sample_vectors, ground_truth["query"].to_numpy(), neighbours, config
        )
        while True:
            hits = _probe(
                pending, index_df, num_vectors, max_norm, lsh, num_probes, config
            )
            results.append(
                hits.filter(F.size("hits") >= config.count) if lsh.hashes else hits
            )
            pending = stage(pending.join(results[-1], "id", "anti"), "unanswered")
            if not lsh.hashes or pending.isEmpty():
                break
            lsh = MultiProbeLSH(
                dim + 1, config.tables, lsh.hashes // 4, config.reach, config.seed
            )
    ranked = reduce(DataFrame.union, results).selectExpr(
        "id AS query_id", "posexplode(hits) AS (place, hit)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.distance AS score"
    )
