"""TF-IDF over all n-grams of a corpus, with no limit on vocabulary size.

The vocabulary grows with the corpus, so it can be neither collected nor broadcast. Instead, documents are
hash-partitioned into blocks of bounded size, and the vocabulary into the same number of shards. Each block sends its
distinct terms to the shards, which aggregate them and return the totals. A hot term costs one record per block. Term
strings are shuffled only once. Every later message between a block and a shard uses the same term order and carries
only what the receiver lacks, so the many terms unique to one block are sent as zeros, which take almost no space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import ratio_or_zero
from starlode.functions.labels import LABEL_NAMES
from starlode.operators.parcels import PACKED_BLOCK_SCHEMA, pack, unpack
from starlode.operators.term_matrix import TermMatrix
from starlode.session import materialize, task_count

MIN_BLOCK_TOKENS = 20_000
MAX_BLOCK_TOKENS = 500_000

_TERM_HASH_BATCH_SIZE = 50_000
_SUMS = tuple(LABEL_NAMES.values())
_SUM_COLUMNS = ", ".join(f"{name} double" for name in _SUMS)


class _Block:
    """One block's documents, sorted by id so that the term order is the same in every pass."""

    def __init__(
        self, ngram_sizes: Sequence[int], num_shards: int, documents: pa.Table
    ):
        self.documents = documents.sort_by("id")
        self.number = documents["block"][0].as_py()
        self.labels = self.documents["label"].fill_null(-1).to_numpy()
        self.matrix = TermMatrix(self.documents["tokens"], ngram_sizes)
        self.holders = self.matrix.holders(self.labels >= 0)
        self._shards = _assign_shards(self.matrix.terms, num_shards)

    def send(
        self, columns: Sequence[np.ndarray], terms: pa.Array | None = None
    ) -> pa.Table:
        """Pack messages for the shards, with one record per term, prefixed with this block's number."""
        return pack(
            self._shards,
            [np.full(len(self._shards), self.number, np.int32), *columns],
            terms,
        )

    def receive(self, replies: pa.Table, columns: int) -> np.ndarray:
        """Unpack the shards' replies and return their value columns in term order."""
        records, _ = unpack(replies, 1 + columns)
        indices = np.empty(len(self._shards), int)
        indices[self._shards.argsort(kind="stable")] = records[0].argsort(kind="stable")
        return records[1:, indices]

    def weigh(
        self, remote_doc_freqs: np.ndarray, corpus_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute TF-IDF weights and their sums by label and term, given the other blocks' document frequencies."""
        doc_freqs = self.holders + remote_doc_freqs
        idf = np.log((1 + corpus_size) / (1 + doc_freqs)) + 1
        weights = self.matrix.unit_weights(np.where(doc_freqs > 0, idf, 0))
        weights_by_label = (
            weights * (self.labels == label)[self.matrix.rows] for label in LABEL_NAMES
        )
        return weights, np.stack(
            [self.matrix.per_term(label_weights) for label_weights in weights_by_label]
        )


def _assign_shards(terms: pa.Array, num_shards: int) -> np.ndarray:
    shard_ids = np.empty(len(terms), np.int32)
    for start in range(0, len(terms), _TERM_HASH_BATCH_SIZE):
        batch = terms.slice(start, _TERM_HASH_BATCH_SIZE).to_numpy(zero_copy_only=False)
        shard_ids[start : start + len(batch)] = pd.util.hash_array(
            batch, categorize=False
        ) % np.uint64(num_shards)
    return shard_ids


def _build_replies(
    parcels: pa.Table, block_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Pack replies for the blocks, with one record per record received, prefixed with the shard's number."""
    return pack(
        block_ids, [np.full(len(block_ids), parcels["address"][0].as_py()), *columns]
    )


def _aggregate_frequencies(parcels: pa.Table) -> pa.Table:
    """Reply to each block with its terms' document frequencies in other blocks, and 1-based ids for shared terms."""
    (block_ids, doc_freqs), terms = unpack(parcels, 2)
    codes = terms.dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, doc_freqs)
    is_shared = (np.bincount(codes) > 1) & (totals > 0)
    return _build_replies(
        parcels,
        block_ids,
        [totals[codes] - doc_freqs, (is_shared.cumsum() * is_shared)[codes]],
    )


def _aggregate_weights(parcels: pa.Table) -> pa.Table:
    """Reply to each block with its terms' document frequencies in other blocks, and their total weights per label.

    A total is sent as zero if no other block contributes to it.
    """
    (block_ids, remote_doc_freqs, shared_ids, *sums), _ = unpack(
        parcels, 3 + len(_SUMS)
    )
    shared_ids = shared_ids.astype(int)
    totals = (np.bincount(shared_ids, local)[shared_ids] for local in sums)
    return _build_replies(
        parcels,
        block_ids,
        [
            remote_doc_freqs,
            *(total * (total != local) for total, local in zip(totals, sums)),
        ],
    )


class Corpus:
    """Documents with a unique string ``id``, ``tokens`` and a ``label`` of 0, 1 or null.

    Only labelled documents contribute to the vocabulary and term weights; ``class_sizes`` counts them per label.
    """

    def __init__(self, documents: DataFrame, ngram_sizes: Sequence[int]):
        documents = materialize(documents.select("id", "label", "tokens"))
        aggregates = [
            F.expr("count(*) AS documents"),
            F.expr("sum(size(tokens) + 1) AS tokens"),
        ]
        stats = documents.groupBy("label").agg(*aggregates).collect()
        self.class_sizes = {
            label: sum(row.documents for row in stats if row.label == label)
            for label in LABEL_NAMES
        }
        num_blocks = task_count(
            documents.sparkSession,
            sum(row.tokens for row in stats),
            MIN_BLOCK_TOKENS,
            MAX_BLOCK_TOKENS,
        )
        bucketed = documents.withColumn(
            "block", F.expr(f"int(pmod(xxhash64(id), {num_blocks}))")
        )
        self._blocks = bucketed.groupBy("block")
        self._open = partial(_Block, ngram_sizes, num_blocks)

    def _round_trip(
        self,
        messages: DataFrame,
        total: Callable,
        handle_replies: Callable,
        schema: str,
    ) -> DataFrame:
        """Aggregate each shard's messages with ``total``, then cogroup the replies with each block's documents."""
        replies = messages.groupBy("address").applyInArrow(total, PACKED_BLOCK_SCHEMA)
        return self._blocks.cogroup(replies.groupBy("address")).applyInArrow(
            handle_replies, schema
        )

    def _with_frequencies(self, handle_replies: Callable, schema: str) -> DataFrame:
        build_block = self._open

        def emit_frequencies(documents: pa.Table) -> pa.Table:
            block = build_block(documents)
            return block.send([block.holders], block.matrix.terms)

        return self._round_trip(
            self._blocks.applyInArrow(emit_frequencies, PACKED_BLOCK_SCHEMA),
            _aggregate_frequencies,
            handle_replies,
            schema,
        )

    def term_sums(self) -> DataFrame:
        """Sum the weights of each ``term`` over the documents with label 1 (``helpful``) and 0 (``unhelpful``)."""
        build_block = self._open
        corpus_size = sum(self.class_sizes.values())

        def compute_partial_sums(documents: pa.Table, replies: pa.Table) -> pa.Table:
            block = build_block(documents)
            remote_doc_freqs, _ = block.receive(replies, 2)
            _, sums = block.weigh(remote_doc_freqs, corpus_size)
            return pa.table({"term": block.matrix.terms, **dict(zip(_SUMS, sums))})

        partial_sums = self._with_frequencies(
            compute_partial_sums, f"term string, {_SUM_COLUMNS}"
        )
        return partial_sums.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in _SUMS)
        )

    def similarities(self) -> DataFrame:
        """Return each document's cosine similarity to the class centroids: ``sim_helpful`` and ``sim_unhelpful``."""
        build_block = self._open
        corpus_size = sum(self.class_sizes.values())

        def emit_shared_sums(documents: pa.Table, replies: pa.Table) -> pa.Table:
            block = build_block(documents)
            remote_doc_freqs, shared_ids = block.receive(replies, 2)
            _, sums = block.weigh(remote_doc_freqs, corpus_size)
            return block.send(
                [remote_doc_freqs, shared_ids, *(sums * (shared_ids > 0))]
            )

        def compute_dot_products(documents: pa.Table, replies: pa.Table) -> pa.Table:
            block = build_block(documents)
            remote_doc_freqs, *totals = block.receive(replies, 1 + len(_SUMS))
            (weights, sums), matrix = (
                block.weigh(remote_doc_freqs, corpus_size),
                block.matrix,
            )
            sums = np.maximum(sums, totals)
            dots = {
                name: matrix.per_document(weights * vector[matrix.columns])
                for name, vector in zip(_SUMS, sums)
            }
            return pa.table(
                {"id": block.documents["id"], "label": block.documents["label"], **dots}
            )

        # Cosine similarity is scale-invariant, so the sum of a class's vectors can replace their mean.
        messages = self._with_frequencies(emit_shared_sums, PACKED_BLOCK_SCHEMA)
        schema = f"id string, label int, {_SUM_COLUMNS}"
        products = materialize(
            self._round_trip(messages, _aggregate_weights, compute_dot_products, schema)
        )
        # That sum's squared norm equals the total of its dot products with the class's own documents.
        squared_norms = products.selectExpr(
            *(f"sum(IF(label = {k}, {name}, 0D))" for k, name in LABEL_NAMES.items())
        ).first()
        cosines = (
            ratio_or_zero(n, F.lit(math.sqrt(s or 0))).alias(f"sim_{n}")
            for n, s in zip(_SUMS, squared_norms)
        )
        return products.select("id", "label", *cosines)
