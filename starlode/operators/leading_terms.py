"""Exact top-k n-grams by frequency, usually without shuffling the long tail of rare terms.

Each batch of documents emits its most frequent terms as candidates. The total count of any other term is
at most the sum of the highest excluded count in each batch. If the top k candidates all exceed that upper
bound, they are the exact top k. Otherwise the computation falls back to counting all terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.joins import broadcast_if_small, lookup_join
from starlode.operators.ranking import top_per_group
from starlode.operators.term_matrix import TermMatrix
from starlode.session import materialize

SHORTLIST_FACTOR = 30


def _top_term_candidates(counts: pa.RecordBatch, length: int | None) -> pa.RecordBatch:
    """Return the top ``length`` terms (all if None). The first row's ``missed`` holds the highest excluded count."""
    max_excluded = np.zeros(len(counts), dtype=np.int64)
    if length is not None and len(counts) > length:
        counts = counts.sort_by([("occurrences", "descending")])
        max_excluded[0] = counts["occurrences"][length].as_py()
    return counts.append_column("missed", pa.array(max_excluded))[:length]


def _batch_counts(
    documents: DataFrame, sizes: Sequence[int], group_col: str, limit: int | None = None
) -> DataFrame:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch[group_col].unique():
                matrix = TermMatrix(
                    batch["tokens"].filter(pc.equal(batch[group_col], value)), sizes
                )
                num_words = pc.count_substring(matrix.terms, " ").to_numpy() + 1
                columns = [
                    pa.repeat(value, len(num_words)),
                    num_words,
                    matrix.terms,
                    matrix.per_term(matrix.counts),
                ]
                counts = pa.record_batch(
                    columns, [group_col, "n", "term", "occurrences"]
                )
                yield from (
                    _top_term_candidates(counts.filter(num_words == size), limit)
                    for size in set(sizes)
                )

    return documents.mapInArrow(
        count_terms,
        f"{group_col} string, n int, term string, occurrences bigint, missed bigint",
    )


def get_top_terms(
    documents: DataFrame, sizes: Sequence[int], group_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` terms per group and n-gram size ``n``, ranked by ``occurrences``, then by ``term``.

    ``documents`` must have ``tokens`` and ``group_col``, a non-null, low-cardinality string column.
    """
    documents = materialize(documents.select(group_col, "tokens"))
    keys = [group_col, "n"]
    counts = _batch_counts(documents, sizes, group_col)

    def rank_terms(partial_counts: DataFrame) -> DataFrame:
        totals = partial_counts.groupBy(*keys, "term").agg(
            F.expr("sum(occurrences) AS occurrences")
        )
        return materialize(
            top_per_group(totals, keys, [F.desc("occurrences"), "term"], count)
        )

    batch_candidates = _batch_counts(
        documents, sizes, group_col, count * SHORTLIST_FACTOR
    )
    candidates = broadcast_if_small(
        batch_candidates.groupBy(*keys, "term").agg(F.expr("sum(missed) AS missed"))
    )
    top_terms = rank_terms(lookup_join(counts, candidates, [group_col, "term"], "semi"))
    bound_checks = (
        top_terms.selectExpr(
            *keys, f"IF(rank = {count:d}, occurrences, 0) AS last_place", "0 AS missed"
        )
        .union(candidates.selectExpr(*keys, "0", "missed"))
        .groupBy(*keys)
        .agg(F.expr("sum(missed) = 0 OR sum(last_place) > sum(missed) AS proven"))
    )
    return (
        top_terms
        if all(row.proven for row in bound_checks.collect())
        else rank_terms(counts)
    )
