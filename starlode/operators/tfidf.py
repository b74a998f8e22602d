"""TF-IDF over a pruned vocabulary of bounded size.

Terms are stored as exact strings, without feature hashing. Documents are DataFrame rows with a ``tokens`` column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions.columns import exact_ratio, once, ratio_excess
from starlode.functions.text import ngrams, tokens
from starlode.operators.joins import broadcast_if_small, lookup_join
from starlode.operators.term_matrix import TermMatrix


@dataclass(frozen=True)
class VocabularySettings:
    """Settings that select the ``max_terms`` most frequent n-grams within relative document frequency bounds."""

    min_n: int = 1
    max_n: int = 4
    max_terms: int = 5_000
    min_share: float = 0.01
    max_share: float = 0.9

    @property
    def sizes(self) -> range:
        return range(self.min_n, self.max_n + 1)


def tokenize_text(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace the ``text`` column with ``tokens``."""
    return df.withColumn("tokens", once(tokens("text", stop_words))).drop("text")


def _batch_counts(
    documents: DataFrame, ngram_sizes: Sequence[int], min_share: float = 0.0
) -> DataFrame:
    """Count terms per Arrow batch, keeping those that occur in at least ``min_share`` of its documents."""
    min_ratio = exact_ratio(min_share)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = TermMatrix(batch["tokens"], ngram_sizes)
            doc_freq = matrix.holders()
            counts = {
                "term": matrix.terms,
                "occurrences": matrix.per_term(matrix.counts),
                "documents": doc_freq,
            }
            yield pa.record_batch(counts).filter(
                doc_freq * min_ratio.denominator >= len(batch) * min_ratio.numerator
            )

    return documents.select("tokens").mapInArrow(
        count_terms, "term string, occurrences bigint, documents bigint"
    )


def fit_vocabulary(
    documents: DataFrame, corpus_size: int, settings: VocabularySettings
) -> DataFrame:
    """Build the pruned vocabulary: ``term``, ``term_index``, ``occurrences``, ``documents`` and ``idf``.

    A term that meets ``min_share`` across the corpus must meet it in at least one batch. The first pass finds
    those candidates and the second counts only them, so the long tail of rare n-grams is never shuffled
    and the result is exact.
    """
    locally_frequent = _batch_counts(documents, settings.sizes, settings.min_share)
    candidates = broadcast_if_small(locally_frequent.select("term").distinct())
    meets_min_share = (
        ratio_excess("documents", F.lit(corpus_size), settings.min_share) >= 0
    )
    within_max_share = (
        ratio_excess("documents", F.lit(corpus_size), settings.max_share) <= 0
    )
    term_index = (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index")
    idf = F.expr(f"ln({corpus_size + 1} / (documents + 1)) + 1 AS idf")
    return (
        lookup_join(
            _batch_counts(documents, settings.sizes), candidates, "term", "semi"
        )
        .groupBy("term")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("sum(documents) AS documents"),
        )
        .filter(meets_min_share & within_max_share)
        .orderBy(F.desc("occurrences"), "term")
        .limit(settings.max_terms)
        .select("term", term_index, "occurrences", "documents", idf)
    )


@dataclass(frozen=True)
class Vectorizer:
    """A fitted TF-IDF vectorizer. It builds sparse vectors row by row, so it also supports streaming."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Vectorizer:
        """Create a vectorizer by collecting the output of ``fit_vocabulary`` (at most ``max_terms`` rows)."""
        rows = sorted(vocabulary.select("term", "idf").collect())
        return cls([row.term for row in rows], [row.idf for row in rows])

    @property
    def _sizes(self) -> list[int]:
        return sorted({term.count(" ") + 1 for term in self.terms}) or [1]

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``features``, an L2-normalised MLlib vector."""
        # MLlib requires at least one dimension. The empty placeholder term matches no n-gram, so it stays zero.
        terms = self.terms or [""]
        weights = self.idf or [1.0]
        df = documents.withColumn("_terms", ngrams("tokens", self._sizes))
        for stage in (
            CountVectorizerModel.from_vocabulary(
                terms, inputCol="_terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(weights),
                inputCol="_counts",
                outputCol="_values",
            ),
            Normalizer(inputCol="_values", outputCol="features"),
        ):
            df = stage.transform(df)
        return df.drop("tokens", "_terms", "_counts", "_values")

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return TF-IDF weights per document and term: ``id`` (string), ``term``, ``term_count`` and ``weight``."""
        # Out-of-vocabulary terms map to the trailing zero weight.
        vocabulary = pa.array(self.terms, pa.string())
        idf = np.array([*self.idf, 0.0])
        ngram_sizes = self._sizes
        output_cols = ["id", "term", "term_count", "weight"]

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = TermMatrix(batch["tokens"], ngram_sizes)
                weights = matrix.unit_weights(
                    idf[pc.index_in(matrix.terms, vocabulary).fill_null(-1).to_numpy()]
                )
                in_vocab = weights > 0
                ids = batch["id"].take(matrix.rows[in_vocab])
                terms = matrix.terms.take(matrix.columns[in_vocab])
                yield pa.record_batch(
                    [ids, terms, matrix.counts[in_vocab], weights[in_vocab]],
                    output_cols,
                )

        schema = "id string, term string, term_count bigint, weight double"
        return documents.select("id", "tokens").mapInArrow(compute_weights, schema)
