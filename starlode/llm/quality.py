"""Text quality classifier using regularised quadratic discriminant analysis (QDA) on transformed word statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.llm.arrays import run_starts, iter_slices, split_words
from starlode.llm.tables import text_or_empty
from starlode.operators.joins import lookup_join
from starlode.operators.matrices import as_matrix, as_vectors

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "shouted": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "symbolic": r"^[^\pL\pN]+$",
    "symbol_run": r"[^\pL\pN]{3}|[^\pL\pN.]{2}$",
    "clause_end": r"[.,;:]$",
}
RATIO_FEATURES = (*WORD_PATTERNS, "stuttered", "distinct", "commonest")
STATISTICS = (*RATIO_FEATURES, "word_length", "words")


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix. Ratios are smoothed to reduce noise in short texts, then variance-stabilised."""
    vocab, word_ids, row_idx = split_words(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(texts))

    masks = [
        pc.match_substring_regex(vocab, pattern).to_numpy(zero_copy_only=False)
        for pattern in WORD_PATTERNS.values()
    ]
    row_term_keys, term_freqs = np.unique(
        row_idx * len(vocab) + word_ids, return_counts=True
    )
    term_rows = row_term_keys // max(len(vocab), 1)
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, term_rows, term_freqs)
    counts = [
        *(sum_per_text(mask[word_ids]) for mask in masks),
        sum_per_text(~run_starts(word_ids, row_idx)),
        np.bincount(term_rows, minlength=len(texts)),
        max_term_freqs,
    ]
    num_words = np.bincount(row_idx, minlength=len(texts))
    ratios = np.arcsin(np.sqrt(np.array(counts) / (num_words + 10)))
    mean_word_length = (
        sum_per_text(pc.utf8_length(vocab).to_numpy()[word_ids]) + 50
    ) / (num_words + 10)
    return np.column_stack([*ratios, np.log(mean_word_length), np.log1p(num_words)])


def text_statistics() -> Column:
    """Return the ``STATISTICS`` of the full ``text`` as an array. Values are finite even for null or empty texts."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return as_vectors(
            np.vstack([_compute_statistics(texts[rows]) for rows in iter_slices(texts)])
        )

    return extract_features(text_or_empty())


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian: mean, inverse Cholesky factor and ``log(prior / sqrt(det(covariance)))``."""

    mean: np.ndarray
    whitening: np.ndarray
    constant: float

    @classmethod
    def factored(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.constant - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    poor: Gaussian
    good: Gaussian

    def score(self, statistics: Column) -> Column:
        """Return the posterior probability of good quality, from 0 to 1."""

        @F.arrow_udf("double")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            features = as_matrix(vectors)
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0,
                        self.poor.log_density(features)
                        - self.good.log_density(features),
                    )
                )
            )

        return predict_proba(statistics)


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Return each class's Gram matrix of the statistics, with a constant 1 prepended to each feature vector."""
    num_terms = len(STATISTICS) + 1
    terms = ["1D", *(f"statistics[{index}]" for index in range(num_terms - 1))]
    exploded = examples.selectExpr(
        "quality",
        "statistics",
        f"posexplode(array({', '.join(terms)})) AS (place, factor)",
    )
    moments = np.zeros((2, num_terms, num_terms))
    sums = exploded.groupBy("quality", "place").agg(
        *(F.expr(f"sum(factor * {term})") for term in terms)
    )
    for quality, term_idx, *products in sums.collect():
        moments[quality, term_idx] = products
    return moments


def fit_discriminant(
    features: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the classifier on all rows (``doc_id``, ``statistics``) that have a label (``doc_id``, ``quality`` 0 or 1).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall feature
    variances by ``shrinkage`` (Friedman, 1989). Labels with a null id or an invalid quality are ignored. Duplicate
    labels count once, and conflicting labels both count. If either class has no examples, every text gets the same
    score: the Laplace-smoothed fraction of good examples.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    moments = _class_moments(
        lookup_join(
            features.select("doc_id", "statistics"), valid_labels.distinct(), "doc_id"
        )
    )
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return Discriminant(
            *(Gaussian.factored(zero_mean, identity, prior) for prior in priors)
        )

    def covariance(sums: np.ndarray) -> np.ndarray:
        return (
            sums[1:, 1:] / sums[0, 0]
            - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0] ** 2
        )

    class_covs = np.array([covariance(sums) for sums in moments])
    blended_covs = (1 - pooling) * class_covs + pooling * np.average(
        class_covs, axis=0, weights=counts
    )
    shrunk_covs = (1 - shrinkage) * blended_covs + np.diag(
        shrinkage * covariance(moments.sum(axis=0)).diagonal() + 1e-6
    )
    return Discriminant(
        *map(
            Gaussian.factored, moments[:, 0, 1:] / counts[:, None], shrunk_covs, priors
        )
    )
