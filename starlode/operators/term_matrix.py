"""A task-local sparse matrix of n-gram counts for one batch of documents.

This is the map-side pre-aggregation for the text jobs: each batch emits a term once rather than once
per document, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def _ngrams(
    tokens: pa.ListArray, max_n: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_n``, yield the distinct n-grams and the document and term ID of each occurrence."""
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_lengths = tokens.value_lengths().to_numpy()
    doc_ids = np.repeat(np.arange(len(tokens)), doc_lengths)
    starts = np.arange(len(word_ids))
    remaining_words = doc_lengths.cumsum()[doc_ids] - starts
    terms, term_ids = words, word_ids
    yield terms, doc_ids, term_ids
    for offset in range(1, max_n):
        in_bounds = remaining_words[starts] > offset
        starts = starts[in_bounds]
        term_ids, pair_keys = pd.factorize(
            term_ids[in_bounds] * len(words) + word_ids[starts + offset]
        )
        prefix_ids, suffix_ids = np.divmod(pair_keys, len(words))
        terms = pc.binary_join_element_wise(
            terms.take(prefix_ids), words.take(suffix_ids), pa.scalar(" ", words.type)
        )
        yield terms, doc_ids[starts], term_ids


class TermMatrix:
    """Sparse document-term matrix in coordinate (COO) format.

    Document ``rows[i]`` contains the n-gram ``terms[columns[i]]`` exactly ``counts[i]`` times.
    """

    def __init__(
        self, tokens: pa.ListArray | pa.ChunkedArray, ngram_sizes: Sequence[int]
    ):
        tokens = (
            tokens.combine_chunks() if isinstance(tokens, pa.ChunkedArray) else tokens
        )
        self.height = len(tokens)
        term_arrays = []
        coo_blocks = []
        for size, (terms, doc_ids, term_ids) in enumerate(
            _ngrams(tokens, max(ngram_sizes)), 1
        ):
            if size in ngram_sizes:
                pair_keys, counts = np.unique(
                    doc_ids * len(terms) + term_ids, return_counts=True
                )
                rows, columns = np.divmod(pair_keys, len(terms))
                coo_blocks.append((rows, columns + sum(map(len, term_arrays)), counts))
                term_arrays.append(terms)
        self.terms = pa.concat_arrays(term_arrays)
        self.rows, self.columns, self.counts = map(np.concatenate, zip(*coo_blocks))

    def per_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values, len(self.terms)).astype(values.dtype)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.height).astype(values.dtype)

    def holders(self, doc_mask: np.ndarray | None = None) -> np.ndarray:
        """Return each term's document frequency, optionally restricted to the documents in ``doc_mask``."""
        return self.per_term(
            np.ones_like(self.rows)
            if doc_mask is None
            else doc_mask[self.rows].astype(np.int64)
        )

    def unit_weights(self, term_weights: np.ndarray) -> np.ndarray:
        """Multiply counts by term weights and L2-normalise each document. All-zero documents stay zero."""
        values = self.counts * term_weights[self.columns]
        norms = np.sqrt(self.per_document(values * values))
        return values / np.where(norms > 0, norms, 1)[self.rows]
