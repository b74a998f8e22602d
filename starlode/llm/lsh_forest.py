"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles, used by tasks on bounded-size blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starlode.llm.arrays import lengths_to_offsets, concat_ranges, mix64, split_words

# A label is a tree index followed by this many symbols, so the sorted labels form the leaves of all tries.
DEPTH = 8
SYMBOL_BITS = 7
MAX_TREES = 1 << (63 - DEPTH * SYMBOL_BITS)

_SHINGLE_BATCH_SIZE = 1 << 16
_QUERY_BATCH_SIZE = 64
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LSHForest:
    """Matches texts whose lower-case ``shingle_words``-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair at exactly the threshold is found with probability ``recall``; more similar pairs have a higher recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.trees > MAX_TREES
            or self.recall_at(1) < self.recall
        ):
            raise ValueError(
                f"Choose a threshold in (0, 1] and enough trees, up to {MAX_TREES}, for the recall."
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a ``depth``-symbol prefix in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def shifts(self) -> range:
        """Return the label bit shift for each trie level, from the leaves up to the first that meets ``recall``."""
        min_depth = max(
            depth
            for depth in range(1, DEPTH + 1)
            if self.recall_at(depth) >= self.recall
        )
        return range(0, (DEPTH - min_depth) * SYMBOL_BITS + 1, SYMBOL_BITS)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles. Short or empty texts get one shingle."""
        vocab, word_ids, text_indices = split_words(pc.utf8_lower(texts))
        words = vocab.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        word_counts = np.bincount(text_indices, minlength=len(texts))
        width = self.shingle_words
        padded = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(word_ids)) + width * text_indices] = hashes[word_ids]
        factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        shingles = sum(
            padded[offset : offset - width] * factor
            for offset, factor in enumerate(factors)
        ).view(np.int64)
        starts = lengths_to_offsets(word_counts + width).tolist()
        counts = np.maximum(word_counts - width + 1, 1).tolist()
        return [
            _distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def labels(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one label per shingle set and tree. Each symbol is ``SYMBOL_BITS`` bits of one MinHash value."""
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * DEPTH, dtype=np.uint32
            )
            | 1
        )
        hashes = mix64(np.concatenate(shingle_sets).view(np.uint64)).astype(np.uint32)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        minhashes = np.full(
            (len(factors), len(shingle_sets)), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = hashes[start : start + _SHINGLE_BATCH_SIZE]
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(batch)),
            )
            set_starts, permuted = np.maximum(offsets[rows] - start, 0), np.empty_like(
                batch
            )
            minima = [
                np.minimum.reduceat(
                    np.multiply(batch, factor, out=permuted), set_starts
                )
                for factor in factors
            ]
            minhashes[:, rows] = np.minimum(minhashes[:, rows], minima)
        symbols = (
            mix64(minhashes.T.astype(np.uint64)) >> np.uint64(64 - SYMBOL_BITS)
        ).astype(np.int64)
        paths = symbols.reshape(len(shingle_sets), self.trees, DEPTH) @ (
            1 << SYMBOL_BITS * np.arange(DEPTH)
        )
        return paths | np.arange(self.trees) << DEPTH * SYMBOL_BITS

    def candidates(self, queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the (query, indexed) row pairs that share a label prefix in at least one tree.

        All queries ascend the tries in lockstep. A query that already matches every indexed row stops early.
        """
        order = indexed.ravel().argsort()
        leaves = indexed.ravel()[order]
        leaf_rows = order // self.trees
        is_candidate = np.zeros((len(queries), len(indexed)), bool)
        active = np.arange(len(queries))
        for shift in self.shifts():
            for rows in np.array_split(active, 1 + len(active) // _QUERY_BATCH_SIZE):
                lower_bounds = queries[rows].ravel() >> shift << shift
                starts = leaves.searchsorted(lower_bounds)
                counts = (
                    leaves.searchsorted(lower_bounds | (1 << shift) - 1, "right")
                    - starts
                )
                is_candidate[
                    rows.repeat(self.trees).repeat(counts),
                    leaf_rows[concat_ranges(starts, counts)],
                ] = True
            active = active[~is_candidate[active].all(axis=1)]
            if not len(active):
                break
        return is_candidate

    def verify(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean mask of the set pairs whose exact Jaccard similarity meets the threshold."""
        sizes = [
            np.array([len(shingles) for shingles in side]) for side in (left, right)
        ]
        rows = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
        shingles = np.concatenate([*left, *right])
        order = shingles.argsort()
        rows, shingles = rows[order], shingles[order]
        # Only shingles that occur more than once get a column in the incidence matrix.
        is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        rows = rows[is_shared]
        columns = np.cumsum(~is_duplicate[is_shared]) - 1
        intersection = np.zeros((len(left), len(right)))
        n_columns = columns.max(initial=-1) + 1
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            entries = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
            incidence = np.zeros(
                (len(left) + len(right), min(n_columns - start, _COLUMN_BATCH_SIZE)),
                np.float32,
            )
            incidence[rows[entries], columns[entries] - start] = 1
            intersection += incidence[: len(left)] @ incidence[len(left) :].T
        return intersection / (np.add.outer(*sizes) - intersection) >= self.threshold


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, is_duplicate.nonzero()[0]) if is_duplicate.any() else values
    )
