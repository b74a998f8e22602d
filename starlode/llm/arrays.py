"""Helpers for vectorized text processing on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this size to limit the memory used by intermediate arrays.
SLICE_BYTES = 2 << 20


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and boundary offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts that start within the same block of ``target_bytes`` bytes.

    Unused Arrow memory is released after each slice.
    """
    boundaries = np.append(
        np.flatnonzero(run_starts(byte_view(texts)[1][:-1] // target_bytes)), len(texts)
    ).tolist()
    for row_slice in map(slice, boundaries, boundaries[1:]):
        yield row_slice
        pa.default_memory_pool().release_unused()


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``target_bytes`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], target_bytes)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64, copy=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the vocabulary, plus the vocabulary id and text index of each word in order."""
    # Trim first, because Arrow can treat trailing whitespace as a word.
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    is_nonempty = word_ids != encoded.dictionary.index("").as_py()
    return encoded.dictionary, word_ids[is_nonempty], text_indices[is_nonempty]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
