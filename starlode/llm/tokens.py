"""Tokenization with a ``tokenizers`` vocabulary file and a per-worker cache of encoded words.

Subword tokenizers split text into words before applying merges. A text's token ids are therefore the concatenation
of its words' ids, and most words in a corpus are cache hits.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starlode.llm.arrays import byte_view, lengths_to_offsets, concat_ranges

MAX_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 256

# Covers every kind of word boundary we split on. If a tokenizer merges across any of them, texts are encoded whole.
_PROBE_TEXT = "The café's open, isn't it?\n\nYes.\nNo!  OK_go a-b a/b (x) e.g. 12 345\n  if x:\n\treturn é, ok.  "


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for the worker-local encoder. A relative path is resolved against ``TOKENIZER_DIR``.

    Workers reuse broadcast values across tasks, so the encoder and its word cache are reused as well.
    """
    state = spark.sparkContext.broadcast(
        {"file": Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in state.value:
            state.value["encoder"] = Encoder(state.value["file"], end_id)
        return state.value["encoder"]

    return get_encoder


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BREAK = _byte_set(" \n")
_BREAK_OR_MARK = _byte_set(" \n" + string.punctuation)
_LETTER = _byte_set(string.ascii_letters)
_VISIBLE = _LETTER | _byte_set(string.digits + string.punctuation)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 offsets of definite word ends: whitespace after non-whitespace, or punctuation after a letter."""
    positions = np.flatnonzero(_BREAK_OR_MARK.take(data[2:]))
    lead_byte = data[positions]
    last_byte = data[positions + 1]
    next_byte = data[positions + 2]
    # Two-byte characters from C3 up are never whitespace; those with lead byte C3 are letters, except U+00D7 and U+00F7.
    after_visible = _VISIBLE[last_byte] | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    after_letter = _LETTER[last_byte] | (
        (lead_byte == 0xC3) & (last_byte != 0x97) & (last_byte != 0xB7)
    )
    return positions[after_letter | (after_visible & _BREAK[next_byte])] + 2


class Encoder:
    """Caching encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` plus an end id."""

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._reserved = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._end_id = end_id
        self._forget()
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == expected_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and the token count of each text."""
        data, offsets = byte_view(texts)
        boundaries = self._word_edges(texts, data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        text_ends = lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        return (
            np.insert(
                self._ids[concat_ranges(starts, lengths)], text_ends[1:], self._end_id
            ),
            np.diff(text_ends) + 1,
        )

    def _word_edges(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
            for added_token in self._reserved:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, added_token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        joinable = (
            pc.match_substring_regex(words.take(misses), r"^ \pL+$").to_numpy(
                zero_copy_only=False
            )
            & self._by_word
        )
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for rows, encode in (
            (misses[joinable], self._encode_joined),
            (misses[~joinable], self._encode_apart),
        ):
            cache_indices[rows] = len(self._words) + np.arange(len(rows))
            new_words = words.take(rows)
            self._words = pa.concat_arrays([self._words, new_words])
            word_list = new_words.to_numpy(zero_copy_only=False).tolist()
            for start in range(0, len(rows), _WORDS_PER_CALL):
                batch_ids, counts = encode(word_list[start : start + _WORDS_PER_CALL])
                ids.append(np.array(batch_ids, np.int32))
                lengths.append(counts)
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_indices

    def _encode_joined(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode words as one string to reduce call overhead. Space-prefixed alphabetic words keep their boundaries."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        counts = np.bincount(encoding.word_ids)
        return (
            (encoding.ids, counts)
            if len(counts) == len(words)
            else self._encode_apart(words)
        )

    def _encode_apart(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        return [token for ids in id_lists for token in ids], np.array(
            [len(ids) for ids in id_lists]
        )
