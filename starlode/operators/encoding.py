"""Batched text encoding with a model loaded locally on each executor.

Models have a maximum sequence length. Longer texts are split into windows whose embeddings are
averaged, so the end of a text has the same weight as its beginning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.text import tokens
from starlode.operators.matrices import as_vectors

Encoder = Callable[[list[str]], np.ndarray]

BATCH_SIZE = 64
WINDOW_TOKENS = 256


def encode_text(
    text_col: str, loader: Callable[[], Encoder], batch_size: int = BATCH_SIZE
) -> Column:
    """Each text's vector as ``array<float>``; null text is encoded as empty. ``load`` runs once per task."""

    @F.arrow_udf("array<float>")
    def encode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = loader()
        for chunk in chunks:
            texts = [value or "" for value in chunk.to_pylist()]
            # Batch texts of similar length together to reduce padding.
            order = np.argsort([len(value) for value in texts], kind="stable")
            batches = (
                order[start : start + batch_size]
                for start in range(0, len(order), batch_size)
            )
            vectors = np.vstack(
                [encoder([texts[i] for i in batch]) for batch in batches]
            )
            yield as_vectors(vectors[order.argsort()].astype(np.float32))

    return encode(text_col)


def _mean_per_text(
    sums: np.ndarray, weights: np.ndarray, window_counts: Sequence[int]
) -> np.ndarray:
    offsets = np.cumsum([0, *window_counts[:-1]])
    return (
        np.add.reduceat(sums, offsets)
        / np.maximum(np.add.reduceat(weights, offsets), 1)[:, None]
    )


def onnx_encoder(model_file: str, window: int = WINDOW_TOKENS) -> Encoder:
    """Mean token vectors of an ONNX transformer with a ``tokenizer.json`` beside it."""
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(model_file).with_name("tokenizer.json")))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_file, options)

    def split_into_windows(text: str) -> list[list[int]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(window - tokenizer.num_special_tokens_to_add(False))
        first_window = tokenizer.post_process(encoding)
        return [part.ids for part in (first_window, *first_window.overflowing)]

    def encode(texts: list[str]) -> np.ndarray:
        text_windows = [split_into_windows(text) for text in texts]
        windows = [ids for parts in text_windows for ids in parts]
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = [token for part in windows for token in part]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )[0]
        return _mean_per_text(
            (hidden_states * mask[..., None]).sum(axis=1),
            lengths,
            [len(p) for p in text_windows],
        )

    return encode


def sentence_transformer_encoder(name: str) -> Encoder:
    """Load an encoder by model name or directory, using the optional ``sentence-transformers`` package."""
    try:
        from sentence_transformers import SentenceTransformer
    except ImportError as exc:
        raise ImportError(
            f"Install sentence-transformers on the executors to use {name!r}."
        ) from exc

    model = SentenceTransformer(name)
    max_len = model.max_seq_length - model.tokenizer.num_special_tokens_to_add()

    def encode(texts: list[str]) -> np.ndarray:
        input_ids = model.tokenizer(texts, add_special_tokens=False)["input_ids"]
        text_windows = [
            [ids[i : i + max_len] for i in range(0, max(len(ids), 1), max_len)]
            for ids in input_ids
        ]
        windows = [ids for parts in text_windows for ids in parts]
        weights = np.array([max(len(ids), 1) for ids in windows])
        vectors = model.encode(
            model.tokenizer.batch_decode(windows), batch_size=len(texts)
        )
        return _mean_per_text(
            vectors * weights[:, None], weights, [len(parts) for parts in text_windows]
        )

    return encode


def model_loader(model: str) -> Callable[[], Encoder]:
    """Return an ONNX loader if ``model`` ends in ``.onnx``, otherwise a sentence-transformers loader."""
    return partial(
        onnx_encoder if model.endswith(".onnx") else sentence_transformer_encoder, model
    )


def embed_hashed_words(text_col: str, dimensions: int) -> Column:
    """Embed text as the mean of one hash-derived sign vector per word, a baseline that needs no model.

    Texts with the same words get similar vectors, but synonyms do not.
    """
    if not 1 <= dimensions <= 64:
        raise ValueError("A word's hash provides between 1 and 64 dimensions.")

    def mean_signs(hashes: Column) -> Column:
        def mean_sign(bit: Column) -> Column:
            num_ones = F.aggregate(
                hashes, F.lit(0), lambda acc, word_hash: acc + F.bit_get(word_hash, bit)
            )
            return (
                (2 * num_ones - F.size(hashes)) / F.greatest(F.size(hashes), F.lit(1))
            ).cast("float")

        return F.transform(F.sequence(F.lit(0), F.lit(dimensions - 1)), mean_sign)

    return F.transform(
        F.array(F.transform(tokens(text_col), lambda word: F.xxhash64(word))),
        mean_signs,
    )[0]
