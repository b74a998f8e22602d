"""Text encoding tests using a tiny synthetic model with one-hot word embeddings."""

import sys
from types import SimpleNamespace

import numpy as np
import pytest

from starlode.operators.encoding import encode_text, model_loader, onnx_encoder
from starlode.session import create_small_dataframe
from tests.builders import read_table

VOCABULARY = ["?", "good", "bad"]


def _encode_protobuf(*fields):
    """Encode (field number, small integer or bytes) pairs as a protobuf message."""

    def encode_field(field_number, value):
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return (
            bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
            + value
        )

    return b"".join(encode_field(*pair) for pair in fields)


@pytest.fixture
def onnx_model(tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({word: i for i, word in enumerate(VOCABULARY)}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(8)
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    float_type, int64_type = 1, 7
    embeddings = _encode_protobuf(
        (1, 3),
        (1, 3),
        (2, float_type),
        (8, b"table"),
        (9, np.eye(3, dtype="<f4").tobytes()),
    )
    gather_node = _encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = [
        (11, encode_value_info(b"input_ids", int64_type)),
        (12, encode_value_info(b"states", float_type)),
    ]
    graph = _encode_protobuf(
        (1, gather_node), (2, b"lookup"), (5, embeddings), *io_fields
    )
    (tmp_path / "model.onnx").write_bytes(
        _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))
    )
    return str(tmp_path / "model.onnx")


def test_special_tokens_are_added_to_every_window(tmp_path, onnx_model):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(str(tmp_path / "tokenizer.json"))
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="? $A", special_tokens=[("?", 0)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert onnx_encoder(onnx_model, window=4)(
        ["good good good good bad bad"]
    ).tolist() == [[0.25, 0.5, 0.25]]


def test_encode_text_limits_batch_size_and_preserves_row_order(spark):
    df = create_small_dataframe(
        spark, [("x" * length,) for length in (5, 1, 4, 2, 3)], "text string"
    ).coalesce(1)
    vector_col = encode_text(
        "text",
        lambda: lambda batch: np.array([[len(text), len(batch)] for text in batch]),
        2,
    )
    assert [row[0] for row in df.select(vector_col).collect()] == [
        [5, 1],
        [1, 2],
        [4, 2],
        [2, 2],
        [3, 2],
    ]


class _WordTokenizer:
    def __call__(self, texts, add_special_tokens):
        return {
            "input_ids": [
                [VOCABULARY.index(word) for word in text.split()] for text in texts
            ]
        }

    def num_special_tokens_to_add(self):
        return 2

    def batch_decode(self, windows):
        return [
            " ".join(VOCABULARY[token_id] for token_id in window) for window in windows
        ]


def test_sentence_transformer_encodes_long_text_without_truncation(monkeypatch):
    def fake_encode(texts, batch_size):
        """Encode each text, truncating it to the context window as a real model would."""
        windows = [text.split()[:4] for text in texts]
        return np.array(
            [
                [window.count(word) / max(len(window), 1) for word in VOCABULARY]
                for window in windows
            ]
        )

    model = SimpleNamespace(
        max_seq_length=6, tokenizer=_WordTokenizer(), encode=fake_encode
    )
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=lambda name: model),
    )
    vectors = model_loader("made-up-model")()(["good " * 4 + "bad " * 6, "", "good"])
    assert vectors.tolist() == [[0, 0.4, 0.6], [0, 0, 0], [0, 1, 0]]
