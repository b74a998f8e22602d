"""Pack many small records into a few compressed rows to reduce shuffle overhead.

Each shuffled row must be sorted and has a fixed overhead larger than a short term and its counts. All records that a
task sends to the same ``address`` are therefore packed into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_BLOCK_SCHEMA = "address int, records int, numbers binary, text binary"

_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "records": pa.int32(),
        "numbers": pa.binary(),
        "text": pa.binary(),
    }
)
_CODEC = "zstd"


def _compress_doubles(values: np.ndarray, codec: pa.Codec) -> bytes:
    """Compress doubles, encoded as a bitmap of the non-zero values followed by those values' bytes."""
    words = values.astype("<f8").ravel().view("<u8")
    nonzero = words != 0
    # Byte-shuffle the values: within a column, bytes at the same position are similar and compress best together.
    raw = (
        np.packbits(nonzero).tobytes()
        + words[nonzero].view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(raw).to_bytes(4, "little") + codec.compress(raw, asbytes=True)


def _decompress_doubles(packed: bytes, count: int, codec: pa.Codec) -> np.ndarray:
    raw = np.frombuffer(
        codec.decompress(packed[4:], int.from_bytes(packed[:4], "little")), np.uint8
    )
    values = np.zeros(count)
    nonzero = np.unpackbits(raw, count=count).view(bool)
    values[nonzero] = raw[(count + 7) // 8 :].reshape(8, -1).T.ravel().view("<f8")
    return values


def pack(
    addresses: np.ndarray, columns: Sequence[np.ndarray], texts: pa.Array | None = None
) -> pa.Table:
    """Pack records into one compressed block per address. Each record has a double per column and optional text."""
    order = addresses.argsort(kind="stable")
    codec = pa.Codec(_CODEC)
    lengths = np.zeros(len(order), int)
    text_buffer = b""
    if texts is not None and len(order):
        sorted_texts = texts.take(order)
        lengths = pc.binary_length(sorted_texts).to_numpy()
        text_buffer = sorted_texts.buffers()[2]
    offsets = np.concatenate([[0], lengths.cumsum()])
    blocks = []
    for address, start, size in zip(
        *np.unique(addresses[order], return_index=True, return_counts=True)
    ):
        block_slice = slice(start, start + size)
        values = np.stack(
            [lengths[block_slice], *(column[order[block_slice]] for column in columns)]
        )
        block_text = text_buffer[
            int(offsets[block_slice.start]) : int(offsets[block_slice.stop])
        ]
        packed = _compress_doubles(values, codec), codec.compress(
            block_text, asbytes=True
        )
        blocks.append(dict(zip(_ARROW_SCHEMA.names, (int(address), size, *packed))))
    return pa.Table.from_pylist(blocks, _ARROW_SCHEMA)


def unpack(blocks: pa.Table, num_columns: int) -> tuple[np.ndarray, pa.Array]:
    """Decompress packed blocks and return the numeric columns and texts of all their records."""
    sizes = blocks["records"].to_pylist()
    codec = pa.Codec(_CODEC)
    values = np.empty((num_columns + 1, sum(sizes)))
    texts = []
    start = 0
    for size, packed, text in zip(
        sizes, blocks["numbers"].to_pylist(), blocks["text"].to_pylist()
    ):
        block_values = values[:, start : start + size] = _decompress_doubles(
            packed, len(values) * size, codec
        ).reshape(-1, size)
        texts.append(codec.decompress(text, int(block_values[0].sum()), asbytes=True))
        start += size
    offsets = np.concatenate([[0], values[0].cumsum()]).astype(np.int64)
    return values[1:], pa.LargeStringArray.from_buffers(
        start, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))
    )
