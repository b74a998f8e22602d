"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.llm.arrays import lengths_to_offsets, concat_ranges, text_batches
from starlode.llm.packing_plan import Configuration, plan_sequences
from starlode.llm.tables import stage, unpack_row, text_or_empty
from starlode.llm.tokens import broadcast_encoder
from starlode.operators.ranking import running_total
from starlode.session import create_small_dataframe

_ID_TYPE = np.dtype("<u4")
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit integers.
    A null or empty text yields one piece containing only ``end_id``. Every row is tokenized regardless of its id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, token_counts = encoder().encode(batch["text"])
            piece_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(token_counts), piece_counts)
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths) * _ID_TYPE.itemsize),
                pa.py_buffer(ids.astype(_ID_TYPE)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _iter_slots(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and the starting position for each length in each configuration."""
    assigned, sequence_id = Counter(), 0
    for config, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(config).items():
            yield length, assigned[length] + 1, assigned[
                length
            ] + per_sequence * num_sequences, sequence_id, per_sequence, offset
            assigned[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def pack(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as the planner can, adding ``sequence_id`` and ``offset``.

    Only the length histogram is collected to the driver for planning. Pieces of equal length are then ranked in
    pseudo-random order, using range partitions to spread a skewed length over many tasks, and each rank maps to a
    slot in the plan. Duplicate rows get separate slots. Raises ``ValueError`` if any length is null or outside
    1 to ``capacity``.
    """
    rows = pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    rows = stage(rows.withColumn("lot", F.xxhash64("row")), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slots = create_small_dataframe(
        pieces.sparkSession,
        list(_iter_slots(plan_sequences(histogram, capacity))),
        _SLOT_SCHEMA,
    )

    ranked = running_total(rows, ["length"], ["lot"], F.lit(1), "rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    return unpack_row(assigned, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
