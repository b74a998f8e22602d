"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

ORC run-length encodes the ids and stores a row index and a Bloom filter on the document ids for every stripe.
Readers split a file across tasks by stripe, and lookups read only the row groups that may contain a match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlode.llm.arrays import lengths_to_offsets, text_batches
from starlode.llm.tables import text_or_empty
from starlode.llm.tokens import broadcast_encoder
from starlode.operators.joins import broadcast_if_small
from starlode.operators.matrices import as_lists

# ``position`` is the document's token offset within its file, and ``shard`` is the file index.
_ENCODED_SCHEMA = "doc_id long, position long, n_tokens long, ids array<int>"
FILE_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
    bloom_fpp: float = 0.01,
) -> None:
    """Tokenize each text, append ``end_id``, and write one row per document to the new directory ``path``.

    Rows are globally sorted when files are read in name order. Null or empty text yields only the end id. No rows are
    dropped: null ids sort first, and rows with duplicate ids are adjacent and ordered by the hash of their text.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in text_batches(batches):
            ids, counts = get_encoder().encode(batch["text"])
            positions = token_offset + lengths_to_offsets(counts)[:-1]
            token_offset += len(ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "position": positions,
                    "n_tokens": counts,
                    "ids": as_lists(ids, counts),
                }
            )

    # The last column is only a salt that lets heavily duplicated rows spread across several files.
    sort_cols = ["doc_id", "digest", "origin"]
    df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    df = df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.rows.between.memory.checks": 1000,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_fpp,
    }
    encoded = sorted_df.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    encoded.write.options(**orc_options).orc(path, compression="zstd")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only those documents are returned, and predicate pushdown skips the others' token ids.
    """
    df = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("first"),
    )
    filtered = df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))
    with_offsets = filtered.join(broadcast_if_small(offsets), "shard")
    return with_offsets.select(
        "doc_id", (F.col("first") + F.col("position")).alias("start"), "n_tokens", "ids"
    )
