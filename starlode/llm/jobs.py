"""Corpus jobs over a data directory. Each applies one operator to a full table and returns a row-level report.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Reports contain digests instead of texts and
token ids, so that two runs can be compared cheaply; the operators themselves return the full content.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.llm.arrays import lengths_to_offsets
from starlode.llm.exact_copies import find_exact_duplicates, normalized_text
from starlode.llm.lsh_forest import LSHForest
from starlode.llm.mixing import MixtureConfig, mix_sources
from starlode.llm.near_copies import jaccard_join
from starlode.llm.packing import pack, tokenize_into_pieces
from starlode.llm.quality import fit_discriminant, text_statistics
from starlode.llm.repeated_lines import drop_repeated_lines
from starlode.llm.repeated_spans import drop_repeated_spans
from starlode.llm.tables import read_table, stage, text_or_empty
from starlode.llm.token_files import read_token_files, write_token_files
from starlode.llm.vector_search import SearchConfig, nearest_by_inner_product
from starlode.llm.warc import get_captures, read_archives, write_archives
from starlode.sources.sinks import output_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def source_mixture(
    spark: SparkSession, data_dir: str, *, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents selected by temperature sampling, with their epochs and training order positions."""
    sampled_df = mix_sources(read_table(spark, data_dir, "documents"), mixture)
    return sampled_df.select(
        "doc_id", "source", "epoch", "n_tokens", "weight", "position"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = 2048,
) -> DataFrame:
    """Return every document chunk with its token id checksum and its position in a packed training sequence."""
    chunks_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer, capacity=capacity
    )
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=capacity
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str = STORAGE_TOKENIZER,
) -> DataFrame:
    """Write all token ids as ORC, and read back each document's start offset, length and checksum."""
    path = f"{output_folder(spark, output_dir, data_dir)}/tokens.orc"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = batch["ids"].flatten().to_numpy().astype(
                "<u4"
            ), lengths_to_offsets(batch["ids"].value_lengths())
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in itertools.pairwise(offsets)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return read_token_files(spark, path).mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def repeated_span_report(
    spark: SparkSession, data_dir: str, *, min_length: int = 400
) -> DataFrame:
    """Report the bytes removed from each document by substring deduplication, and a digest of the remaining text."""
    deduped_df = drop_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_length=min_length,
    )
    return deduped_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (F.octet_length(text_or_empty()) - F.length("kept"))
        .cast("long")
        .alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, the group's retained document, and its normalised text digest."""
    docs_df = read_table(spark, data_dir, "documents")
    flagged_df = find_exact_duplicates(
        docs_df.select(
            "doc_id", "text", F.sha2(normalized_text(), 256).alias("text_sha256")
        )
    )
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def inner_product_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    query_stride: int = 20,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each one whose id is divisible by ``query_stride``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors_df.filter(F.col("vec_id") % query_stride == 0), vectors_df, search
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels outside the holdout split.

    A document with a null id cannot have a label and is treated as held out.
    """
    docs_df = read_table(spark, data_dir, "documents")
    features_df = stage(
        docs_df.select("doc_id", text_statistics().alias("statistics")), "statistics"
    )
    model = fit_discriminant(
        features_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    is_held_out = F.coalesce(held_out(), F.lit(True)).alias("held_out")
    scored_df = features_df.select(
        "doc_id", is_held_out, model.score(F.col("statistics")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def repeated_line_report(
    spark: SparkSession, data_dir: str, *, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Report how many lines cross-document deduplication drops per document, and a digest of the remaining text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = drop_repeated_lines(
        docs_df, min_length=min_length, min_documents=min_documents
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and read back the record metadata."""
    path = f"{output_folder(spark, output_dir, data_dir)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return get_captures(read_archives(spark, path)).drop("url", "payload")


def near_copy_classes(
    spark: SparkSession, data_dir: str, *, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches."""
    return jaccard_join(read_table(spark, data_dir, "documents"), forest)
