"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return the
columns of ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.llm.jobs import MIN_QUALITY_SCORE, PACKING_TOKENIZER, held_out
from starlode.llm.mixing import mix_sources
from starlode.llm.near_copies import drop_near_duplicates
from starlode.llm.packing import pack, tokenize_into_pieces
from starlode.llm.quality import fit_discriminant, text_statistics
from starlode.llm.repeated_lines import drop_repeated_lines
from starlode.llm.tables import read_table, stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the documents labeled in the ``labels`` table.

    Null and empty texts are scored like any other, and duplicate rows are all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    model = fit_discriminant(
        docs.select("doc_id", text_statistics().alias("statistics")), labels
    )
    return docs.filter(model.score(text_statistics()) >= MIN_QUALITY_SCORE).select(
        *COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines and recompute ``n_chars``. Every row is kept, even if its text becomes empty."""
    cleaned = drop_repeated_lines(docs.select(*COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    A document appears once for each epoch that samples it. Empty documents are dropped.
    """
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, into chunks with checksums and positions in 2048-token sequences."""
    return pack(
        tokenize_into_pieces(docs, PACKING_TOKENIZER)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("repeated_lines", remove_repeated_lines),
    ("near_copies", remove_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to Parquet and read back for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
