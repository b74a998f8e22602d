"""Helpers for reading and staging tables and joining per-document results back to the source rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.operators.joins import lookup_join
from starlode.session import scratch_folder
from starlode.sources import files

LOWEST_ID, HIGHEST_ID = -(1 << 63), (1 << 63) - 1

# Join key derived from a document's id and text, so it is stable across passes and task retries.
KEY = ["row_id", "row_digest"]

_SMALL_SPLIT_BYTES = 4 << 20
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, repartitioning it if it is too small to give every core a split."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if files.total_bytes(spark, path) < num_cores * _SMALL_SPLIT_BYTES
        else df
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the staged table supports column pruning. Upstream shuffle files are cleaned up immediately,
    and text is sent to Python workers in small Arrow batches.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with configured(spark, _STAGING_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def nulls_last(id_column: str) -> Column:
    """Return a sort key that orders null ids last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(HIGHEST_ID))


def key_columns() -> list[Column]:
    """Return the ``KEY`` columns of a document. Rows share a key only if both their id and text match."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID))
    return [row_id.alias("row_id"), F.xxhash64(text_or_empty()).alias("row_digest")]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``results`` on ``KEY``."""
    return lookup_join(
        docs.select(*key_columns(), F.struct("*").alias("row")), results, KEY, "left"
    )


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any fields with the same name."""
    source_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *{
            **source_cols,
            **{name: value.alias(name) for name, value in results.items()},
        }.values()
    )


def select_distinct_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents matching ``keys``, deduplicated by ``KEY``."""
    deduplicated = docs.select(
        *key_columns(), F.struct("*").alias("row")
    ).dropDuplicates(KEY)
    return deduplicated.join(keys, KEY, "left_semi").select("row.*")
