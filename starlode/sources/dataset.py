"""Batch and streaming readers for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlode.functions.lists import joined
from starlode.functions.times import time_from_millis, format_time
from starlode.sources import files
from starlode.sources.schemas import RAW_TABLES, STUDY_TABLES

SUFFIXES = (".parquet", ".jsonl", ".json")
MAX_STOP_WORDS = 100_000


def _infer_format(path: str) -> str:
    return "parquet" if path.rstrip("/").endswith(".parquet") else "json"


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory as Parquet if its name ends in ``.parquet``, otherwise as JSON Lines.

    Fails fast on records that do not match the schema. Run exports that contain such records through
    ``dump_load_validation`` first to quarantine them.
    """
    return spark.read.load(
        path, _infer_format(path), schema, mode="FAILFAST"
    ).selectExpr(*schema.names)


class Dataset:
    """Tables stored as ``<name>.parquet``, ``<name>.jsonl`` or ``<name>.json`` in one directory.

    The directory may contain the raw tables or a saved study set. Study tables are converted to the raw schemas,
    except for tips, which exist only as ``tip_summaries``. Tables written by other jobs are read unchanged.
    ``overrides`` maps table names to DataFrames to use instead of the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._replaced = overrides or {}

    def __contains__(self, name: str) -> bool:
        return any(
            files.exists(self.spark, f"{self.folder}/{name}{suffix}")
            for suffix in SUFFIXES
        )

    @cached_property
    def is_study_set(self) -> bool:
        return files.exists(self.spark, f"{self.folder}/tip_summaries.jsonl")

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        path = f"{self.folder}/{self._file_name(name)}"
        if name not in RAW_TABLES | STUDY_TABLES:
            return self.spark.read.parquet(path)
        if not (name in STUDY_TABLES and self.is_study_set):
            return read_file(self.spark, path, RAW_TABLES[name])
        study_df = read_file(self.spark, path, STUDY_TABLES[name])
        if name == "reviews":
            return study_df.withColumn(
                "date", format_time(time_from_millis("date_ms"))
            ).drop("date_ms")
        if name == "checkins":
            return study_df.select("business_id", joined("dates").alias("date"))
        return study_df

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a raw table as a streaming file source."""
        if self.is_study_set:
            raise ValueError(
                f"{self.folder} is a saved study set, but streams read the raw tables."
            )
        file_name = self._file_name(name)
        # The braces turn the path into a glob, which lets the file source also accept a single file.
        return self.spark.readStream.load(
            f"{self.folder}/{{{file_name}}}",
            format=_infer_format(file_name),
            schema=RAW_TABLES[name],
            mode="FAILFAST",
            maxFilesPerTrigger=files_per_batch,
        )

    def stop_words(self) -> list[str]:
        """Return the sorted stop words. The list size is limited because it is embedded in the query plan."""
        words = sorted(
            row.word for row in self["stop_words"].limit(MAX_STOP_WORDS + 1).collect()
        )
        if len(words) > MAX_STOP_WORDS:
            raise ValueError(
                f"{self.folder} lists more than {MAX_STOP_WORDS} stop words."
            )
        return words

    def _file_name(self, name: str) -> str:
        for suffix in SUFFIXES:
            if files.exists(self.spark, f"{self.folder}/{name}{suffix}"):
                return name + suffix
        raise FileNotFoundError(
            f"{self.folder} has no table {name} ({', '.join(SUFFIXES)})."
        )
