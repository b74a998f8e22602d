"""Spark session configuration, the shared scratch directory, and checkpointing and parallelism helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITION_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 256 << 20
MAX_CONCURRENT_JOBS = 8

# Performance tuning only; these settings do not affect job results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "starlode", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and memory come from spark-submit."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count for large inputs, unless it is already configured.

    Adaptive query execution coalesces the partitions for stages that turn out to be small.
    """
    num_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    if num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) and not spark.conf.get(PARTITION_SETTING, None):
        spark.conf.set(PARTITION_SETTING, num_partitions)


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starlode-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_scratch().name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by its unique key so that expensive per-row work uses all cores.

    A scan with more partitions than cores is returned unchanged to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that uses all cores where possible, given the minimum and maximum work per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / min_per_task)
    )
    return max(parallelism, math.ceil(total_work / max_per_task), 1)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python tasks that a plain list would launch."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
