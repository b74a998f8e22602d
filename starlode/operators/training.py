"""Partitioning of training data for MLlib's iterative estimators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from starlode.session import materialize, task_count

# Minimum rows that justify a task's overhead, for estimators with a high or low per-row cost.
EXPENSIVE_MIN_ROWS_PER_TASK = 2_000
CHEAP_MIN_ROWS_PER_TASK = 20_000

MAX_BYTES_PER_TASK = 128 << 20

_MAX_ROWS_PER_TASK = 500_000


def training_layout(
    df: DataFrame,
    key: str,
    rows: int,
    min_rows_per_task: int = EXPENSIVE_MIN_ROWS_PER_TASK,
    row_bytes: int = 1,
) -> DataFrame:
    """Repartition by ``key``, sort each partition by it, then drop the key and materialize the result.

    Estimators make hundreds of passes, so partitions must be large enough to justify the task overhead.
    Their random choices depend on row order, so a deterministic order makes seeded runs reproducible.
    ``row_bytes`` is the estimator's memory use per row; wider rows are spread over more partitions.
    """
    spark = df.sparkSession
    max_rows = min(math.ceil(MAX_BYTES_PER_TASK / row_bytes), _MAX_ROWS_PER_TASK)
    num_partitions = task_count(spark, rows, min_rows_per_task, max_rows)
    cores = spark.sparkContext.defaultParallelism
    if num_partitions > cores:
        # Round up to a multiple of the core count so no core is idle in the last wave of tasks.
        num_partitions = math.ceil(num_partitions / cores) * cores
    return materialize(
        df.repartition(num_partitions, key).sortWithinPartitions(key).drop(key)
    )
