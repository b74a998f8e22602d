"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.session import materialize

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame before a join and add a broadcast hint if its row count is small.

    Adaptive query execution would also choose a broadcast, but only after shuffling the large side of the join.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query execution
    splits each skewed partition across tasks, but only if no other operator shares the join's shuffles.
    Adding a hash to the join keys ensures that: an aggregation on the same keys, before or after the join,
    can no longer reuse its partitioning and force a hot key into a single task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")
