"""Sequential pattern mining for short, fixed-length sequences."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import quoted

SEQUENCE_SEPARATOR = " -> "


def frequent_subsequences(
    df: DataFrame,
    step_cols: Sequence[str],
    keys: Sequence[str],
    min_count: int,
    lengths: range,
) -> DataFrame:
    """Return the subsequences that occur in at least ``min_count`` rows of each group.

    The output has the grouping ``keys`` plus ``pattern``, ``length`` and ``rows``.

    Each row's sequence is read from ``step_cols``; rows with a null step are dropped. Patterns preserve
    order, may have gaps, and are counted once per row. Because the steps are known in advance, one
    aggregation covers all groups and lengths, whereas PrefixSpan would need a run per group.
    """
    col_combinations = [
        cols
        for length in lengths
        for cols in combinations(map(quoted, step_cols), length)
        if cols
    ]
    patterns_sql = ", ".join(f"array({', '.join(cols)})" for cols in col_combinations)
    return (
        df.dropna(subset=list(step_cols))
        .selectExpr(
            *keys,
            f"explode(array_distinct(CAST(array({patterns_sql}) AS array<array<string>>))) AS found",
        )
        .groupBy(*keys, "found")
        .agg(F.expr("count(*) AS rows"))
        .filter(f"rows >= {min_count:d}")
        .selectExpr(
            *keys,
            f"array_join(found, '{SEQUENCE_SEPARATOR}') AS pattern",
            "size(found) AS length",
            "rows",
        )
    )
