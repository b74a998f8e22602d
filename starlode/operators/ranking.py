"""Top-n lists, ranks and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions.columns import ColumnOrName
from starlode.operators.joins import lookup_join
from starlode.session import materialize


def top(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows with a 1-based ``rank``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so groups of any size are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n:d}")


def rank_extremes(
    df: DataFrame, difference_col: str, tie_breaker: ColumnOrName, n: int
) -> DataFrame:
    """Rank the largest differences as ``side`` 'helpful' and the smallest as 'unhelpful'.

    Differences are rounded to nine decimals, so floating-point summation order cannot change a rank.
    """
    sides_df = df.selectExpr(
        "*", "stack(2, 'helpful', -1, 'unhelpful', 1) AS (side, direction)"
    )
    order_by = [F.round(difference_col, 9) * F.col("direction"), tie_breaker]
    return top_per_group(sides_df, ["side"], order_by, n).drop("direction")


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    Rows are range-partitioned. Each partition computes its own cumulative sum, offset by the total of the
    preceding partitions, so a large group is spread across many tasks. Group keys must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *group_cols,
            "_range",
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(partitioned_df, offsets_df, [*group_cols, "_range"])
        .withColumn(
            output_col, F.col("_offset") + F.sum(value_col).over(running_window)
        )
        .select(*df.columns, output_col)
    )


def rank_all(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based row number within its group as ``rank``."""
    return running_total(df, group_cols, order_by, F.lit(1), "rank").withColumn(
        "rank", F.expr("int(rank)")
    )
