"""Exact percentiles in bounded memory, plus percentile-based bins and flags.

Spark's built-in ``percentile`` collects every distinct value of a column in one task. Here each pass over the
data sketches only the values between bounds known to contain the target rank, and counts those below them.
Each pass narrows the interval about 600-fold, so a million rows take two passes and 10^11 take four, and
only the sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starlode.functions.columns import (
    exact_ratio,
    quoted,
    sql_double,
    string_array_literal,
)
from starlode.functions.vectors import constant

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_BINS = ("Low", "Medium", "High", "Very High")

# The sketch error is less than one grid step, and zero for up to _EXACT_COUNT values.
_SKETCH_ACCURACY = 10_000
_GRID_STEPS = 2_000
_EXACT_COUNT = 1_800


class _QuantileBounds(NamedTuple):
    column: str
    low: float = -math.inf
    high: float = math.inf

    def narrowed(self, summary: Row, rank: int) -> _QuantileBounds:
        """Return tighter bounds for the value at a 0-based rank. The bounds are equal once the value is known."""
        offset = rank - summary.before
        if not 0 <= offset < summary.inside:
            endpoint = self.low if offset < 0 else self.high
            return self._replace(low=endpoint, high=endpoint)
        step = (offset + 0.5) / summary.inside * _GRID_STEPS
        if summary.inside <= _EXACT_COUNT:
            low_idx = high_idx = round(step)
        else:
            low_idx = max(math.floor(step) - 1, 0)
            high_idx = min(math.ceil(step) + 1, _GRID_STEPS)
        return self._replace(low=summary.grid[low_idx], high=summary.grid[high_idx])


def _summarise_bounds(
    df: DataFrame, bounds: Iterable[_QuantileBounds]
) -> dict[_QuantileBounds, Row]:
    """Count the values below and inside each open interval, and compute a quantile grid of those inside.

    Intervals whose column has no values are omitted.
    """
    distinct_bounds = list(dict.fromkeys(bounds))
    stack_args = ", ".join(
        f"{index}, double({quoted(column)}), {sql_double(low)}, {sql_double(high)}"
        for index, (column, low, high) in enumerate(distinct_bounds)
    )
    value_in_bounds = F.expr("IF(value > low AND value < high, value, NULL)")
    grid_quantiles = constant(step / _GRID_STEPS for step in range(_GRID_STEPS + 1))
    summary_df = (
        df.selectExpr(
            f"stack({len(distinct_bounds)}, {stack_args}) AS (bracket, value, low, high)"
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("bracket")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count_if(value <= low) AS before"),
            F.count(value_in_bounds).alias("inside"),
            F.percentile_approx(
                value_in_bounds, grid_quantiles, _SKETCH_ACCURACY
            ).alias("grid"),
        )
    )
    return {distinct_bounds[row.bracket]: row for row in summary_df.collect()}


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the percentiles of each column's non-null values, interpolated at position ``quantile * (n - 1)``.

    Percentiles are None for a column with no values. ``df`` is scanned once per pass, so it should be cheap to read.
    """
    summaries = _summarise_bounds(df, map(_QuantileBounds, columns))
    positions = {
        bounds.column: [
            exact_ratio(quantile) * (summary.total - 1) for quantile in quantiles
        ]
        for bounds, summary in summaries.items()
    }
    pending = {
        (column, rank): _QuantileBounds(column)
        for column, targets in positions.items()
        for position in targets
        for rank in (math.floor(position), math.ceil(position))
    }
    values = {}
    while pending:
        pending = {
            key: bounds.narrowed(summaries[bounds], key[1])
            for key, bounds in pending.items()
        }
        values |= {
            key: bounds.low
            for key, bounds in pending.items()
            if bounds.low == bounds.high
        }
        pending = {key: bounds for key, bounds in pending.items() if key not in values}
        if pending:
            summaries = _summarise_bounds(df, pending.values())

    def interpolate(column: str, position: float) -> float:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    results = {
        column: [interpolate(column, position) for position in targets]
        for column, targets in positions.items()
    }
    return {column: results.get(column, [None] * len(quantiles)) for column in columns}


def percentile_thresholds(
    df: DataFrame, columns: Sequence[str], quantile: float
) -> dict[str, float | None]:
    """Return a single exact percentile for each column."""
    return {
        column: threshold
        for column, (threshold,) in exact_percentiles(df, columns, [quantile]).items()
    }


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate percentiles for all columns in one pass.

    The result has ``column_name``, ``percent``, ``value_count`` and the estimated ``threshold``.
    """
    quantiles = ", ".join(sql_double(percent / 100) for percent in percents)
    accuracy = math.ceil(1 / rank_error)
    counts = ", ".join(f"count({quoted(name)})" for name in columns)
    sketches = ", ".join(
        f"percentile_approx(double({quoted(n)}), array({quantiles}), {accuracy})"
        for n in columns
    )
    return (
        df.selectExpr(
            f"array({counts}) AS value_count", f"array({sketches}) AS estimates"
        )
        .withColumn("column_name", string_array_literal(columns))
        .selectExpr("inline(arrays_zip(column_name, value_count, estimates))")
        .select("*", F.posexplode(F.lit(list(percents))).alias("position", "percent"))
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[position] AS threshold"
        )
    )


def quartile_bin(column: str, quartiles: Sequence[float | None]) -> Column:
    """Return the quartile label for each value. Bins include their upper edge, so equal values share a bin."""
    value = F.col(column)
    bin_expr = F.when(value.isNull(), None)
    for edge, bin_name in zip(quartiles, QUARTILE_BINS):
        bin_expr = bin_expr.when(value <= F.lit(edge), bin_name)
    return bin_expr.otherwise(QUARTILE_BINS[-1])


def _flag_sql(column: str, threshold: float | None) -> str:
    return (
        "0"
        if threshold is None
        else f"IF({quoted(column)} >= {sql_double(threshold)}, 1, 0)"
    )


def binarize(df: DataFrame, thresholds: Mapping[str, float | None]) -> DataFrame:
    """Replace each given column with 1 where it is at or above its threshold and 0 otherwise, including for nulls."""
    return df.withColumns(
        {
            column: F.expr(_flag_sql(column, threshold))
            for column, threshold in thresholds.items()
        }
    )


def columns_meeting_threshold(thresholds: Mapping[str, float | None]) -> Column:
    """Return the sorted names of the columns that are at or above their threshold."""
    names = sorted(thresholds)
    flags = F.expr(
        f"array({', '.join(_flag_sql(name, thresholds[name]) for name in names)})"
    )
    return F.array_compact(
        F.zip_with(
            string_array_literal(names),
            flags,
            lambda name, flag: F.when(flag == 1, name),
        )
    )


def flag_distribution(
    df: DataFrame, thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Return each column's threshold and its counts of zeros and ones after binarisation."""
    one_counts = ", ".join(
        f"count_if({_flag_sql(column, threshold)} = 1)"
        for column, threshold in thresholds.items()
    )
    values = ", ".join(
        "double(NULL)" if threshold is None else sql_double(threshold)
        for threshold in thresholds.values()
    )
    return (
        df.selectExpr(
            "count(*) AS total",
            f"array({one_counts}) AS ones",
            f"array({values}) AS threshold",
        )
        .withColumn("column_name", string_array_literal(thresholds))
        .selectExpr("total", "inline(arrays_zip(column_name, threshold, ones))")
        .selectExpr(
            "column_name",
            "threshold",
            "total - ones AS zeros",
            "ones",
            "try_divide(ones, total) AS one_share",
        )
    )
