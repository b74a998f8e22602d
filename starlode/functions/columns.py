"""General helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a float as a SQL expression without losing precision. Supports infinities."""
    return f"double('{float(value)!r}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array that is passed to Spark as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def once(column: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Spark inlines a projected expression into every filter that uses it, but does not inline generator output.
    """
    return F.explode(F.array(column))


def exact_ratio(value: float) -> Fraction:
    """Convert a threshold to a fraction via its decimal representation: 0.05 becomes 1/20, not the nearest float."""
    return Fraction(str(value)).limit_denominator(10**9)


def widen_count(count: ColumnOrName) -> Column:
    """Cast a count to a wide decimal to avoid overflow and precision loss in multiplication."""
    return as_column(count).cast("decimal(38,0)")


def ratio_excess(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: float
) -> Column:
    """Return an integer value with the sign of ``numerator / denominator - threshold``, for exact comparisons."""
    ratio = exact_ratio(threshold)
    return (
        widen_count(numerator) * ratio.denominator
        - widen_count(denominator) * ratio.numerator
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]
