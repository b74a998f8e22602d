"""Operations on dense vectors represented as arrays of doubles."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.columns import (
    ColumnOrName,
    as_column,
    quoted,
    string_array_literal,
)


def constant(values: Iterable[float]) -> Column:
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def assemble(columns: Iterable[str]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


def one_hot(items: ColumnOrName, vocabulary: Iterable[str]) -> Column:
    """Encode the items as one 0/1 indicator per vocabulary entry, in vocabulary order."""
    return F.transform(
        string_array_literal(vocabulary),
        lambda entry: F.array_contains(items, entry).cast("double"),
    )


def is_finite_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` elements, all finite.

    A null element makes the NaN check evaluate to null, so such a vector never passes.
    """
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return (
        (F.size(vector) == dimensions)
        & is_bounded
        & ~F.array_contains(vector, F.expr("float('NaN')"))
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: str) -> Column:
    return F.expr(
        f"sqrt(aggregate({quoted(vector)}, 0D, (total, x) -> total + double(x) * x))"
    )


def divided(vector: ColumnOrName, magnitude: ColumnOrName) -> Column:
    """Normalize a vector by the given magnitude. A zero vector is returned unchanged."""
    magnitude = as_column(magnitude)
    return F.when(
        magnitude > 0, F.transform(vector, lambda value: value / magnitude)
    ).otherwise(as_column(vector))
