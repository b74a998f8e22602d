"""Helpers for lists that are exported as delimited strings: categories, friends, elite years and check-ins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.columns import ColumnOrName, as_column, string_array_literal
from starlode.functions.times import is_valid_since

SEPARATOR = ", "

# The source exports usually write the year 2020 as the two list entries "20,20".
_BROKEN_2020 = r"(?U)(?<=\A|,)\s*20\s*,\s*20\s*(?=,|\z)"
_YEAR_ENTRY = r"(?U)(?<=\A|,)\s*([0-9]{4})\s*(?=,|\z)"


def pieces(text: ColumnOrName) -> Column:
    """Split a string on ``SEPARATOR`` without trimming the items."""
    return F.split(text, SEPARATOR)


def first_item(text: ColumnOrName) -> Column:
    return F.substring_index(text, SEPARATOR, 1)


def joined(items: ColumnOrName) -> Column:
    return F.array_join(items, SEPARATOR)


def count_items(text: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Count the items in a delimited string. Return 0 for null and empty strings."""
    text = as_column(text)
    return (
        F.when(text != "", F.size(F.split(text, separator))).otherwise(0).cast("bigint")
    )


def filter_known_items(text: ColumnOrName, vocabulary: Iterable[str]) -> Column:
    """Return the sorted, distinct items that appear in the vocabulary."""
    return F.array_intersect(string_array_literal(sorted(vocabulary)), pieces(text))


def elite_year_count(text: ColumnOrName) -> Column:
    """Count the distinct four-digit years in a comma-separated list."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), _BROKEN_2020, "2020")
    return F.size(
        F.array_distinct(F.regexp_extract_all(normalized, F.lit(_YEAR_ENTRY)))
    ).cast("bigint")


def parse_checkins_since(text: ColumnOrName, start: str) -> Column:
    """Return the valid check-in timestamps at or after ``start``, in input order. The result is never null."""
    return F.filter(
        pieces(F.coalesce(text, F.lit(""))),
        lambda checkin: is_valid_since(checkin, start),
    )
