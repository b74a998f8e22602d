"""Operations on itemsets represented as sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.columns import ColumnOrName, quoted

_SET_LITERAL = r"(?s)\A\s*(?:frozenset\(\s*)?\{(.*)\}\s*\)?\s*\z"
_EMPTY_SET_LITERAL = r"\A\s*(?:frozen)?set\(\s*\)\s*\z"
_BYTE_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x"


def subset_masks(items: str) -> Column:
    """Return the bitmasks of all non-empty subsets. Callers must limit the size of the set."""
    return F.expr(f"sequence(1, shiftleft(1, greatest(size({quoted(items)}), 1)) - 1)")


def filter_by_mask(items: str, mask: str, *, keep: bool = True) -> Column:
    """Return the items whose bit is set in the mask (or unset, if ``keep=False``), preserving order."""
    return F.expr(
        f"filter({quoted(items)}, (member, bit) -> bit_get({quoted(mask)}, bit) = {int(keep)})"
    )


def contains_all(items: ColumnOrName, required_items: ColumnOrName) -> Column:
    return F.size(F.array_except(required_items, items)) == 0


def jaccard_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return 1 - F.size(F.array_intersect(left, right)) / F.size(
        F.array_union(left, right)
    )


def set_literal(items: ColumnOrName) -> Column:
    """Format a set as a Python literal that notebooks can evaluate, such as ``frozenset({"A", "B"})``."""
    return F.regexp_replace(F.to_json(items), r"(?s)\A\[(.*)\]\z", "frozenset({$1})")


def parse_set_literal(literal: ColumnOrName) -> Column:
    """Parse a literal like ``frozenset({'B', 'A'})`` or ``{'B', 'A'}`` into a sorted array, or null if malformed."""
    normalized = F.regexp_replace(literal, _EMPTY_SET_LITERAL, "{}")
    json_array = F.regexp_replace(
        F.regexp_replace(normalized, _SET_LITERAL, "[$1]"), _BYTE_ESCAPE, r"$1\\u00"
    )
    return F.sort_array(F.array_distinct(F.from_json(json_array, "array<string>")))
