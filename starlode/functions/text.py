"""Word counts, tokenization and n-grams for free text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.columns import ColumnOrName, quoted

_WORD = r"\P{IsWhite_Space}+"
_TOKEN = r"[\p{L}\p{N}_]{2,}"


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by Unicode whitespace. Return null for null text."""
    return F.regexp_count(text, F.lit(_WORD)).cast("bigint")


def tokens(text: str, stop_words: Iterable[str] = ()) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, excluding stop words.

    Null text yields an empty array.
    """
    tokens_sql = (
        f"regexp_extract_all(lower(coalesce({quoted(text)}, '')), r'{_TOKEN}', 0)"
    )
    # Stop words with non-word characters never match a token and are skipped, so the list needs no escaping.
    stop_words_sql = ", ".join(
        f"'{word}'" for word in stop_words if re.fullmatch(r"\w+", word)
    )
    return F.expr(
        f"filter({tokens_sql}, token -> token NOT IN ({stop_words_sql}))"
        if stop_words_sql
        else tokens_sql
    )


def ngrams(words: str, sizes: Iterable[int]) -> Column:
    """Return all word n-grams of the given sizes as space-separated strings."""
    words = quoted(words)

    def build_ngram_sql(size: int) -> str:
        if size == 1:
            return words
        prefix_sql = ", ".join(
            f"{words}[start + {offset}], ' '" for offset in range(size - 1)
        )
        last_words_sql = f"slice({words}, {size}, size({words}))"
        return f"transform({last_words_sql}, (ending, start) -> concat({prefix_sql}, ending))"

    return F.expr(f"concat({', '.join(map(build_ngram_sql, sizes))})")
