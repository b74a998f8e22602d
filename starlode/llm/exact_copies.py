"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-text hashes.

Texts are duplicates if they are identical after removing ASCII whitespace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import quoted
from starlode.llm.tables import (
    KEY,
    key_columns,
    nulls_last,
    select_distinct_by_key,
    stage,
    unpack_row,
    text_or_empty,
)
from starlode.operators.joins import lookup_join

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized_text() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, text_or_empty()
    )


def _filter_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows that match at least one other row on the given columns."""
    duplicate_keys = df.groupBy(*columns).count().filter("count > 1").drop("count")
    return lookup_join(df, duplicate_keys, columns, "left_semi")


def _compute_full_hashes(
    docs: DataFrame, candidates: DataFrame, bitmap_words: int
) -> DataFrame:
    """Compute the SHA-256 of each candidate's normalized text, keyed by ``KEY``.

    The scan is filtered with a fixed-size broadcast bitmap to avoid shuffling text. A false positive (a document
    that maps to the same bit as a candidate) only costs an unnecessary hash.
    """
    key_hash = F.xxhash64(*KEY)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(bitmap_words))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    bitmap = candidates.select(word.alias("word"), bit.alias("bit"))
    bitmap = bitmap.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
    joined = (
        docs.select(*key_columns(), "text")
        .withColumn("word", word)
        .join(F.broadcast(bitmap), "word")
    )
    return joined.filter(F.bit_get("bits", bit) == 1).select(
        *KEY, F.unhex(F.sha2(normalized_text(), 256)).alias("hash")
    )


def _mark_duplicates(
    docs: DataFrame, prefix_length: int, bitmap_words: int
) -> DataFrame:
    """Return all rows without text, adding the group's canonical row and size to those that reached full hashing."""
    passthrough = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    df = docs.select(
        *key_columns(),
        F.octet_length(normalized_text()).alias("length"),
        F.xxhash64(F.substring(normalized_text(), 1, prefix_length)).alias("prefix"),
        (-F.length(text_or_empty())).alias("shortness"),
        nulls_last("doc_id").alias("id_order"),
        passthrough.alias("row"),
    )
    df = stage(df.withColumn("serial", F.monotonically_increasing_id()), "outlines")

    fingerprints = df.select(
        *KEY, "length", "prefix", "shortness", "id_order", "serial", "row.doc_id"
    )
    candidates = stage(
        _filter_duplicates(
            _filter_duplicates(fingerprints, "length"), "length", "prefix"
        ),
        "survivors",
    )
    hashed = stage(
        lookup_join(
            candidates,
            _compute_full_hashes(docs, candidates, bitmap_words).distinct(),
            KEY,
        ),
        "members",
    )

    canonical = F.min(
        F.struct("shortness", "id_order", "row_digest", "serial", "doc_id")
    )
    groups = hashed.groupBy("hash").agg(
        canonical.alias("best"), F.count("*").alias("size")
    )
    return df.join(
        lookup_join(hashed, groups, "hash").select("serial", "best", "size"),
        "serial",
        "left",
    )


def _is_kept() -> Column:
    return F.expr("best IS NULL OR best.serial = serial")


def find_exact_duplicates(
    docs: DataFrame, *, prefix_length: int = 256, bitmap_words: int = 1 << 21
) -> DataFrame:
    """Return all rows without their text, adding ``keep_id``, ``group_size`` and ``kept``.

    Each duplicate group keeps exactly one row: the one whose raw text has the most code points, with ties broken by
    smallest id (nulls last). Null, empty and blank texts are treated as equal, and identical rows count as duplicates.
    ``prefix_length`` and ``bitmap_words`` only affect how many texts are fully hashed, not the result.
    """
    output_columns = {
        "keep_id": F.expr("if(best IS NULL, row.doc_id, best.doc_id)"),
        "group_size": F.coalesce("size", F.lit(1)),
        "kept": _is_kept(),
    }
    return unpack_row(
        _mark_duplicates(docs, prefix_length, bitmap_words), output_columns
    )


def drop_exact_duplicates(
    docs: DataFrame, *, prefix_length: int = 256, bitmap_words: int = 1 << 21
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    marked = _mark_duplicates(
        docs.select("doc_id", "text"), prefix_length, bitmap_words
    )
    return select_distinct_by_key(docs, marked.filter(_is_kept()))
