"""Deduplicate boilerplate lines, such as menus and licence notices, keeping each in only one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.llm.exact_copies import WHITE_SPACE
from starlode.llm.line_index import LineIndex
from starlode.llm.tables import (
    HIGHEST_ID,
    KEY,
    LOWEST_ID,
    key_columns,
    stage,
    unpack_row,
    text_or_empty,
    join_results,
)
from starlode.operators.joins import lookup_join
from starlode.session import scratch_folder

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return ``KEY``, ``number`` and ``hash`` for each normalised line of at least ``min_length`` code points.

    Lines are normalised by trimming ASCII whitespace and lowercasing A to Z.
    """
    lines = docs.select(*key_columns(), "text").select(
        *KEY, F.posexplode(_split_lines()).alias("number", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    is_ascii = F.length("line") == F.octet_length("line")
    normalised = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", _CAPITALS, _CAPITALS.lower())
    )
    return lines.select(*KEY, "number", F.unhex(F.md5(normalised)).alias("hash"))


def remove_frequent_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove the ``lines`` (from ``hash_lines``) that the index marks as frequent and retains in another document."""
    duplicates = lookup_join(lines, index.frequent(), "hash").filter("row_id <> keeper")
    joined = join_results(
        docs,
        stage(
            duplicates.groupBy(*KEY).agg(F.collect_set("number").alias("lost")),
            "lost-lines",
        ),
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), lost), number -> lines[number])"
    )
    output_columns = {
        "text": F.when(F.col("lost").isNull(), F.col("row.text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("lost"), F.lit(0)).cast("long"),
    }
    return unpack_row(
        joined.withColumn("text", F.col("row.text")).withColumn(
            "lines", _split_lines()
        ),
        output_columns,
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Return every row with deduplicated ``text`` and its original (``n_lines``) and ``n_dropped`` line counts.

    A line whose normalised form appears in at least ``min_documents`` documents is kept only in the one with the
    largest id, which retains all its occurrences. The corpus is added to a new index in ``batches`` id ranges, in
    descending order, so later batches can skip lines already resolved. The batch count does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Rows that share an id count as one document,
    as do all rows with a null id, which sorts below every other id.
    """
    lines = stage(hash_lines(docs, min_length), "lines")
    index = LineIndex(
        docs.sparkSession,
        scratch_folder(docs.sparkSession, "line-index"),
        min_documents=min_documents,
    )
    quantiles = lines.agg(
        F.percentile_approx("row_id", [i / batches for i in range(batches)], 100)
    ).first()[0]
    max_id = HIGHEST_ID
    for min_id in sorted({LOWEST_ID, *(quantiles or [])[1:]}, reverse=True):
        index.add(
            f"ids from {min_id}", lines.filter(F.col("row_id").between(min_id, max_id))
        )
        max_id = min_id - 1
    return remove_frequent_lines(docs, lines, index)
