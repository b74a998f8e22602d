"""Test exact deduplication against an in-memory reference that groups rows by normalised text."""

import re
from collections import Counter, defaultdict

import pytest

from starlode.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import collect_row_counts, documents, make_edge_case_rows, prose

ROWS = [
    *make_edge_case_rows(),
    *[(doc_id, "the same") for doc_id in range(100, 140)],
    (1, "a b"),
    (2, "a\x0b\x0c\rb"),
    (3, "\ta  b"),
    (4, "a\xa0b"),
    (5, "A b"),
    (6, prose(1, 200) + "x"),
    (7, prose(1, 200) + "y"),
    (None, "the same"),
]


def _expected_dedup_results():
    groups, results = defaultdict(list), []
    for doc_id, text in ROWS:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for rows in groups.values():
        rows.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        results += [
            (row, rows[0][0], len(rows), not rank) for rank, row in enumerate(rows)
        ]
    return results


@pytest.mark.parametrize("options", [{}, {"prefix_length": 1, "bitmap_words": 1}])
def test_assigns_each_row_to_its_duplicate_group(spark, options):
    actual = collect_row_counts(
        find_exact_duplicates(documents(spark, ROWS), **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "hash",
    )
    assert actual == Counter(
        (row[0], *result, "extra") for row, *result in _expected_dedup_results()
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        row for row, _, _, is_kept in _expected_dedup_results() if is_kept
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
