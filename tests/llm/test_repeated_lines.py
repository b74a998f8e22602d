"""Test line deduplication against an in-memory reference implementation, and the line index lifecycle."""

import random
import re
from collections import Counter, defaultdict

from starlode.llm.line_index import LineIndex
from starlode.llm.repeated_lines import (
    remove_frequent_lines,
    drop_repeated_lines,
    hash_lines,
)
from tests.llm.corpora import collect_row_counts, documents, make_edge_case_rows, prose

BOILERPLATE_LINE = "All rights are reserved here"


def _expected_dedup_results(rows):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 20
            or len(doc_ids_by_line[normalize(x)]) < 3
            or max(doc_ids_by_line[normalize(x)]) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_keeps_repeated_lines_only_in_document_with_highest_id(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(prose(rng.randrange(150), 5) for _ in range(5)))
        for doc_id in range(20, 100)
    ]
    rows += make_edge_case_rows() + [
        (1, BOILERPLATE_LINE),
        (2, f"\x0b {BOILERPLATE_LINE.upper()}\r\n\n{BOILERPLATE_LINE}\n"),
        (3, f"{BOILERPLATE_LINE}\n" * 5_000),
        (999, f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
        (4, f"\xa0{BOILERPLATE_LINE}"),
        *[(doc_id, "🙂" * 19 + "\n" + "é" * 20) for doc_id in (5, 6, 7)],
        (8, "É" * 20),
        *[(doc_id, "this line is in two documents only") for doc_id in (9, 9, 10)],
    ]
    cleaned_df = drop_repeated_lines(documents(spark, rows))
    assert collect_row_counts(
        cleaned_df.filter("hash = 'extra'"), "doc_id", "text", "n_lines", "n_dropped"
    ) == _expected_dedup_results(rows)


def test_index_reopens_compacts_and_skips_committed_batches(spark, tmp_path):
    rows = [
        (doc_id, f"{BOILERPLATE_LINE}\n{prose(doc_id, 8)}")
        for doc_id in (5, 6, 7, 1, 9, 2)
    ]

    def add_batch(batch_name, batch_rows):
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2)
        index.add(batch_name, hash_lines(documents(spark, batch_rows)))
        return index

    add_batch("first", rows[:3])
    assert [
        (run.level, run.batches) for run in add_batch("second", rows[3:4]).runs
    ] == [(1, 2)]
    assert sorted(
        spark.read.parquet(path).count()
        for path in add_batch("second", rows).superseded()
    ) == [1, 4]

    (tmp_path / "manifests/000000002.json").write_text('{"cut off')
    add_batch("third", rows[4:5])
    index = add_batch("fourth", rows[5:])
    assert [(run.level, run.batches) for run in index.runs] == [(2, 4)]
    docs_df = documents(spark, rows)
    assert collect_row_counts(
        remove_frequent_lines(docs_df, hash_lines(docs_df), index),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ) == _expected_dedup_results(rows)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_runs_are_merged_without_a_shuffle(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path), min_documents=2, buckets=2)
    for doc_id in (1, 2):
        index.add(
            str(doc_id), hash_lines(documents(spark, [(doc_id, BOILERPLATE_LINE)]))
        )
    index.frequent().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [row.keeper for row in index.frequent().collect()] == [2]

    index.add("3", hash_lines(documents(spark, [(3, BOILERPLATE_LINE)])))
    (compacted_run,) = index.runs
    assert spark.read.parquet(f"{tmp_path}/runs/{compacted_run.name}").drop(
        "hash"
    ).collect() == [(3, 3)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
