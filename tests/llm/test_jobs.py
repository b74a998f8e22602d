"""Test the corpus jobs and pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlode.llm import jobs, statements
from starlode.llm.tables import stage
from tests.builders import read_table
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    encode_with_eos,
)
from tests.llm.test_near_copies import brute_force_clusters
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (jobs.exact_copy_report, statements.EXACT_DUPLICATE_REPORT, "documents"),
        (jobs.repeated_line_report, statements.REPEATED_LINE_REPORT, "documents"),
        (jobs.archived_pages, statements.ARCHIVED_PAGES, "pages"),
    ],
    ids=["copies", "lines", "archives"],
)
def test_job_matches_reference_sql(spark, small_dir, job, statement, table):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        result = conn.sql(statement)
        assert_same_rows(
            job(spark, small_dir),
            [dict(zip(result.columns, row)) for row in result.fetchall()],
        )


def test_token_file_index_reports_token_counts_and_checksums(spark, tiny_dir):
    expected_ids = [
        np.array(encode_with_eos(jobs.STORAGE_TOKENIZER, row["text"]), "<u4")
        for row in read_table(tiny_dir, "documents")
    ]
    actual = jobs.token_file_index(spark, tiny_dir).orderBy("doc_id").collect()
    assert [(row.n_tokens, row.ids_crc32) for row in actual] == [
        (len(ids), zlib.crc32(ids)) for ids in expected_ids
    ]


def test_span_report_counts_input_and_removed_bytes_separately(spark, tmp_path):
    # Both synthetic passages have 60 words, but only the first reaches the 400-byte threshold.
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(60)) for prefix in ("éééé", "w")
    )
    cases = [
        (f"<{long_passage}>", "<>", 1),
        (f"[{long_passage}|{long_passage}]", "[|]", 2),
        (long_passage, "", 1),
        (f"<{short_passage}>", f"<{short_passage}>", 0),
        (f"[{short_passage}]", f"[{short_passage}]", 0),
        (prose("clean", 300), prose("clean", 300), 0),
        (None, "", 0),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, (text, cleaned_text, n_spans) in enumerate(cases):
        before = (text or "").encode()
        after = cleaned_text.encode()
        expected.append(
            (
                doc_id,
                len(before),
                len(before) - len(after),
                n_spans,
                sha256(after).hexdigest(),
            )
        )
    report_df = jobs.repeated_span_report(spark, str(tmp_path))
    assert collect_row_counts(
        report_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == Counter(expected)


def test_quality_classifier_recall_on_held_out_labels(spark, small_dir):
    scores_pdf = jobs.quality_scores(spark, small_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.DataFrame(read_table(small_dir, "labels"))
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.95


def test_vector_search_recall_on_sample_embeddings(spark, small_dir):
    embeddings = np.array(
        [row["embedding"] for row in read_table(small_dir, "embeddings")]
    )
    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    neighbours_pdf = jobs.inner_product_neighbours(spark, small_dir).toPandas()
    assert Counter(neighbours_pdf.query_id) == dict.fromkeys(
        range(0, len(embeddings), 20), 20
    )
    assert (
        neighbours_pdf.score >= np.sort(scores)[neighbours_pdf.query_id, -20] - 1e-12
    ).mean() >= 0.9


def _run_stages(spark, docs_df, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = stage(transform(spark, docs_df, data_dir), name)
        docs_df = results[name].withColumns({"row": F.lit(1), "epoch": F.lit("extra")})
    return results


def test_each_pipeline_stage_transforms_corpus(spark, tiny_dir):
    edge_cases_df = documents(spark, [(*row, None) for row in make_edge_case_rows()])
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    *intermediate_dfs, packed_df = _run_stages(spark, docs_df, tiny_dir).values()
    assert all(tuple(df.columns) == corpus_pipeline.COLUMNS for df in intermediate_dfs)
    filtered, trimmed, deduplicated, mixed = (df.collect() for df in intermediate_dfs)

    retained_ids = {row.doc_id for row in filtered}
    assert all(
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_table(tiny_dir, "labels")
    )
    assert len(trimmed) == len(filtered)
    assert sum(row.n_chars or 0 for row in trimmed) < sum(
        len(row.text or "") for row in filtered
    )
    clusters = brute_force_clusters([row[:2] for row in trimmed])
    assert (
        len(trimmed)
        > len(deduplicated)
        == round(sum(1 / size for _, _, size, _ in clusters))
    )
    assert set(mixed) <= set(deduplicated) and Counter(mixed) != Counter(deduplicated)
    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(
            encode_with_eos(jobs.PACKING_TOKENIZER, row.text)
        )
    assert set(
        collect_row_counts(packed_df.groupBy("doc_id").sum("length"), "*")
    ) == set(token_counts.items())


def test_all_stages_handle_empty_corpus(spark, tiny_dir):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0)
    assert all(df.isEmpty() for df in _run_stages(spark, docs_df, tiny_dir).values())
