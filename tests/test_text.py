"""Tests for text jobs on synthetic edge-case inputs, split into many small blocks and Arrow batches."""

import pytest

from starlode.jobs import all_jobs
from starlode.operators import corpus, leading_terms
from starlode.session import create_small_dataframe
from tests.builders import make_review, write_tables
from tests.support import assert_same_rows, run_job_sql

TEXTS = [
    None,
    "",
    "! ? a 🙂",
    "the the",
    "soup",
    "Good soup, GOOD soup; good the soup",
    "Café cafe CAFÉ snake_case 很好 42",
    "very " * 3_000 + "late ending words",
    *["good soup and warm bread today"] * 5,
]


@pytest.mark.parametrize(
    "name",
    [
        "rating_phrase_report",
        "rating_phrase_weights",
        "helpfulness_phrases",
        "tfidf_weights",
        "text_centroid_similarity",
    ],
)
def test_results_are_independent_of_block_size(
    spark, configured, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(corpus, "MAX_BLOCK_TOKENS", 500)
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    variants = [
        {"stars": 5.0, "useful": 3},
        {"stars": 1.0, "useful": 0},
        {"stars": None, "useful": None},
    ]
    reviews = [
        make_review(f"{i} {j}", text=text, **variant)
        for i, text in enumerate(TEXTS)
        for j, variant in enumerate(variants)
    ]
    reviews += [
        make_review("rare", text="quince soup", useful=9),
        make_review("unseen", text="medlar soup", useful=None),
    ]
    data_dir = write_tables(
        tmp_path, reviews=reviews, stop_words=[{"word": "the"}, {"word": "and"}]
    )
    assert_same_rows(all_jobs()[name](spark, data_dir), run_job_sql(name, data_dir))


@pytest.mark.parametrize(
    "repeats", [2, 9], ids=["on no shortlist", "on every shortlist"]
)
def test_get_top_terms_returns_exact_result(spark, configured, monkeypatch, repeats):
    monkeypatch.setattr(leading_terms, "SHORTLIST_FACTOR", 1)
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = [("all", ["common"] * repeats + [f"local{i}"] * 3) for i in range(4)]
    top_terms_df = leading_terms.get_top_terms(
        create_small_dataframe(spark, rows, "kind string, tokens array<string>"),
        [1],
        "kind",
        1,
    )
    assert top_terms_df.collect() == [("all", 1, "common", 4 * repeats, 1)]
