"""Test temperature mixing weights against their formulas and sampled token counts against their budgets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlode.llm.mixing import MixtureConfig, mix_sources
from tests.llm.corpora import collect_row_counts, documents, make_edge_case_rows, prose

SOURCE_SIZES = {"big": 800, "middle": 170, None: 30}
WORDS_PER_DOC = 10


def _make_corpus_df(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark,
        [
            (doc_id, prose(doc_id, WORDS_PER_DOC), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def _split_by_source(sampled):
    sampled = sampled.toPandas().fillna({"source": "none"})
    return sampled, [
        sampled[sampled.source == (source or "none")] for source in SOURCE_SIZES
    ]


def test_mixture_meets_target_entropy_and_source_budgets(spark):
    config = MixtureConfig(target_entropy=0.8, max_epochs=10, block_tokens=200)
    sampled_pdf, source_pdfs = _split_by_source(
        mix_sources(_make_corpus_df(spark), config)
    )
    weights = np.array([source_pdf.weight.iloc[0] for source_pdf in source_pdfs])
    sizes = np.array(list(SOURCE_SIZES.values()))

    assert weights.sum() == pytest.approx(1)
    assert 0.8 <= -(weights @ np.log(weights)) / np.log(3) < 0.80001
    exponents = np.log(weights[1:] / weights[0]) / np.log(sizes[1:] / sizes[0])
    assert exponents[0] == pytest.approx(exponents[1])
    for source_pdf, token_budget, size in zip(
        source_pdfs, (weights * sizes.sum() * WORDS_PER_DOC).round(), sizes
    ):
        assert token_budget - WORDS_PER_DOC < source_pdf.n_tokens.sum() <= token_budget
        assert (source_pdf.groupby("epoch").doc_id.nunique().iloc[:-1] == size).all()
    assert not sampled_pdf.duplicated(["doc_id", "epoch"]).any()
    assert (
        sampled_pdf[sampled_pdf.position < 0.5].source == "big"
    ).mean() == pytest.approx(weights[0], abs=0.15)

    rerun_df = mix_sources(_make_corpus_df(spark).repartition(3), config)
    assert set(collect_row_counts(rerun_df, "doc_id", "epoch")) == set(
        zip(sampled_pdf.doc_id, sampled_pdf.epoch)
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, source_pdfs = _split_by_source(
        mix_sources(
            _make_corpus_df(spark),
            MixtureConfig(target_entropy=1, max_epochs=2.5),
            tokens=F.lit(7),
        )
    )
    assert len(source_pdfs[-1]) == 2.5 * SOURCE_SIZES[None]


def test_single_source_samples_each_non_blank_row_once(spark):
    sampled_df = mix_sources(documents(spark, make_edge_case_rows()))
    non_blank_df = documents(
        spark, [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    )
    assert collect_row_counts(
        sampled_df, "doc_id", "text", "row", "epoch"
    ) == collect_row_counts(non_blank_df, "doc_id", "text", "row", F.lit(0))


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="more than 4.0 epochs"):
        mix_sources(_make_corpus_df(spark), MixtureConfig(budget=40_001))


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).collect() == []
