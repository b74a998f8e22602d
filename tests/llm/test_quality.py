"""Test the quadratic discriminant against its formula and text statistics against hand-computed values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlode.llm.quality import STATISTICS, fit_discriminant, text_statistics
from starlode.session import create_small_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, prose


def _make_labels_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values(spark):
    (actual,) = (
        documents(spark, [(1, "BUY!! Now | go go é.")])
        .select(text_statistics())
        .first()
    )
    proportions = np.array([1, 2, 1, 1, 1, 1, 5, 2]) / 16
    assert actual == pytest.approx(
        [*np.arcsin(np.sqrt(proportions)), np.log(65 / 16), np.log(7)]
    )


def test_scores_match_regularized_gaussian_posteriors(spark):
    is_positive = np.arange(300) % 3 > 0
    features = np.random.default_rng(0).normal(
        is_positive[:, None] / 4, 1 + is_positive[:, None] / 3, (300, len(STATISTICS))
    )
    features_df = create_small_dataframe(
        spark,
        list(enumerate(features.tolist())),
        "doc_id long, statistics array<double>",
    )
    noisy_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    labels_df = _make_labels_df(
        spark, [*enumerate(is_positive.astype(int).tolist()), *noisy_labels]
    )
    model = fit_discriminant(features_df, labels_df, pooling=0.2, shrinkage=0.3)

    samples_by_class = [features[~is_positive], features[is_positive]]
    class_covs = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    densities = []
    for samples, covariance in zip(samples_by_class, class_covs):
        covariance = 0.7 * (
            0.8 * covariance + 0.2 * (class_covs[0] + 2 * class_covs[1]) / 3
        ) + 0.3 * np.diag(features.var(axis=0))
        deviations = features - samples.mean(axis=0)
        exponent = (
            np.einsum("ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations)
            / 2
        )
        densities.append(
            (len(samples) + 1) * np.exp(-exponent) / np.sqrt(np.linalg.det(covariance))
        )
    scores = (
        features_df.orderBy("doc_id").select(model.score(F.col("statistics"))).collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        densities[1] / sum(densities), abs=1e-4
    )


@pytest.mark.parametrize(
    ("labels", "constant"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], None)]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels, constant):
    rows = [*make_edge_case_rows(), (1, prose(1)), (2, "BUY!! " * 50)]
    features_df = documents(spark, rows).withColumn("statistics", text_statistics())
    model = fit_discriminant(features_df, _make_labels_df(spark, labels))
    scores = [
        score
        for (score,) in features_df.select(model.score(F.col("statistics"))).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[-2:] == pytest.approx([constant] * 2 if constant else [1, 0])


def test_empty_input_returns_no_scores(spark):
    features_df = documents(spark, []).withColumn("statistics", text_statistics())
    assert (
        features_df.select(
            fit_discriminant(features_df, _make_labels_df(spark, [])).score(
                F.col("statistics")
            )
        ).collect()
        == []
    )
