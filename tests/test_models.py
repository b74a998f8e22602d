"""Tests for the helpfulness classifiers, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from starlode.operators.classifiers import (
    TrainingSet,
    fit_classifier,
    fit_logistic_model,
)
from starlode.operators.neighbours import approximate_neighbours
from starlode.operators.sampling import stratified_split
from starlode.operators.tfidf import (
    VocabularySettings,
    Vectorizer,
    fit_vocabulary,
    tokenize_text,
)
from starlode.plans import metadata_models, text_models
from starlode.plans.experiment import review_metadata, standardized_features
from starlode.plans.rule_model import rule_classifier
from starlode.session import materialize, create_small_dataframe
from starlode.sources.dataset import Dataset
from tests import brute_force
from tests.builders import make_points_df, read_table, write_tables
from tests.support import read_csv, run_job_sql


def _check_predictions(
    result, output_dir, min_auc, test_share=0.25, balanced=True, scored=("test",)
):
    used_rows = result[result.split != "unused"]
    for label, rows in used_rows.groupby("label"):
        assert len(rows) == (
            result.label.value_counts().min()
            if balanced
            else (result.label == label).sum()
        )
        assert abs((rows.split == "test").sum() - test_share * len(rows)) < 1
    assert result.review_id.is_unique
    assert (result.probability.notna() == result.split.isin(scored)).all()
    test_rows = result[result.split == "test"]
    assert test_rows.probability.between(0, 1).all()
    assert (test_rows.prediction == (test_rows.probability > 0.5)).all()
    auc = brute_force.auc(test_rows.label, test_rows.probability)
    assert auc >= min_auc

    reported_auc = {
        row["split"]: float(row["auc"])
        for row in read_csv(output_dir / "reports/roc_auc.csv")
    }
    assert set(reported_auc) == set(scored)
    assert reported_auc["test"] == pytest.approx(auc)
    metrics = next(
        row
        for row in read_csv(output_dir / "reports/class_scores.csv")
        if row["split"] == "test"
    )
    assert float(metrics["accuracy"]) == pytest.approx(
        (test_rows.label == test_rows.prediction).mean()
    )


@pytest.mark.parametrize(
    ("job", "min_auc", "scored"),
    [
        (metadata_models.metadata_logistic, 0.8, ["test"]),
        (metadata_models.metadata_forest, 0.8, ["test"]),
        (metadata_models.metadata_boosted_trees, 0.8, ["test"]),
        (metadata_models.metadata_kernel_svm, 0.78, ["test"]),
        (metadata_models.metadata_knn, 0.62, ["test"]),
        (text_models.text_linear_svm, 0.65, ["test"]),
        (text_models.sparse_hybrid_classifier, 0.8, ["test"]),
        (text_models.text_only_classifier, 0.65, ["train", "test"]),
        (text_models.embedding_only_classifier, 0.7, ["train", "test"]),
    ],
)
def test_classifier_meets_min_auc_on_test_set(
    spark, small_dir, tmp_path, job, min_auc, scored
):
    _check_predictions(
        job(spark, small_dir, str(tmp_path)).toPandas(),
        tmp_path,
        min_auc,
        scored=scored,
    )


def test_approximate_knn_has_high_recall(spark, data_root):
    metadata_df, vector = review_metadata(Dataset(spark, data_root / "sf0.1"), 50, 2)
    split = stratified_split(materialize(metadata_df), "id", 0.25, balanced=True)
    features_df = standardized_features(split.used, vector).withColumn(
        "vector", vector_to_array("features")
    )
    test_df, train_df = (
        materialize(features_df.where(f"split = '{name}'").select("id", "vector"))
        for name in ("test", "train")
    )
    distances = (
        approximate_neighbours(test_df, train_df, 5)
        .orderBy("id", "rank")
        .limit(5 * 500)
        .toPandas()
        .distance
    )
    queries, points = (
        np.stack(df.toPandas().vector)
        for df in (test_df.orderBy("id").limit(500), train_df)
    )
    assert (
        distances
        <= np.sort(brute_force.distances(queries, points))[:, 4].repeat(5) + 1e-9
    ).mean() >= 0.9


def test_mlp_training_loss_decreases(spark, small_dir, tmp_path):
    result = metadata_models.metadata_mlp(spark, small_dir, str(tmp_path)).toPandas()
    _check_predictions(result, tmp_path, 0.78, test_share=0.2)
    losses = [
        float(row["loss"]) for row in read_csv(tmp_path / "reports/training_loss.csv")
    ]
    assert losses[-1] < 0.75 * losses[0]


def test_class_weights_maintain_recall_for_both_classes(spark, small_dir, tmp_path):
    result = metadata_models.class_weighted_classifier(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    _check_predictions(result, tmp_path, 0.8, test_share=0.2, balanced=False)
    assert result.groupby("label").class_weight.sum().tolist() == pytest.approx(
        [len(result) / 2] * 2
    )
    test_rows = result[result.split == "test"]
    assert (test_rows.label == test_rows.prediction).groupby(
        test_rows.label
    ).mean().min() > 0.65


def test_text_centroids_use_training_rows_only(spark, small_dir, tmp_path):
    result = text_models.text_hybrid_classifier(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    _check_predictions(result, tmp_path, 0.78)
    used_rows = result[result.split != "unused"].set_index("review_id")
    assert result.sim_helpful.count() == len(used_rows)
    assert (
        len(read_csv(tmp_path / "text_similarities_train.csv"))
        == (used_rows.split == "train").sum()
    )

    reviews = [
        row
        for row in read_table(small_dir, "reviews")
        if row["review_id"] in used_rows.index
    ]
    masked_reviews = [
        row if used_rows.split[row["review_id"]] == "train" else row | {"useful": None}
        for row in reviews
    ]
    data_dir = write_tables(
        tmp_path / "blinded",
        reviews=masked_reviews,
        stop_words=read_table(small_dir, "stop_words"),
    )
    expected = (
        pd.DataFrame(run_job_sql("text_centroid_similarity", data_dir))
        .set_index("review_id")
        .loc[used_rows.index]
    )
    for name in ("sim_helpful", "sim_unhelpful"):
        assert used_rows[name].to_numpy() == pytest.approx(expected[name].to_numpy())


def test_embedding_centroids_use_training_rows_only(spark, small_dir, tmp_path):
    result = text_models.embedding_hybrid_classifier(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    _check_predictions(result, tmp_path, 0.75, balanced=False)
    unit_vectors = {
        row["review_id"]: row["unit"]
        for row in run_job_sql("usable_vectors", small_dir)
    }
    vectors = np.array([unit_vectors[review_id] for review_id in result.review_id])
    centroid = vectors[(result.split == "train") & (result.label == 1)].mean(axis=0)
    assert result.sim_helpful.to_numpy() == pytest.approx(
        vectors @ centroid / np.linalg.norm(centroid)
    )
    for split, rows in result.groupby("split"):
        assert len(read_csv(tmp_path / f"embedding_similarities_{split}.csv")) == len(
            rows
        )


def test_models_are_compared_on_same_test_set(spark, small_dir):
    metrics = {
        row.model: row
        for row in metadata_models.model_comparison(spark, small_dir).collect()
    }
    assert (
        len(
            {
                (row.tp + row.fn, row.fp + row.tn, row.sample_rows)
                for row in metrics.values()
            }
        )
        == 1
    )
    rule_metrics = metrics.pop("rules")
    assert rule_metrics.auc == pytest.approx(
        (rule_metrics.recall + rule_metrics.tn / (rule_metrics.tn + rule_metrics.fp))
        / 2
    )
    assert rule_metrics.coverage == (rule_metrics.tp + rule_metrics.fp) / (
        rule_metrics.tp + rule_metrics.fp + rule_metrics.fn + rule_metrics.tn
    )
    assert set(metrics) == {"logistic", "forest", "boosted_trees"}
    assert min(row.auc for row in metrics.values()) >= 0.8


def test_rule_classifier_positives_equal_rule_matches(spark, small_dir, tmp_path):
    result = rule_classifier(spark, small_dir, str(tmp_path)).toPandas()
    matched_ids = {row["review_id"] for row in run_job_sql("rule_matches", small_dir)}
    assert set(result[result.prediction == 1].review_id) == matched_ids
    minority_count = result.label.value_counts().min()
    assert result.groupby("label").in_sample.sum().tolist() == [
        minority_count,
        minority_count,
    ]
    assert [
        int(row["actual"]) for row in read_csv(tmp_path / "reports/rule_scores.csv")
    ][:2] == [minority_count, minority_count]
    assert len(read_csv(tmp_path / "helpful_rules.csv")) == len(
        run_job_sql("helpful_rule_mining", small_dir)
    )


def test_unknown_model_raises_before_reading_data(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown model 'tree'"):
        metadata_models.model_comparison(spark, str(tmp_path), models=["rules", "tree"])
    with pytest.raises(ValueError, match="Unknown model 'rules'"):
        text_models.text_only_classifier(spark, str(tmp_path), model="rules")


def _make_training_df(spark, matrix):
    label = F.expr("int(vector[0] + vector[1] * vector[2] > 0.5) AS label")
    return make_points_df(spark, matrix).select(
        "id", array_to_vector(F.col("vector")).alias("features"), label
    )


def test_logistic_regression_minimises_l2_regularised_log_loss(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 3)) * [1, 5, 0.1]
    labels = matrix[:, 0] + matrix[:, 1] * matrix[:, 2] > 0.5
    model = fit_logistic_model(
        TrainingSet(
            _make_training_df(spark, matrix),
            dict(enumerate(np.bincount(labels).tolist())),
        )
    )
    weights = model.coefficients.toArray()
    errors = 1 / (1 + np.exp(-matrix @ weights - model.intercept)) - labels
    assert [*(errors @ matrix + weights), errors.sum()] == pytest.approx(
        [0] * 4, abs=0.01
    )


def test_single_class_training_set_predicts_base_rate(spark):
    train_df = _make_training_df(spark, np.ones((3, 3)))
    scored_df = fit_classifier("kernel_svm", TrainingSet(train_df, {0: 0, 1: 3})).score(
        train_df
    )
    assert {row.probability for row in scored_df.collect()} == {1.0}


def test_tfidf_vectors_match_manual_calculation(spark):
    documents_df = tokenize_text(
        create_small_dataframe(
            spark, [("Good food",), ("the good place",), (None,)], "text string"
        ),
        ["the"],
    )
    vectorizer = Vectorizer.of(
        fit_vocabulary(documents_df, 3, VocabularySettings(max_n=1))
    )
    first_vector, _, null_text_vector = (
        row[0]
        for row in vectorizer.transform(documents_df)
        .select(vector_to_array("features"))
        .collect()
    )
    weights = np.array([np.log(4 / 2) + 1, np.log(4 / 3) + 1, 0])
    assert vectorizer.terms == ["food", "good", "place"]
    assert (first_vector, null_text_vector) == (
        pytest.approx(weights / np.linalg.norm(weights)),
        [0, 0, 0],
    )
