"""Predict review helpfulness from text, using TF-IDF features or sentence embeddings.

Every job reports the label distribution, per-class metrics, confusion matrix and ROC AUC for the splits it scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_USEFUL, helpful_label
from starlode.functions.vectors import assemble
from starlode.operators.classifiers import Hyperparameters
from starlode.operators.corpus import Corpus
from starlode.operators.sampling import SEED, Split, stratified_split
from starlode.operators.scaling import centroid_cosines, concatenate, normalize
from starlode.operators.tfidf import (
    VocabularySettings,
    Vectorizer,
    fit_vocabulary,
    tokenize_text,
)
from starlode.plans.categories import FEATURE_CATEGORIES
from starlode.plans.embeddings import DIMENSIONS, review_vectors
from starlode.plans.experiment import (
    SIMILARITIES,
    TEST_SHARE,
    ClassifierExperiment,
    review_metadata,
    standardized_features,
)
from starlode.plans.features import USER_VOTES, VOTES
from starlode.plans.phrases import CENTROID_NGRAMS
from starlode.session import materialize, repartition_small_scan
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_csv


def _labelled_reviews(data: Dataset, min_useful: int) -> DataFrame:
    reviews = data["reviews"].filter("useful IS NOT NULL")
    return reviews.select(
        F.col("review_id").alias("id"), helpful_label(min_useful), "text"
    )


def _unit_vectors(data: Dataset, dimensions: int) -> DataFrame:
    return normalize(review_vectors(data, dimensions)).selectExpr(
        "review_id AS id", "vector"
    )


def _with_tfidf_features(
    split: Split, texts: DataFrame, data: Dataset, pruning: VocabularySettings
) -> DataFrame:
    """Replace ``text`` in the split's used rows with TF-IDF ``features`` fitted on the training set."""
    documents = materialize(tokenize_text(texts, data.stop_words()))
    vocabulary = fit_vocabulary(
        documents.filter("split = 'train'"), sum(split.train_sizes.values()), pruning
    )
    return Vectorizer.of(vocabulary).transform(documents)


def _run_tfidf_experiment(
    experiment: ClassifierExperiment,
    data: Dataset,
    pruning: VocabularySettings,
    min_useful: int,
) -> DataFrame:
    split = stratified_split(
        _labelled_reviews(data, min_useful),
        "id",
        TEST_SHARE,
        experiment.seed,
        balanced=True,
    )
    return experiment.run(
        split,
        _with_tfidf_features(
            split, repartition_small_scan(split.used, "id"), data, pruning
        ),
    )


def _with_text(df: DataFrame, data: Dataset) -> DataFrame:
    return repartition_small_scan(
        data["reviews"].selectExpr("review_id AS id", "text"), "id"
    ).join(df, "id")


def _write_similarities(df: DataFrame, split: str, prefix: str) -> None:
    similarities = df.filter(F.col("split") == split).selectExpr(
        "id AS review_id", *SIMILARITIES, "label"
    )
    write_csv(similarities, f"{prefix}_similarities_{split}.csv")


def text_only_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "forest",
    pruning: VocabularySettings = VocabularySettings(),
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from TF-IDF features only, also scoring the training set to detect overfitting.

    The vocabulary and IDF weights are fitted on the training set only.
    """
    experiment = ClassifierExperiment(
        model,
        tuning,
        seed,
        output_folder(spark, output_dir, data_dir),
        scored=("train", "test"),
    )
    return _run_tfidf_experiment(
        experiment, Dataset(spark, data_dir), pruning, min_useful
    )


def text_linear_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pruning: VocabularySettings = VocabularySettings(),
    min_useful: int = MIN_USEFUL,
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from TF-IDF features using a linear SVM with probability estimates."""
    experiment = ClassifierExperiment(
        "linear_svm",
        Hyperparameters(),
        seed,
        output_folder(spark, output_dir, data_dir),
    )
    return _run_tfidf_experiment(
        experiment, Dataset(spark, data_dir), pruning, min_useful
    )


def text_hybrid_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "forest",
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata and the text's similarity to each class centroid of the training set.

    Writes the training set's similarities and labels as CSV.
    """
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    experiment = ClassifierExperiment(model, tuning, seed, folder)
    metadata, vector = review_metadata(data, top_categories, min_useful)
    split = stratified_split(
        materialize(metadata), "id", TEST_SHARE, seed, balanced=True
    )

    masked_labels = split.used.selectExpr(
        "id", "IF(split = 'train', label, NULL) AS label"
    )
    documents = tokenize_text(_with_text(masked_labels, data), data.stop_words())
    similarities = Corpus(documents, CENTROID_NGRAMS).similarities()
    enriched = materialize(split.used.join(similarities.drop("label"), "id"))
    _write_similarities(enriched, "train", f"{folder}/text")
    features = standardized_features(enriched, F.concat(vector, assemble(SIMILARITIES)))
    return experiment.run(split, features, shown=SIMILARITIES)


def sparse_hybrid_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "logistic",
    pruning: VocabularySettings = VocabularySettings(),
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata combined with the TF-IDF vector, using one feature per term."""
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    data = Dataset(spark, data_dir)
    metadata, vector = review_metadata(data, top_categories, min_useful)
    split = stratified_split(
        materialize(metadata), "id", TEST_SHARE, seed, balanced=True
    )
    tfidf = _with_tfidf_features(
        split, _with_text(split.used, data), data, pruning
    ).withColumnRenamed("features", "terms")
    features = standardized_features(tfidf, vector).withColumnRenamed(
        "features", "metadata"
    )
    return experiment.run(split, concatenate(features, "metadata", "terms"))


def embedding_only_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "forest",
    dimensions: int = DIMENSIONS,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from sentence embeddings only, also scoring the training set to detect overfitting."""
    experiment = ClassifierExperiment(
        model,
        tuning,
        seed,
        output_folder(spark, output_dir, data_dir),
        scored=("train", "test"),
    )
    data = Dataset(spark, data_dir)
    labelled_embeddings = _unit_vectors(data, dimensions).join(
        _labelled_reviews(data, min_useful).drop("text"), "id"
    )
    split = stratified_split(
        materialize(labelled_embeddings), "id", TEST_SHARE, seed, balanced=True
    )
    return experiment.run(split, standardized_features(split.used, F.col("vector")))


def embedding_hybrid_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "logistic",
    top_categories: int = FEATURE_CATEGORIES,
    dimensions: int = DIMENSIONS,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata (excluding votes) and the embedding's cosine similarity to each class centroid.

    No class balancing is applied. Writes similarities and labels to separate training and test CSVs.
    """
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    experiment = ClassifierExperiment(model, tuning, seed, folder)
    metadata, vector = review_metadata(
        data, top_categories, min_useful, excluded=(*VOTES, *USER_VOTES)
    )
    split = stratified_split(
        materialize(_unit_vectors(data, dimensions).join(metadata, "id")),
        "id",
        TEST_SHARE,
        seed,
    )
    enriched = split.used.withColumns(
        centroid_cosines(split.rows.filter("split = 'train'"))
    )
    for split_name in ("train", "test"):
        _write_similarities(enriched, split_name, f"{folder}/embedding")
    features = standardized_features(enriched, F.concat(vector, assemble(SIMILARITIES)))
    return experiment.run(split, features, shown=SIMILARITIES)
