"""Helpfulness model persistence and batch scoring of unlabelled reviews."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_USEFUL
from starlode.functions.vectors import assemble, one_hot
from starlode.operators.classifiers import Hyperparameters, with_probability
from starlode.operators.sampling import SEED, stratified_split
from starlode.operators.scaling import Moments, moments
from starlode.plans.categories import FEATURE_CATEGORIES
from starlode.plans.experiment import TEST_SHARE, ClassifierExperiment
from starlode.plans.features import (
    features_except,
    build_review_features,
    get_category_vocabulary,
    save_review_features,
    build_unlabelled_review_features,
)
from starlode.session import materialize
from starlode.sources import files
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_table

SAVABLE_MODELS = ("logistic", "forest", "boosted_trees", "mlp")


def _with_input_vector(df: DataFrame, manifest: dict) -> DataFrame:
    category_flags = one_hot("top_categories", manifest["vocabulary"])
    return df.withColumn(
        "vector", F.concat(assemble(manifest["inputs"]), category_flags)
    )


def _with_scaled_features(df: DataFrame, manifest: dict) -> DataFrame:
    z_scores = Moments.from_json(manifest["scaling"]).z_scores()
    return (
        _with_input_vector(df, manifest)
        .withColumn("features", array_to_vector(z_scores))
        .drop("vector")
    )


def load_model(
    spark: SparkSession, model_dir: str
) -> tuple[list[str], Callable[[DataFrame], DataFrame]]:
    """Return a saved model's category vocabulary and a function that adds ``probability`` to review features."""
    manifest = json.loads(
        files.read_text_file(spark, f"{model_dir}/model.json") or "null"
    )
    if manifest is None:
        raise FileNotFoundError(
            f"{model_dir} holds no finished model. Run train_helpfulness_model first."
        )
    if not manifest["fitted"]:
        return manifest["vocabulary"], lambda df: df.withColumn(
            "probability", F.lit(None).cast("double")
        )
    model = PipelineModel.load(f"{model_dir}/classifier")
    return manifest["vocabulary"], lambda df: with_probability(
        model, _with_scaled_features(df, manifest)
    ).drop("features")


def train_helpfulness_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "logistic",
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier on a balanced sample of review metadata features, and save it in the output folder.

    The model is saved with its category vocabulary and scaling statistics. Returns every review's split
    assignment and the test set predictions, and reports the test metrics.
    """
    if model not in SAVABLE_MODELS:
        raise ValueError(
            f"The model {model!r} cannot be saved. Choose from {', '.join(SAVABLE_MODELS)}."
        )
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    vocabulary = get_category_vocabulary(data, top_categories)
    inputs = features_except("useful")
    features = build_review_features(data, vocabulary, min_useful).selectExpr(
        "review_id AS id", "label", "top_categories", *inputs
    )
    split = stratified_split(
        materialize(features), "id", TEST_SHARE, seed, balanced=True
    )

    manifest = {"model": model, "inputs": inputs, "vocabulary": vocabulary}
    scaling_stats = moments(
        _with_input_vector(split.rows.filter("split = 'train'"), manifest)
    )
    manifest["scaling"] = (
        scaling_stats or Moments.of_nothing(len(inputs) + len(vocabulary))
    ).as_json()
    experiment = ClassifierExperiment(model, tuning, seed, folder)
    examples = _with_scaled_features(split.used, manifest)
    classifier = experiment.fit(split, examples)

    # Truncate the manifest first and write it last, so a partially saved model is never loaded.
    files.write_text_file(spark, f"{folder}/model.json")
    if classifier.model:
        PipelineModel([classifier.model]).write().overwrite().save(
            f"{folder}/classifier"
        )
    files.write_text_file(
        spark,
        f"{folder}/model.json",
        json.dumps({**manifest, "fitted": classifier.model is not None}),
    )
    return experiment.report(
        experiment.predict(classifier, split, examples), classifier.losses
    )


def score_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, model_dir: str
) -> DataFrame:
    """Use a saved model to score unlabelled reviews with complete features, and write them to ``new_scores``."""
    vocabulary, score_fn = load_model(spark, model_dir)
    scored_reviews = score_fn(
        build_unlabelled_review_features(Dataset(spark, data_dir), vocabulary)
    )
    predictions = scored_reviews.selectExpr(
        "review_id", "probability", "int(probability > 0.5) AS prediction"
    )
    return write_table(
        predictions, output_folder(spark, output_dir, data_dir), "new_scores"
    )


def unlabelled_review_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "logistic",
    seed: int = SEED,
) -> DataFrame:
    """Save the review features, train and save a model on them, then reload it to score the unlabelled reviews.

    Unlabelled reviews have ``split`` set to 'new', or 'incomplete' if required fields besides ``useful`` are missing.
    """
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    save_review_features(data, f"{folder}/features")
    labelled = train_helpfulness_model(
        spark, f"{folder}/features", f"{folder}/model", model=model, seed=seed
    )
    new_scores = score_new_reviews(
        spark, data_dir, folder, model_dir=f"{folder}/model"
    ).selectExpr("*", "'new' AS split")
    unlabelled = (
        data["reviews"]
        .filter("useful IS NULL")
        .select("review_id")
        .join(new_scores, "review_id", "left")
    )
    return labelled.unionByName(
        unlabelled.fillna({"split": "incomplete"}), allowMissingColumns=True
    )
