"""Predict helpfulness from review, author and business metadata."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_USEFUL
from starlode.operators.classifiers import Hyperparameters, check_model_name
from starlode.operators.evaluation import (
    confusion_counts,
    positive_class_scores,
    roc_auc,
)
from starlode.operators.sampling import SEED, value_for_label, stratified_split
from starlode.plans.categories import FEATURE_CATEGORIES
from starlode.plans.experiment import (
    TEST_SHARE,
    ClassifierExperiment,
    review_metadata,
    standardized_features,
)
from starlode.plans.rule_model import RuleModel, RuleSettings
from starlode.session import run_concurrently, materialize
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_table

SMALL_TEST_SHARE = 0.2


def _run_on_balanced_sample(
    experiment: ClassifierExperiment,
    dataset: Dataset,
    top_categories: int,
    min_useful: int,
    excluded: Sequence[str] = (),
) -> DataFrame:
    metadata_df, vector_col = review_metadata(
        dataset, top_categories, min_useful, excluded
    )
    split = stratified_split(
        materialize(metadata_df), "id", TEST_SHARE, experiment.seed, balanced=True
    )
    return experiment.run(split, standardized_features(split.used, vector_col))


def metadata_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "logistic",
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    excluded: Sequence[str] = (),
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Train the given model on a class-balanced sample of review features and evaluate it on a 25% test split.

    ``excluded`` lists additional features to drop, such as the other vote counts, which readers cast together
    with useful votes. Reports the label distribution, per-class metrics, the confusion matrix and ROC AUC.
    """
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    return _run_on_balanced_sample(
        experiment, Dataset(spark, data_dir), top_categories, min_useful, excluded
    )


def metadata_logistic(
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
    """Predict helpfulness from metadata with L2-regularised logistic regression."""
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    return _run_on_balanced_sample(
        experiment, Dataset(spark, data_dir), top_categories, min_useful
    )


def metadata_forest(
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
    """Predict helpfulness from metadata with a random forest."""
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    return _run_on_balanced_sample(
        experiment, Dataset(spark, data_dir), top_categories, min_useful
    )


def metadata_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "boosted_trees",
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata with gradient-boosted trees."""
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    return _run_on_balanced_sample(
        experiment, Dataset(spark, data_dir), top_categories, min_useful
    )


def metadata_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "kernel_svm",
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata with a support vector machine using an approximate RBF kernel."""
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    return _run_on_balanced_sample(
        experiment, Dataset(spark, data_dir), top_categories, min_useful
    )


def metadata_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "knn",
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata with approximate k-nearest neighbours (k = 5)."""
    experiment = ClassifierExperiment(
        model, tuning, seed, output_folder(spark, output_dir, data_dir)
    )
    return _run_on_balanced_sample(
        experiment, Dataset(spark, data_dir), top_categories, min_useful
    )


def metadata_mlp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Predict helpfulness from metadata with a multilayer perceptron (three hidden layers, 20% test split).

    Reports the training loss per pass in addition to the test metrics.
    """
    experiment = ClassifierExperiment(
        "mlp",
        tuning,
        seed,
        output_folder(spark, output_dir, data_dir),
        ties_are_helpful=True,
    )
    metadata_df, vector_col = review_metadata(
        Dataset(spark, data_dir), top_categories, min_useful
    )
    split = stratified_split(
        materialize(metadata_df), "id", SMALL_TEST_SHARE, seed, balanced=True
    )
    return experiment.run(split, standardized_features(split.used, vector_col))


def class_weighted_classifier(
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
    """Predict helpfulness from all reviews, using balanced class weights instead of undersampling."""
    experiment = ClassifierExperiment(
        model,
        tuning,
        seed,
        output_folder(spark, output_dir, data_dir),
        ties_are_helpful=True,
    )
    metadata_df, vector_col = review_metadata(
        Dataset(spark, data_dir), top_categories, min_useful
    )
    split = stratified_split(materialize(metadata_df), "id", SMALL_TEST_SHARE, seed)
    weight = F.try_divide(
        F.lit(sum(split.class_sizes.values()) / 2), value_for_label(split.class_sizes)
    )
    predictions = experiment.run(
        split,
        standardized_features(split.used, vector_col).withColumn("weight", weight),
    )
    return predictions.select(
        "review_id",
        "label",
        weight.alias("class_weight"),
        "split",
        "probability",
        "prediction",
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = ("logistic", "forest", "boosted_trees", "rules"),
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    tuning: Hyperparameters = Hyperparameters(),
    seed: int = SEED,
) -> DataFrame:
    """Compare models, including the rule-based classifier, on the same balanced sample and 25% test split.

    Saves each model's test predictions.
    """
    for model in models:
        check_model_name(model, also=("rules",))
    folder = output_folder(spark, output_dir, data_dir)
    metadata_df, vector_col = review_metadata(
        Dataset(spark, data_dir), top_categories, min_useful
    )
    split = stratified_split(
        materialize(metadata_df), "id", TEST_SHARE, seed, balanced=True
    )
    input_df = standardized_features(split.used, vector_col)
    sample_size = 2 * min(split.class_sizes.values())

    def evaluate_model(model: str) -> DataFrame:
        if model == "rules":
            rule_model = RuleModel.mine(
                split.rows.filter("split = 'train'"), RuleSettings()
            )
            predictions = rule_model.predict(
                split.rows.filter("split = 'test'")
            ).selectExpr("*", "prediction AS probability")
        else:
            classifier = ClassifierExperiment(model, tuning, seed, folder).fit(
                split, input_df
            )
            predictions = classifier.score(input_df.filter("split = 'test'"))
        predictions = predictions.selectExpr(
            "id AS review_id",
            "label",
            "probability",
            "int(probability > 0.5) AS prediction",
        )
        predictions = write_table(predictions, folder, f"{model}_predictions")
        metrics = positive_class_scores(confusion_counts(predictions))
        auc = F.lit(roc_auc(predictions, "probability").first().auc).cast("double")
        return metrics.selectExpr(
            f"'{model}' AS model", f"{sample_size}L AS sample_rows", "*"
        ).withColumn("auc", auc)

    return reduce(
        DataFrame.union, run_concurrently(spark, evaluate_model, dict.fromkeys(models))
    )
