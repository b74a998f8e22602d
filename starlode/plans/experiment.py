"""Shared steps for helpfulness classifiers: feature preparation, splitting, training, prediction and reporting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.vectors import assemble, one_hot
from starlode.operators.classifiers import (
    Classifier,
    TrainingSet,
    Hyperparameters,
    check_model_name,
    fit_classifier,
)
from starlode.operators.evaluation import (
    classification_report,
    confusion_counts,
    roc_auc,
)
from starlode.operators.sampling import Split
from starlode.operators.scaling import standardize
from starlode.operators.statistics import label_shares
from starlode.plans.features import (
    features_except,
    build_review_features,
    get_category_vocabulary,
)
from starlode.session import create_small_dataframe
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import write_reports, write_table

TEST_SHARE = 0.25
SIMILARITIES = ("sim_helpful", "sim_unhelpful")


def review_metadata(
    dataset: Dataset, top_categories: int, min_useful: int, excluded: Sequence[str] = ()
) -> tuple[DataFrame, Column]:
    """Return review features keyed by ``id`` and a vector column of numeric features followed by one-hot categories.

    ``useful`` is always excluded to prevent target leakage, since the label is derived from it.
    """
    vocabulary = get_category_vocabulary(dataset, top_categories)
    input_cols = features_except("useful", *excluded)
    df = build_review_features(dataset, vocabulary, min_useful).selectExpr(
        "review_id AS id", "label", "top_categories", *input_cols
    )
    return df, F.concat(assemble(input_cols), one_hot("top_categories", vocabulary))


def standardized_features(df: DataFrame, vector_col: Column) -> DataFrame:
    """Add a ``features`` column: the vector standardised with the training split's mean and standard deviation."""
    df = df.withColumn("vector", vector_col)
    scaled_df = standardize(df, df.filter("split = 'train'"))
    return scaled_df.withColumn("features", array_to_vector(F.col("vector"))).drop(
        "vector"
    )


@dataclass(frozen=True)
class ClassifierExperiment:
    """An experiment that fits one model on the training split only and evaluates it on the ``scored`` splits.

    Predicts label 1 when the probability is above 0.5, or at least 0.5 if ``ties_are_helpful`` is set.
    """

    model: str
    tuning: Hyperparameters
    seed: int
    folder: str
    scored: Sequence[str] = ("test",)
    ties_are_helpful: bool = False

    def __post_init__(self) -> None:
        check_model_name(self.model)

    def run(
        self, split: Split, input_df: DataFrame, shown: Sequence[str] = ()
    ) -> DataFrame:
        """Fit, predict and report. ``input_df`` is ``split.used`` with ``features`` and the ``shown`` columns."""
        classifier = self.fit(split, input_df)
        return self.report(
            self.predict(classifier, split, input_df, shown), classifier.losses
        )

    def fit(self, split: Split, input_df: DataFrame) -> Classifier:
        training_set = TrainingSet(
            input_df.filter("split = 'train'"),
            split.train_sizes,
            self.seed,
            self.tuning,
        )
        return fit_classifier(self.model, training_set)

    def predict(
        self,
        classifier: Classifier,
        split: Split,
        input_df: DataFrame,
        shown: Sequence[str] = (),
    ) -> DataFrame:
        """Return every row in ``split`` with its probability and prediction, both null for unscored rows."""
        base_cols = ["id", "label", "split"]
        is_scored = F.col("split").isin(*self.scored)
        return (
            classifier.score(
                input_df.filter(is_scored).select(*base_cols, *shown, "features")
            )
            .select(*base_cols, *shown, "probability")
            .unionByName(
                input_df.filter(~is_scored).select(*base_cols, *shown),
                allowMissingColumns=True,
            )
            .unionByName(
                split.rows.filter("split = 'unused'").select(*base_cols),
                allowMissingColumns=True,
            )
            .selectExpr(
                "*",
                f"int(probability {'>=' if self.ties_are_helpful else '>'} 0.5) AS prediction",
            )
            .withColumnRenamed("id", "review_id")
        )

    def report(self, predictions: DataFrame, losses: Sequence[float]) -> DataFrame:
        """Write the ``predictions`` table, generate evaluation reports from it and return the saved table."""
        spark, predictions = predictions.sparkSession, write_table(
            predictions, self.folder, "predictions"
        )
        scored_df = predictions.filter("prediction IS NOT NULL")
        confusion_df = confusion_counts(scored_df, ["split"])
        report_builders = {
            "review_labels": lambda: label_shares(predictions),
            "sample_labels": lambda: label_shares(
                predictions.filter("split <> 'unused'")
            ),
            "class_scores": lambda: classification_report(
                confusion_df, ["split"]
            ).orderBy("split", "scope"),
            "roc_auc": lambda: roc_auc(scored_df, "probability", ["split"]).orderBy(
                "split"
            ),
        }
        if losses:
            report_builders["training_loss"] = lambda: create_small_dataframe(
                spark, list(enumerate(losses)), "pass int, loss double"
            )
        write_reports(spark, self.folder, report_builders)
        return predictions
