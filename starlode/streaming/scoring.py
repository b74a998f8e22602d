"""Streaming helpfulness scoring for incoming reviews."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlode.functions.labels import MIN_USEFUL, helpful_label
from starlode.functions.times import parse_time, parse_utc_datetime
from starlode.operators.classifiers import (
    TrainingSet,
    fit_logistic_model,
    with_probability,
)
from starlode.operators.sampling import LABELS
from starlode.operators.tfidf import (
    VocabularySettings,
    Vectorizer,
    fit_vocabulary,
    tokenize_text,
)
from starlode.session import materialize, repartition_small_scan
from starlode.sources import files
from starlode.sources.dataset import Dataset, read_file
from starlode.sources.sinks import run_stage, write_table
from starlode.streaming.runner import FILES_PER_BATCH, catch_up, stream_folder

TRAIN_BEFORE = "2021-01-01"
SCORE_SCHEMA = "review_id string, label int, trained boolean, probability double"


def _fit_and_save(
    train_df: DataFrame, dataset: Dataset, pruning: VocabularySettings, model_dir: str
) -> None:
    """Fit the vocabulary and logistic regression model, and save them with the stop words for scoring."""
    texts = repartition_small_scan(
        train_df.selectExpr("review_id AS id", "label", "text"), "id"
    )
    documents = materialize(tokenize_text(texts, dataset.stop_words()))
    label_counts = dict(documents.groupBy("label").count().collect())
    vocabulary = write_table(
        fit_vocabulary(documents, sum(label_counts.values()), pruning),
        model_dir,
        "vocabulary",
    )
    if len(label_counts) < len(LABELS):
        # Add one empty document per label so that the model falls back to a smoothed base rate.
        empty_docs = dataset.spark.range(len(LABELS)).selectExpr(
            "string(id)", "int(id)", "array()"
        )
        documents, label_counts = documents.union(empty_docs), {
            label: label_counts.get(label, 0) + 1 for label in LABELS
        }
    model = fit_logistic_model(
        TrainingSet(Vectorizer.of(vocabulary).transform(documents), label_counts)
    )
    model.write().overwrite().save(f"{model_dir}/classifier")
    write_table(dataset["stop_words"], model_dir, "stop_words")


def _load_scorer(
    spark: SparkSession, model_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Load the saved model and return a scoring function that replaces ``text`` with ``probability``."""
    stop_words = Dataset(spark, model_dir).stop_words()
    vectorizer = Vectorizer.of(spark.read.parquet(f"{model_dir}/vocabulary.parquet"))
    model = LogisticRegressionModel.load(f"{model_dir}/classifier")
    return lambda df: with_probability(
        model, vectorizer.transform(tokenize_text(df, stop_words))
    ).drop("features")


def stream_helpfulness_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_BEFORE,
    pruning: VocabularySettings = VocabularySettings(),
    min_useful: int = MIN_USEFUL,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict each review's probability of being helpful from its text alone and append it to a score table.

    The first run fits and saves a TF-IDF model on the labelled reviews written before ``train_before``.
    Every run uses the saved model, so scores stay comparable across restarts. Each micro-batch
    overwrites its own partition directory, so replays do not create duplicates.
    """
    settings = {
        "train_before": train_before,
        "min_useful": min_useful,
        **asdict(pruning),
    }
    folder = stream_folder(
        spark, output_dir, data_dir, "helpfulness_scores", **settings
    )
    dataset = Dataset(spark, data_dir)
    model_dir = f"{folder}/model"
    score_dir = f"{folder}/scores.parquet"

    def prepare_reviews(reviews: DataFrame) -> DataFrame:
        is_training_row = F.isnotnull("useful") & (
            parse_time("date") < F.lit(parse_utc_datetime(train_before))
        )
        training_flag = F.coalesce(is_training_row, F.lit(False)).alias("trained")
        return reviews.select(
            "review_id", helpful_label(min_useful), training_flag, "text"
        )

    train_df = prepare_reviews(dataset["reviews"]).filter("trained")
    run_stage(
        spark,
        model_dir,
        settings,
        lambda: _fit_and_save(train_df, dataset, pruning, model_dir),
    )
    score = _load_scorer(spark, model_dir)

    def score_batch(reviews: DataFrame, batch_id: int) -> None:
        score(repartition_small_scan(reviews, "review_id")).write.parquet(
            f"{score_dir}/batch={batch_id}", mode="overwrite"
        )

    files.make_folder(spark, score_dir)
    catch_up(
        prepare_reviews(
            dataset.stream("reviews", files_per_batch)
        ).writeStream.foreachBatch(score_batch),
        folder,
    )
    return read_file(spark, score_dir, StructType.fromDDL(SCORE_SCHEMA))
