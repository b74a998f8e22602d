"""Reproducible random samples and train/test splits of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.labels import MIN_USEFUL, helpful_label
from starlode.operators.sampling import (
    SEED,
    balanced_sample,
    fixed_size_sample,
    value_for_label,
    stratified_split,
    ticket,
)
from starlode.operators.statistics import label_shares
from starlode.plans.experiment import TEST_SHARE
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_report, write_table


def _labelled_reviews(spark: SparkSession, data_dir: str, min_useful: int) -> DataFrame:
    return (
        Dataset(spark, data_dir)["reviews"]
        .filter("useful IS NOT NULL")
        .select("*", helpful_label(min_useful))
    )


def balanced_review_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_useful: int = MIN_USEFUL,
    seed: int = SEED,
) -> DataFrame:
    """Flag a class-balanced random sample of reviews by undersampling to the minority class size.

    Saves the sampled reviews in random order and reports their label distribution.
    """
    folder = output_folder(spark, output_dir, data_dir)
    sample = balanced_sample(
        _labelled_reviews(spark, data_dir, min_useful), "review_id", seed
    )
    # Sort with a different seed, because reusing the sampling seed would put the undersampled class first.
    shuffled = (
        sample.filter("kept")
        .drop("class_quota", "kept")
        .orderBy(ticket("review_id", seed + 1))
    )
    write_report(
        label_shares(write_table(shuffled, folder, "balanced_reviews")),
        folder,
        "sample_labels",
    )
    return sample.select("review_id", "label", "class_quota", "kept")


def stratified_review_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    min_useful: int = MIN_USEFUL,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled reviews into training and test sets, stratified by label."""
    split = stratified_split(
        _labelled_reviews(spark, data_dir, min_useful), "review_id", test_share, seed
    )
    class_size = value_for_label(split.class_sizes).cast("bigint")
    return split.rows.select(
        "review_id", "label", class_size.alias("class_size"), "split"
    )


def reviewer_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Flag a fixed-size random sample of users, and save their full profiles."""
    folder = output_folder(spark, output_dir, data_dir)
    users = Dataset(spark, data_dir)["reviewers"]
    sample = fixed_size_sample(users, "user_id", size, seed)
    write_table(
        sample.filter("kept").select(users.columns), folder, "sampled_reviewers"
    )
    return sample.select("user_id", "sample_size", "kept")
