"""Data profiling of the raw tables: null counts, class balance, thresholds, outliers and univariate feature scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.columns import numeric_columns
from starlode.functions.labels import MIN_USEFUL, helpful_label
from starlode.functions.text import word_count
from starlode.operators.evaluation import roc_auc
from starlode.operators.quantiles import (
    approximate_percentiles,
    binarize,
    flag_distribution,
    exact_percentiles,
)
from starlode.operators.statistics import (
    OUTLIER_Z,
    f_scores,
    group_moments,
    label_shares,
    unpivot_features,
    count_missing_values,
    add_outlier_scores,
)
from starlode.session import materialize, create_small_dataframe, repartition_small_scan
from starlode.sources.dataset import Dataset
from starlode.sources.schemas import ENTITIES
from starlode.sources.sinks import output_folder, write_table

BINARIZATIONS = {"median": 0.5, "p80": 0.8}


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the five raw tables, to assess the impact of dropping incomplete rows."""
    data = Dataset(spark, data_dir)
    null_counts = (
        count_missing_values(data[name]).selectExpr(f"'{name}' AS entity", "*")
        for name in ENTITIES
    )
    return reduce(DataFrame.union, null_counts)


def helpfulness_class_balance(
    spark: SparkSession, data_dir: str, *, min_useful: int = MIN_USEFUL
) -> DataFrame:
    """Count helpful and unhelpful reviews, and compute balanced class weights."""
    labels = Dataset(spark, data_dir)["reviews"].select(helpful_label(min_useful))
    return label_shares(labels).withColumnRenamed("rows", "reviews")


def reviewer_binarization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unchanged: Sequence[str] = (),
) -> DataFrame:
    """Binarize the numeric profile columns at the median and the 80th percentile, and return the flag counts.

    Saves every user's flags for each method; the ``unchanged`` columns keep their values.
    """
    folder = output_folder(spark, output_dir, data_dir)
    users = Dataset(spark, data_dir)["reviewers"]
    percentiles = exact_percentiles(
        users, numeric_columns(users, unchanged), list(BINARIZATIONS.values())
    )
    distributions = []
    for index, method in enumerate(BINARIZATIONS):
        thresholds = {column: values[index] for column, values in percentiles.items()}
        distributions.append(
            flag_distribution(users, thresholds).selectExpr(
                f"'{method}' AS method", "*"
            )
        )
        write_table(binarize(users, thresholds), folder, f"reviewer_flags_{method}")
    return reduce(DataFrame.union, distributions)


def approx_reviewer_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 80),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of all numeric profile columns in a single pass."""
    users = Dataset(spark, data_dir)["reviewers"]
    return approximate_percentiles(users, numeric_columns(users), percents, rank_error)


def reviewer_outliers(
    spark: SparkSession, data_dir: str, *, outlier_z: float = OUTLIER_Z
) -> DataFrame:
    """Flag users who are z-score outliers in any numeric profile column."""
    users = Dataset(spark, data_dir)["reviewers"]
    scored_users = add_outlier_scores(users, numeric_columns(users), outlier_z)
    return scored_users.select("user_id", "max_abs_z", "outlier_columns", "is_outlier")


def _unpivot_review_features(
    reviews: DataFrame, group_column: str, features: Sequence[str]
) -> DataFrame:
    valid_reviews = repartition_small_scan(
        reviews.dropna(subset=[group_column]), "review_id"
    )
    return unpivot_features(
        valid_reviews.withColumn("word_count", word_count("text")),
        features,
        [group_column],
    )


def _fill_missing_features(
    scores: DataFrame, features: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each feature missing from ``scores``."""
    all_features = create_small_dataframe(
        scores.sparkSession, [(name,) for name in features], "feature string"
    )
    return all_features.join(scores, "feature", "left").fillna(0, list(count_columns))


def star_group_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well vote counts and text length separate the star ratings, using the cluster F-score."""
    features = ["useful", "funny", "cool", "word_count"]
    feature_values = _unpivot_review_features(
        Dataset(spark, data_dir)["reviews"], "stars", features
    )
    scores = f_scores(materialize(group_moments(feature_values, "stars"))).drop(
        "overall_mean"
    )
    return _fill_missing_features(scores, features, ["group_count"])


def feature_roc_auc(
    spark: SparkSession, data_dir: str, *, min_useful: int = MIN_USEFUL
) -> DataFrame:
    """Compute each feature's exact ROC AUC for helpfulness, to set baselines and detect target leakage."""
    features = ["stars", "funny", "cool", "word_count"]
    reviews = Dataset(spark, data_dir)["reviews"].select("*", helpful_label(min_useful))
    scores = roc_auc(
        _unpivot_review_features(reviews, "label", features), "value", ["feature"]
    )
    return _fill_missing_features(scores, features, ["positives", "negatives"])
