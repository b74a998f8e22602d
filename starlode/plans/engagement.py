"""User engagement metrics and monthly review trends by city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_USEFUL, helpful_label
from starlode.functions.lists import filter_known_items
from starlode.functions.times import month_of
from starlode.operators.joins import lookup_join
from starlode.plans.activity import tip_counts
from starlode.plans.categories import FEATURE_CATEGORIES, categorised_businesses
from starlode.plans.features import get_category_vocabulary
from starlode.sources.dataset import Dataset


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's review and tip counts, rating statistics, distinct businesses and activity over time."""
    dataset = Dataset(spark, data_dir)
    reviews = dataset["reviews"]
    rating_stats = reviews.groupBy("user_id").agg(
        F.expr("count(*) AS reviews"),
        F.expr("avg(stars) AS avg_stars"),
        F.expr("var_samp(stars) AS star_variance"),
        F.expr("count(DISTINCT business_id) AS unique_businesses"),
    )
    activity_stats = (
        reviews.groupBy("user_id", month_of("date").alias("month"))
        .count()
        .groupBy("user_id")
        .agg(
            F.expr("bigint(size(collect_set(left(month, 4)))) AS active_years"),
            F.expr("count(month) AS active_months"),
            F.expr("stddev_samp(IF(month IS NULL, NULL, count)) AS month_std"),
        )
    )
    engagement = rating_stats.join(activity_stats, "user_id").join(
        tip_counts(dataset, ["user_id"]), "user_id", "left"
    )
    return engagement.fillna({"tip_count": 0})


def category_shares(dataset: Dataset, vocabulary: Sequence[str]) -> DataFrame:
    """Count ``reviews`` per user and vocabulary category, with their ``share`` of the user's total."""
    categories = filter_known_items("categories", vocabulary)
    # Append a null category to every review so that the null group holds the user's total.
    return (
        lookup_join(
            dataset["reviews"],
            categorised_businesses(dataset).withColumn("listed", categories),
            "business_id",
        )
        .selectExpr("user_id", "explode(array_append(listed, NULL)) AS category")
        .groupBy("user_id", "category")
        .agg(F.expr("count(*) AS reviews"))
        .withColumn(
            "share",
            F.col("reviews") / F.max("reviews").over(Window.partitionBy("user_id")),
        )
        .filter("category IS NOT NULL")
    )


def user_category_engagement(
    spark: SparkSession, data_dir: str, *, top_categories: int = FEATURE_CATEGORIES
) -> DataFrame:
    """Compute each user's category preferences as the share of their reviews in each top category."""
    dataset = Dataset(spark, data_dir)
    return category_shares(dataset, get_category_vocabulary(dataset, top_categories))


def city_monthly_trend(
    spark: SparkSession, data_dir: str, *, min_useful: int = MIN_USEFUL
) -> DataFrame:
    """Aggregate review volume, distinct reviewers, average stars and helpfulness per city and month."""
    dataset = Dataset(spark, data_dir)
    month = month_of("date").alias("month")
    reviews = dataset["reviews"].select(
        "business_id", "user_id", "stars", helpful_label(min_useful), month
    )
    cities = dataset["businesses"].select("business_id", "city").dropna()
    month_index = F.expr("int(left(month, 4)) * 12 + int(right(month, 2))")
    prev_month_window = (
        Window.partitionBy("city").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        lookup_join(reviews.filter("month IS NOT NULL"), cities, "business_id")
        .groupBy("city", "month")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("count(DISTINCT user_id) AS reviewers"),
            F.expr("avg(stars) AS avg_stars"),
            F.expr("avg(label) AS helpful_share"),
        )
        .withColumn(
            "review_change",
            F.col("reviews")
            - F.coalesce(F.sum("reviews").over(prev_month_window), F.lit(0)),
        )
    )
