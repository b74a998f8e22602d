"""The category vocabulary used for one-hot encoding and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import helpful_label
from starlode.functions.lists import filter_known_items, pieces
from starlode.operators.ranking import top
from starlode.session import materialize
from starlode.sources.dataset import Dataset

FEATURE_CATEGORIES = 50
BASKET_CATEGORIES = 100


def categorised_businesses(dataset: Dataset) -> DataFrame:
    """Return the businesses eligible for review analysis: those with a non-null city and categories."""
    return dataset["businesses"].select("business_id", "city", "categories").dropna()


def reviewed_businesses(dataset: Dataset) -> DataFrame:
    """Return categorised businesses that have reviews, with the review count as ``weight``."""
    review_counts = (
        dataset["reviews"].groupBy("business_id").agg(F.expr("count(*) AS weight"))
    )
    return review_counts.join(categorised_businesses(dataset), "business_id")


def rank_categories(weighted_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` entries of ``categories`` by total ``weight``, breaking ties by name."""
    totals = (
        weighted_df.select("weight", pieces("categories").alias("listed"))
        .selectExpr("*", "posexplode(listed) AS (position, category)")
        .selectExpr(
            "category",
            "weight",
            "array_position(listed, category) = position + 1 AS first_mention",
        )
        .groupBy("category")
        .agg(
            F.expr("sum(weight) AS mentions"),
            F.expr("sum(IF(first_mention, weight, 0)) AS reviews"),
            F.expr("count_if(first_mention) AS businesses"),
        )
    )
    return top(totals, [F.desc("mentions"), "category"], top_n).select(
        "rank", *totals.columns
    )


def category_vocabulary(weighted_df: DataFrame, top_n: int) -> list[str]:
    """Return the category names from ``rank_categories`` in rank order."""
    return [
        row.category
        for row in sorted(
            rank_categories(weighted_df, top_n).select("rank", "category").collect()
        )
    ]


def category_baskets(
    dataset: Dataset, top_categories: int, min_useful: int
) -> DataFrame:
    """Convert labelled reviews to baskets of their business's top categories, with ``label`` and ``city``.

    Reviews are pre-aggregated to one row per business and label with a ``weight``, so only counts are shuffled.
    """
    review_counts = (
        dataset["reviews"]
        .filter("useful IS NOT NULL")
        .groupBy("business_id", helpful_label(min_useful))
        .agg(F.expr("count(*) AS weight"))
    )
    weighted_df = materialize(
        review_counts.join(categorised_businesses(dataset), "business_id").drop(
            "business_id"
        )
    )
    items = filter_known_items(
        "categories", category_vocabulary(weighted_df, top_categories)
    )
    return weighted_df.select("label", "city", items.alias("items"), "weight")


def top_review_categories(
    spark: SparkSession, data_dir: str, *, count: int = BASKET_CATEGORIES
) -> DataFrame:
    """Rank business categories by review volume."""
    return rank_categories(reviewed_businesses(Dataset(spark, data_dir)), count)
