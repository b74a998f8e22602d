"""Jobs that build business feature, profile and attribute tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.attributes import (
    PRICE_RANGE,
    get_attribute_value,
    flatten_attributes,
)
from starlode.functions.columns import once
from starlode.functions.hours import WEEKDAYS, daily_minutes, weekly_minutes
from starlode.functions.labels import rating_class
from starlode.functions.lists import first_item, filter_known_items
from starlode.operators.quantiles import QUARTILES, exact_percentiles, quartile_bin
from starlode.plans.activity import with_checkin_count
from starlode.plans.categories import FEATURE_CATEGORIES, category_vocabulary
from starlode.session import materialize, repartition_small_scan
from starlode.sources.dataset import Dataset

DAYS = tuple(day[:3] for day in WEEKDAYS)
BUSINESS_FEATURES = ("stars", "review_count", "is_open", "checkin_count", *DAYS)


def build_business_features(
    dataset: Dataset, top_categories: int
) -> tuple[DataFrame, list[str]]:
    """Return a table of ``BUSINESS_FEATURES`` and top categories, along with the category vocabulary.

    Businesses with a null required field or without parseable hours for every day are dropped.
    """
    base_cols = ["business_id", "stars", "review_count", "is_open"]
    non_null_df = (
        dataset["businesses"].select(*base_cols, "categories", "hours").dropna()
    )
    vocabulary = category_vocabulary(
        non_null_df.selectExpr("categories", "1 AS weight"), top_categories
    )
    minutes = once(daily_minutes("hours", equal_means_all_day=True))
    valid_hours_df = non_null_df.withColumn("minutes", minutes).filter(
        "forall(minutes, day -> day IS NOT NULL)"
    )
    categorised_df = valid_hours_df.withColumn(
        "top_categories", filter_known_items("categories", vocabulary)
    )
    hours_exprs = (
        f"round(minutes[{index}] / 60, 2) AS {day}" for index, day in enumerate(DAYS)
    )
    features_df = with_checkin_count(categorised_df, dataset["checkins"])
    return (
        features_df.selectExpr(
            *base_cols, "checkin_count", "top_categories", *hours_exprs
        ),
        vocabulary,
    )


def build_business_profiles(dataset: Dataset) -> DataFrame:
    """Build the ``business_profile`` table with an additional ``stars`` column."""
    businesses = repartition_small_scan(dataset["businesses"], "business_id").select(
        "business_id",
        "city",
        "stars",
        first_item("categories").alias("main_category"),
        get_attribute_value("attributes", PRICE_RANGE).alias("price_range"),
        weekly_minutes("hours").alias("minutes"),
    )
    profiles = materialize(with_checkin_count(businesses, dataset["checkins"]))
    # Bin hours as integer minutes so that equal totals cannot fall on different sides of a bin boundary.
    quartiles = exact_percentiles(profiles, ["checkin_count", "minutes"], QUARTILES)
    return profiles.select(
        "business_id",
        "city",
        "main_category",
        "price_range",
        "checkin_count",
        F.expr("minutes / 60 / 7 AS open_hours"),
        rating_class(),
        quartile_bin("checkin_count", quartiles["checkin_count"]).alias("checkin_bin"),
        quartile_bin("minutes", quartiles["minutes"]).alias("hours_bin"),
        "stars",
    )


def business_features(
    spark: SparkSession, data_dir: str, *, top_categories: int = FEATURE_CATEGORIES
) -> DataFrame:
    """Return the rating, check-ins, top categories and daily opening hours of businesses open every day."""
    return build_business_features(Dataset(spark, data_dir), top_categories)[0]


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's main category, price range, rating class, and check-in and opening-hours quartiles."""
    return build_business_profiles(Dataset(spark, data_dir)).drop("stars")


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten business attributes, including nested parking options, into (attribute, value) rows."""
    businesses = repartition_small_scan(
        Dataset(spark, data_dir)["businesses"], "business_id"
    )
    return businesses.select(
        "business_id",
        F.inline(flatten_attributes("attributes")).alias("attribute", "value"),
    )
