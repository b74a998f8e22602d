"""Analysis of the features that distinguish high-rated from low-rated businesses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import rating_category
from starlode.operators.itemsets import frequent_itemsets, with_support
from starlode.operators.quantiles import QUARTILE_BINS
from starlode.operators.ranking import rank_all, top, top_per_group
from starlode.operators.sequences import frequent_subsequences
from starlode.operators.statistics import (
    class_counts,
    gain_ratios,
    required_sample_size,
)
from starlode.plans.businesses import build_business_profiles
from starlode.session import materialize, create_small_dataframe
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_report

RATING_FEATURES = ("main_category", "price_range", "city", "hours_bin", "checkin_bin")
SEQUENCE_STEPS = ("main_category", "price_range", "checkin_bin", "hours_bin")
ORDERED_LEVELS = {
    "price_range": ("1", "2", "3", "4"),
    "hours_bin": QUARTILE_BINS,
    "checkin_bin": QUARTILE_BINS,
}
CLASS_NAMES = ("low", "medium", "high")

MISSING_VALUE = "0"
STANDARD_ERROR = 0.03
MIN_SEQUENCE_COUNT = 5
REPORTED_RANKS = 10


def _value_counts(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    profiles = build_business_profiles(Dataset(spark, data_dir)).fillna(MISSING_VALUE)
    return class_counts(profiles, features, "rating_class", len(CLASS_NAMES))


def _supported_values(
    spark: SparkSession, data_dir: str, features: Sequence[str], standard_error: float
) -> DataFrame:
    return _value_counts(spark, data_dir, features).filter(
        F.col("total") >= required_sample_size(standard_error)
    )


def _class_shares(counts: DataFrame) -> DataFrame:
    probability_exprs = (
        f"counts[{index}] / total AS p_{name}" for index, name in enumerate(CLASS_NAMES)
    )
    return counts.selectExpr("feature", "value", *probability_exprs)


def rating_probability_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    standard_error: float = STANDARD_ERROR,
) -> DataFrame:
    """Rank feature values by the conditional probability of each rating class.

    Includes only values that meet the sample size required for ``standard_error``. Writes a report of the
    top ten values per feature and class.
    """
    folder = output_folder(spark, output_dir, data_dir)
    probabilities = (
        _supported_values(spark, data_dir, RATING_FEATURES, standard_error)
        .selectExpr(
            "feature",
            "value",
            "posexplode(counts) AS (rating_class, businesses)",
            "total",
        )
        .selectExpr("*", "businesses / total AS probability")
    )
    ranked = materialize(
        rank_all(
            probabilities, ["feature", "rating_class"], [F.desc("probability"), "value"]
        )
    )
    top_values = ranked.filter(F.col("rank") <= REPORTED_RANKS).orderBy(
        "feature", "rating_class", "rank"
    )
    write_report(top_values, folder, "likeliest_values")
    return ranked


def rating_probability_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 7,
    standard_error: float = STANDARD_ERROR,
) -> DataFrame:
    """Return the categories and cities with the highest and lowest probability of a high rating."""
    class_probs = _class_shares(
        _supported_values(spark, data_dir, ["main_category", "city"], standard_error)
    )
    bottom_values, top_values = (
        top_per_group(
            class_probs, ["feature"], [order("p_high"), order("value")], count
        ).withColumn("side", F.lit(side))
        for side, order in (("bottom", F.asc), ("top", F.desc))
    )
    return bottom_values.union(top_values).select(
        "feature", "side", "rank", *class_probs.columns[1:]
    )


def rating_probability_ordered(
    spark: SparkSession, data_dir: str, *, standard_error: float = STANDARD_ERROR
) -> DataFrame:
    """Return rating class probabilities per price, opening-hours and check-in level, or nulls for rare levels."""
    class_probs = _class_shares(
        _supported_values(spark, data_dir, list(ORDERED_LEVELS), standard_error)
    )
    levels = create_small_dataframe(
        spark,
        [
            (feature, pos, value)
            for feature, values in ORDERED_LEVELS.items()
            for pos, value in enumerate(values, 1)
        ],
        "feature string, position int, value string",
    )
    return levels.join(class_probs, ["feature", "value"], "left").select(
        *levels.columns, *class_probs.columns[2:]
    )


def rating_gain_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank business features by information gain ratio for the rating class, and report the class distribution."""
    folder = output_folder(spark, output_dir, data_dir)
    counts = materialize(_value_counts(spark, data_dir, RATING_FEATURES))
    class_distribution = (
        counts.filter(F.col("feature") == RATING_FEATURES[0])
        .selectExpr("posexplode(counts) AS (rating_class, count)", "total")
        .groupBy("rating_class")
        .agg(
            F.expr("sum(count) AS businesses"),
            F.expr("sum(count) / sum(total) AS share"),
        )
    )
    write_report(class_distribution.orderBy("rating_class"), folder, "rating_classes")
    order_by = [F.round("gain_ratio", 9).desc(), "feature"]
    return top(gain_ratios(counts, len(CLASS_NAMES)), order_by, len(RATING_FEATURES))


def _mine_sequences(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str],
    min_count: int,
    lengths: range,
) -> DataFrame:
    profiles = (
        build_business_profiles(Dataset(spark, data_dir))
        .select("*", rating_category())
        .filter("rating IS NOT NULL")
    )
    patterns = frequent_subsequences(profiles, steps, ["rating"], min_count, lengths)
    return patterns.withColumnRenamed("rows", "businesses")


def rating_sequence_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    steps: Sequence[str] = SEQUENCE_STEPS,
    min_count: int = MIN_SEQUENCE_COUNT,
    min_length: int = 3,
    max_length: int = 4,
) -> DataFrame:
    """Mine frequent category, price, check-in and hours sequences for high-rated and low-rated businesses.

    Writes a report of the ten most frequent patterns per rating.
    """
    folder = output_folder(spark, output_dir, data_dir)
    patterns = _mine_sequences(
        spark, data_dir, steps, min_count, range(min_length, max_length + 1)
    )
    ranked = materialize(
        rank_all(patterns, ["rating"], [F.desc("businesses"), "pattern"])
    )
    top_patterns = ranked.filter(F.col("rank") <= REPORTED_RANKS).orderBy(
        "rating", "rank"
    )
    write_report(top_patterns, folder, "leading_sequences")
    return ranked


def rating_sequence_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = REPORTED_RANKS,
    steps: Sequence[str] = SEQUENCE_STEPS,
    min_count: int = MIN_SEQUENCE_COUNT,
    min_length: int = 3,
    max_length: int = 4,
) -> DataFrame:
    """Return the most frequent sequences among high-rated businesses, with their high-rated and low-rated counts."""
    pattern_counts = (
        _mine_sequences(
            spark, data_dir, steps, min_count, range(min_length, max_length + 1)
        )
        .groupBy("pattern")
        .agg(
            *(
                F.expr(f"sum(IF(rating = '{rating}', businesses, 0)) AS {rating}_count")
                for rating in ("high", "low")
            )
        )
        .filter("high_count > 0")
    )
    return top(pattern_counts, [F.desc("high_count"), "pattern"], count).select(
        "rank", *pattern_counts.columns
    )


def attribute_combination_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.001, min_size: int = 5
) -> DataFrame:
    """Mine frequent itemsets over category, price, check-ins, hours, city and rating class."""
    items_sql = ", ".join(
        f"concat('{name}=', {name})" for name in (*RATING_FEATURES, "rating_class")
    )
    profiles = build_business_profiles(Dataset(spark, data_dir)).fillna(MISSING_VALUE)
    baskets = profiles.selectExpr(f"sort_array(array({items_sql})) AS items")
    itemsets = frequent_itemsets(baskets, min_support, min_size=min_size)
    return with_support(itemsets).withColumnRenamed("baskets", "businesses")
