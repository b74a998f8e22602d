"""Frequent itemsets and association rules over categories and user traits, by helpfulness label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_MEAN_USEFUL, MIN_USEFUL
from starlode.functions.lists import joined
from starlode.operators.itemsets import (
    frequent_itemsets,
    support_difference,
    with_support,
)
from starlode.operators.rules import association_rules
from starlode.plans.categories import BASKET_CATEGORIES, category_baskets
from starlode.plans.traits import TRAIT_PERCENTILE, USER_TRAITS, trait_baskets
from starlode.session import materialize
from starlode.sources.dataset import Dataset
from starlode.sources.pattern_files import write_patterns, write_patterns_by_label
from starlode.sources.sinks import output_folder

CATEGORY_SUPPORT = 0.05
TRAIT_SUPPORT = 0.1
RARE_SUPPORT = 0.01
MIN_SIZE = 3
MIN_CITY_SIZE = 4
MAX_SIZE = 6


def format_itemsets(patterns: DataFrame) -> DataFrame:
    """Format the itemset, antecedent and consequent columns as sorted, comma-separated strings."""
    itemset_columns = {"itemset", "antecedent", "consequent"}.intersection(
        patterns.columns
    )
    return patterns.withColumns({name: joined(name) for name in itemset_columns})


def mine_itemsets_by_label(
    baskets: DataFrame, min_support: float, min_size: int = 1
) -> DataFrame:
    return frequent_itemsets(
        baskets, min_support, ["label"], min_size=min_size, max_size=MAX_SIZE
    )


def mine_rules_by_label(
    baskets: DataFrame, min_support: float, min_antecedent: int
) -> DataFrame:
    itemsets = materialize(mine_itemsets_by_label(baskets, min_support))
    return association_rules(itemsets, ["label"], min_antecedent=min_antecedent)


def save_itemsets(itemsets: DataFrame, prefix: str) -> DataFrame:
    """Write one CSV per label, largest itemsets first, and return the materialized itemsets."""
    itemsets = materialize(itemsets)
    write_patterns_by_label(
        with_support(itemsets), prefix, [F.desc("size"), F.desc("support"), "itemset"]
    )
    return itemsets


def save_rules(rules: DataFrame, prefix: str) -> DataFrame:
    """Write one CSV per label, highest lift first, and return the materialized rules."""
    rules = materialize(rules)
    write_patterns_by_label(rules, prefix, [F.desc("lift"), "antecedent", "consequent"])
    return rules


def category_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = CATEGORY_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Mine frequent category itemsets for helpful and unhelpful reviews, and write one CSV per label."""
    prefix = f"{output_folder(spark, output_dir, data_dir)}/category_itemsets"
    baskets = category_baskets(Dataset(spark, data_dir), top_categories, min_useful)
    return format_itemsets(
        with_support(
            save_itemsets(
                mine_itemsets_by_label(baskets, min_support, min_size), prefix
            )
        )
    )


def category_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = CATEGORY_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Mine association rules between categories for each label, and write one CSV per label.

    ``min_size`` is the minimum number of items in an antecedent.
    """
    prefix = f"{output_folder(spark, output_dir, data_dir)}/category_rules"
    baskets = category_baskets(Dataset(spark, data_dir), top_categories, min_useful)
    return format_itemsets(
        save_rules(mine_rules_by_label(baskets, min_support, min_size), prefix)
    )


def constrained_category_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("Bars", "Sushi Bars"),
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = RARE_SUPPORT,
    min_size: int = 2,
) -> DataFrame:
    """Mine frequent category itemsets in which at least one item exactly matches a keyword."""
    baskets = category_baskets(Dataset(spark, data_dir), top_categories, min_useful)
    itemsets = frequent_itemsets(
        baskets,
        min_support,
        ["label"],
        min_size=min_size,
        max_size=MAX_SIZE,
        containing_any=keywords,
    )
    return format_itemsets(with_support(itemsets))


def user_trait_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_mean_useful: float = MIN_MEAN_USEFUL,
    trait_percentile: float = TRAIT_PERCENTILE,
    min_support: float = TRAIT_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Mine frequent itemsets of top-quintile traits for helpful and unhelpful users, and write one CSV per label."""
    folder = output_folder(spark, output_dir, data_dir)
    prefix = f"{folder}/user_itemsets"
    baskets = trait_baskets(
        Dataset(spark, data_dir), USER_TRAITS, min_mean_useful, trait_percentile, folder
    )
    return format_itemsets(
        with_support(
            save_itemsets(
                mine_itemsets_by_label(baskets, min_support, min_size), prefix
            )
        )
    )


def user_trait_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_mean_useful: float = MIN_MEAN_USEFUL,
    trait_percentile: float = TRAIT_PERCENTILE,
    min_support: float = TRAIT_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Mine association rules between top-quintile user traits, and write one CSV per label."""
    folder = output_folder(spark, output_dir, data_dir)
    prefix = f"{folder}/user_rules"
    baskets = trait_baskets(
        Dataset(spark, data_dir), USER_TRAITS, min_mean_useful, trait_percentile, folder
    )
    return format_itemsets(
        save_rules(mine_rules_by_label(baskets, min_support, min_size), prefix)
    )


def _mine_and_save_city_itemsets(
    baskets: DataFrame, folder: str, min_support: float, min_size: int
) -> DataFrame:
    itemsets = frequent_itemsets(
        baskets, min_support, ["city", "label"], min_size=min_size
    )
    return save_itemsets(itemsets, f"{folder}/city_itemsets")


def city_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = CATEGORY_SUPPORT,
    min_size: int = MIN_CITY_SIZE,
) -> DataFrame:
    """Mine frequent category itemsets by city and label, with no maximum size, and write one CSV per label."""
    folder = output_folder(spark, output_dir, data_dir)
    baskets = category_baskets(Dataset(spark, data_dir), top_categories, min_useful)
    return format_itemsets(
        with_support(
            _mine_and_save_city_itemsets(baskets, folder, min_support, min_size)
        )
    )


def city_itemset_difference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = CATEGORY_SUPPORT,
    min_size: int = MIN_CITY_SIZE,
) -> DataFrame:
    """Compare category itemset support between helpful and unhelpful reviews in each city.

    Support below ``min_support`` is reported as 0. Writes each label's itemsets and the differences as CSV.
    """
    folder = output_folder(spark, output_dir, data_dir)
    baskets = category_baskets(Dataset(spark, data_dir), top_categories, min_useful)
    differences = support_difference(
        _mine_and_save_city_itemsets(baskets, folder, min_support, min_size), ["city"]
    )
    sorted_differences = differences.orderBy(
        F.abs("support_diff").desc(), "city", "itemset"
    )
    write_patterns(sorted_differences, f"{folder}/city_itemset_differences.csv")
    return format_itemsets(differences)
