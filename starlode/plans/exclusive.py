"""Class-exclusive patterns: itemsets with the largest support difference between helpful and unhelpful."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from starlode.functions.labels import LABEL_NAMES, MIN_MEAN_USEFUL, MIN_USEFUL
from starlode.functions.lists import joined
from starlode.operators.itemsets import support_difference
from starlode.operators.ranking import rank_extremes
from starlode.operators.rules import join_matching_antecedents
from starlode.operators.sampling import value_for_label
from starlode.plans.categories import BASKET_CATEGORIES, category_baskets
from starlode.plans.patterns import (
    CATEGORY_SUPPORT,
    MIN_SIZE,
    TRAIT_SUPPORT,
    mine_itemsets_by_label,
    format_itemsets,
)
from starlode.plans.traits import CONTRAST_TRAITS, TRAIT_PERCENTILE, trait_baskets
from starlode.session import run_concurrently, materialize
from starlode.sources.dataset import Dataset
from starlode.sources.pattern_files import read_patterns, write_patterns
from starlode.sources.sinks import output_folder

TASK_SUPPORTS = {"category": CATEGORY_SUPPORT, "user": TRAIT_SUPPORT}
SIDES = tuple(LABEL_NAMES.values())
PATTERNS_PER_SIDE = 50
BARS_PER_SIDE = 7

FILE_SCHEMA = (
    StructType()
    .add("rank", IntegerType())
    .add("itemset", ArrayType(StringType()))
    .add("size", IntegerType())
    .add("support_helpful", DoubleType())
    .add("support_unhelpful", DoubleType())
    .add("support_diff", DoubleType())
)


def _output_paths(folder: str, task: str) -> dict[str, str]:
    if task not in TASK_SUPPORTS:
        raise ValueError(
            f"Unknown task {task!r}. Choose from {', '.join(TASK_SUPPORTS)}."
        )
    return {side: f"{folder}/exclusive_{task}_{side}.csv" for side in SIDES}


def exclusive_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    task: str = "category",
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_mean_useful: float = MIN_MEAN_USEFUL,
    trait_percentile: float = TRAIT_PERCENTILE,
    min_support: float | None = None,
    min_size: int = MIN_SIZE,
    count: int = PATTERNS_PER_SIDE,
) -> DataFrame:
    """Rank category or user-trait itemsets by support difference and write one CSV per class.

    ``task`` is 'category' or 'user' and determines the default minimum support. Support below the minimum
    is treated as 0.
    """
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    paths = _output_paths(folder, task)
    if task == "user":
        baskets = trait_baskets(
            dataset, CONTRAST_TRAITS, min_mean_useful, trait_percentile, folder
        )
    else:
        baskets = category_baskets(dataset, top_categories, min_useful)
    support_threshold = TASK_SUPPORTS[task] if min_support is None else min_support
    support_diffs = support_difference(
        mine_itemsets_by_label(baskets, support_threshold, min_size)
    )
    extremes = rank_extremes(support_diffs, "support_diff", joined("itemset"), count)
    ranked_df = materialize(
        extremes.withColumn("size", F.size("itemset")).select(
            "side", *FILE_SCHEMA.names
        )
    )

    def write_side_csv(side: str) -> None:
        side_df = ranked_df.filter(F.col("side") == side).drop("side")
        write_patterns(side_df.orderBy("rank").limit(count), paths[side])

    run_concurrently(spark, write_side_csv, SIDES)
    return format_itemsets(ranked_df)


def exclusive_category_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = TASK_SUPPORTS["category"],
    min_size: int = MIN_SIZE,
    count: int = PATTERNS_PER_SIDE,
) -> DataFrame:
    """Find the category itemsets whose support differs most between helpful and unhelpful reviews."""
    options = {
        "top_categories": top_categories,
        "min_useful": min_useful,
        "min_support": min_support,
    }
    return exclusive_patterns(
        spark,
        data_dir,
        output_dir,
        task="category",
        min_size=min_size,
        count=count,
        **options,
    )


def exclusive_user_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_mean_useful: float = MIN_MEAN_USEFUL,
    trait_percentile: float = TRAIT_PERCENTILE,
    min_support: float = TASK_SUPPORTS["user"],
    min_size: int = MIN_SIZE,
    count: int = PATTERNS_PER_SIDE,
) -> DataFrame:
    """Find the trait itemsets whose support differs most between helpful and unhelpful users."""
    options = {
        "min_mean_useful": min_mean_useful,
        "trait_percentile": trait_percentile,
        "min_support": min_support,
    }
    return exclusive_patterns(
        spark,
        data_dir,
        output_dir,
        task="user",
        min_size=min_size,
        count=count,
        **options,
    )


def recounted_category_contrasts(
    spark: SparkSession,
    data_dir: str,
    *,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = CATEGORY_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Compute the exact support in both classes for every category itemset that is frequent in either.

    ``exclusive_patterns`` treats support below the minimum as 0, so an itemset just under the threshold in one
    class appears exclusive to the other. This job also computes those below-threshold supports.
    """
    baskets = category_baskets(Dataset(spark, data_dir), top_categories, min_useful)
    baskets = materialize(
        baskets.groupBy("label", "items").agg(F.expr("sum(weight) AS weight"))
    )
    label_totals = dict.fromkeys(LABEL_NAMES, 0) | dict(
        baskets.groupBy("label").sum("weight").collect()
    )
    candidates = (
        mine_itemsets_by_label(baskets, min_support, min_size)
        .selectExpr("items AS antecedent")
        .distinct()
    )
    itemset_counts = (
        join_matching_antecedents(baskets, candidates)
        .groupBy("label", F.col("antecedent").alias("items"))
        .agg(F.expr("sum(weight) AS baskets"))
    )
    return format_itemsets(
        support_difference(
            itemset_counts.withColumn("total", value_for_label(label_totals))
        )
    )


def saved_pattern_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    task: str = "category",
    count: int = BARS_PER_SIDE,
) -> DataFrame:
    """Build diverging bar chart data from the two CSV files written by ``exclusive_patterns``."""
    helpful_df, unhelpful_df = (
        read_patterns(spark, path, FILE_SCHEMA).withColumn("side", F.lit(side))
        for side, path in _output_paths(data_dir, task).items()
    )
    bar_col = F.expr("IF(side = 'helpful', support_diff, -abs(support_diff)) AS bar")
    top_patterns = helpful_df.union(unhelpful_df).filter(F.col("rank") <= count)
    return top_patterns.select(
        "side", "rank", joined("itemset").alias("pattern"), bar_col
    )


def exclusive_pattern_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    task: str = "category",
    count: int = BARS_PER_SIDE,
) -> DataFrame:
    """Mine and save the exclusive patterns, then build diverging bar chart data from the saved files."""
    folder = output_folder(spark, output_dir, data_dir)
    exclusive_patterns(
        spark, data_dir, folder, task=task, count=max(count, PATTERNS_PER_SIDE)
    )
    return saved_pattern_chart(spark, folder, task=task, count=count)
