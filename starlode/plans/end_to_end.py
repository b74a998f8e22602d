"""The end-to-end study pipeline as a single resumable job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_USEFUL
from starlode.operators.rules import association_rules
from starlode.plans.categories import BASKET_CATEGORIES
from starlode.plans.features import save_review_features
from starlode.plans.patterns import (
    CATEGORY_SUPPORT,
    MIN_SIZE,
    mine_itemsets_by_label,
    save_itemsets,
    save_rules,
    format_itemsets,
)
from starlode.plans.study import CITIES, MIN_REVIEWS, START_DATE, StudyDataset
from starlode.session import materialize
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, run_stage, write_table


def study_end_to_end_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cities: Sequence[str] = CITIES,
    start_date: str = START_DATE,
    min_reviews: int = MIN_REVIEWS,
    top_categories: int = BASKET_CATEGORIES,
    min_useful: int = MIN_USEFUL,
    min_support: float = CATEGORY_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Build the study dataset from raw data, compute review features, and mine category association rules.

    The stages write to ``study``, ``features`` and ``patterns``, and each reads only the previous stage's output.
    On restart, a completed stage is skipped if its settings and those of all upstream stages are unchanged.
    """
    base_dir = output_folder(spark, output_dir, data_dir)
    study_dir, feature_dir, pattern_dir = (
        f"{base_dir}/{stage}" for stage in ("study", "features", "patterns")
    )

    def preprocess() -> None:
        StudyDataset(Dataset(spark, data_dir), cities, start_date, min_reviews).save(
            study_dir
        )

    def build_features() -> None:
        save_review_features(
            Dataset(spark, study_dir), feature_dir, top_categories, min_useful
        )

    def mine_rules() -> None:
        features = spark.read.parquet(f"{feature_dir}/review_features.parquet")
        baskets = features.selectExpr("label", "top_categories AS items")
        itemsets = materialize(mine_itemsets_by_label(baskets, min_support))
        save_itemsets(
            itemsets.filter(F.size("items") >= min_size),
            f"{pattern_dir}/category_itemsets",
        )
        rules = association_rules(itemsets, ["label"], min_antecedent=min_size)
        write_table(
            save_rules(rules, f"{pattern_dir}/category_rules"), pattern_dir, "rules"
        )

    settings = {
        "source": data_dir,
        "cities": cities,
        "start_date": start_date,
        "min_reviews": min_reviews,
    }
    run_stage(spark, study_dir, settings, preprocess)
    settings |= {"top_categories": top_categories, "min_useful": min_useful}
    run_stage(spark, feature_dir, settings, build_features)
    settings |= {"min_support": min_support, "min_size": min_size}
    run_stage(spark, pattern_dir, settings, mine_rules)

    rules = format_itemsets(spark.read.parquet(f"{pattern_dir}/rules.parquet"))
    return rules.select(
        "label", "antecedent", "consequent", "support", "confidence", "lift"
    )
